"""DuckDB reference queries for the :mod:`flatworth.plans.curation` plans that can be expressed in SQL."""

from flatworth.plans.inputs_sql import LISTINGS, HAS_FEATURES_AND_PRICE, VALUE_COLUMNS

_WHITESPACE_PATTERN = r"[ \t\r\n\xa0]"
_LISTING_KEY = "id, city, street, floor, rooms"

CLEAN_LISTING_LAYER = f"""
    SELECT msg_offset, id, {VALUE_COLUMNS}, CAST(sent_at AS DATE) AS created_at
    FROM (
        SELECT * REPLACE (
            trim(regexp_replace(city, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS city,
            trim(regexp_replace(street, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS street)
        FROM {LISTINGS})
    WHERE id IS NOT NULL AND {HAS_FEATURES_AND_PRICE} AND price > 0
        AND length(city) BETWEEN 1 AND 100 AND length(street) BETWEEN 1 AND 100
    QUALIFY row_number() OVER (PARTITION BY {_LISTING_KEY} ORDER BY sent_at DESC, msg_offset DESC) = 1"""

LISTING_PRICE_HISTORY = f"""
    WITH posts AS (
        SELECT *,
            price IS DISTINCT FROM lag(price) OVER (PARTITION BY {_LISTING_KEY} ORDER BY sent_at, msg_offset) AS changed
        FROM {LISTINGS} WHERE id IS NOT NULL AND {HAS_FEATURES_AND_PRICE}),
    numbered AS (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY {_LISTING_KEY} ORDER BY sent_at, msg_offset) AS version_no
        FROM posts)
    SELECT first(msg_offset ORDER BY sent_at, msg_offset) AS msg_offset, id, {VALUE_COLUMNS}, version_no,
        min(sent_at) AS valid_from, lead(min(sent_at)) OVER (PARTITION BY {_LISTING_KEY} ORDER BY version_no) AS valid_to,
        count(*) AS n_messages
    FROM numbered GROUP BY id, {VALUE_COLUMNS}, version_no"""

REMOVE_REPLAYED_ROWS = f"""
    WITH marked AS (
        SELECT *, created_at - lag(created_at) OVER (PARTITION BY {VALUE_COLUMNS} ORDER BY created_at) > 1 AS after_break
        FROM flats)
    SELECT {VALUE_COLUMNS}, min(created_at) AS created_at, max(created_at) AS last_created_at, count(*) AS n_copies
    FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY {VALUE_COLUMNS} ORDER BY created_at) AS run FROM marked)
    GROUP BY {VALUE_COLUMNS}, run"""

PRICE_OUTLIERS = """
    SELECT flats.*, q[1] - 1.5 * (q[2] - q[1]) AS low_fence, q[2] + 1.5 * (q[2] - q[1]) AS high_fence,
        CASE WHEN city IS NULL OR price IS NULL THEN 'unknown'
            WHEN price < low_fence THEN 'low' WHEN price > high_fence THEN 'high' ELSE 'ok' END AS verdict
    FROM flats
    LEFT JOIN (SELECT city, quantile_cont(CAST(price AS DOUBLE), [0.25, 0.75]) AS q FROM flats GROUP BY city)
        USING (city)"""

_INVALID_CONDITIONS = {
    "city": f"length(city) NOT BETWEEN 1 AND 100 OR regexp_matches(city, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$')",
    "street": f"length(street) NOT BETWEEN 1 AND 100 OR regexp_matches(street, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$')",
    "floor": "floor NOT BETWEEN 1 AND 20",
    "rooms": "rooms NOT BETWEEN 1 AND 5",
    "price": "price NOT BETWEEN 1000000 AND 10000000",
}

QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT created_at, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
        count(*) FILTER ({invalid_condition}) AS n_invalid, count(DISTINCT {column}) AS n_distinct,
        count(*) FILTER (coalesce(city, street) IS NULL AND coalesce(floor, rooms, price) IS NULL) AS n_all_null
    FROM flats GROUP BY created_at"""
    for column, invalid_condition in _INVALID_CONDITIONS.items()
)
