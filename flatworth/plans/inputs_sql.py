"""Shared DuckDB SQL fragments used to build the plans' queries."""

from flatworth.schemas import LISTING_SCHEMA, REPLY_SCHEMA, REQUEST_SCHEMA, Fields

_JSON_TYPES = {
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'BIGINT', 'UBIGINT', 'VARCHAR'",
}


def build_decode_sql(table: str, schema: Fields) -> str:
    """Build a subquery that decodes a topic's messages, adding ``document``, ``readable`` and the schema's fields."""
    field_exprs = ", ".join(
        f"CASE WHEN json_type(document, '$.{name}') IN ({_JSON_TYPES[data_type]})"
        f" THEN TRY_CAST(document ->> '$.{name}' AS {data_type}) END AS {name}"
        for name, data_type in schema.items()
    )
    return f"""(
        SELECT *, document IS NOT NULL AS readable, {field_exprs}
        FROM (
            SELECT *,
                CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS document
            FROM {table}))"""


def build_csv_column_sql(table: str, column_index: int) -> str:
    """Build a subquery that extracts non-empty values at a zero-based column index from CSV lines as ``name``."""
    field_pattern = '(?:"(?:[^"]|"")*"|[^,]*)'
    return f"""(
        SELECT CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS name
        FROM (
            SELECT regexp_extract(line_text, '^(?:{field_pattern},){{{column_index}}}({field_pattern})', 1) AS raw
            FROM {table} WHERE line_no > (SELECT min(line_no) FROM {table}))
        WHERE name <> '')"""


def names(relation: str) -> str:
    """Build a subquery that unpivots city and street into ``feature`` and ``category``, dropping null categories."""
    return f"""(
        SELECT * FROM (SELECT *, unnest(['city', 'street']) AS feature, unnest([city, street]) AS category FROM {relation})
        WHERE category IS NOT NULL)"""


def dictionary(relation: str) -> str:
    """Build a subquery that indexes each feature's categories by descending frequency."""
    return f"""(
        SELECT feature, category, count(*) AS n_rows,
            row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1 AS category_index
        FROM {names(relation)} GROUP BY feature, category)"""


def indexed(relation: str, labels: str) -> str:
    """Build a subquery that adds city and street indexes and flags unseen categories as ``unlisted``."""
    return f"""(
        SELECT r.*, c.category IS NULL OR s.category IS NULL AS unlisted,
            coalesce(c.category_index, (SELECT count(*) FROM {labels} WHERE feature = 'city')) AS city_index,
            coalesce(s.category_index, (SELECT count(*) FROM {labels} WHERE feature = 'street')) AS street_index
        FROM {relation} r
        LEFT JOIN {labels} c ON c.feature = 'city' AND c.category = r.city
        LEFT JOIN {labels} s ON s.feature = 'street' AND s.category = r.street)"""


def build_score_by_model_id_sql(relation: str) -> str:
    """Build a subquery that adds ``prediction`` and ``unlisted`` using the saved model for each row's ``model_id``."""
    return f"""(
        SELECT r.*, c.category IS NULL OR s.category IS NULL AS unlisted,
            intercept + coef_floor * r.floor + coef_rooms * r.rooms
                + coef_city * coalesce(c.category_index, n_cities, 0)
                + coef_street * coalesce(s.category_index, n_streets, 0) AS prediction
        FROM {relation} r
        LEFT JOIN saved_models m ON m.model_id = r.model_id
        LEFT JOIN (
            SELECT model_id, count(*) FILTER (feature = 'city') AS n_cities,
                count(*) FILTER (feature = 'street') AS n_streets
            FROM model_labels GROUP BY model_id) k ON k.model_id = r.model_id
        LEFT JOIN model_labels c ON c.model_id = r.model_id AND c.feature = 'city' AND c.category = r.city
        LEFT JOIN model_labels s ON s.model_id = r.model_id AND s.feature = 'street' AND s.category = r.street)"""


def build_score_sql(relation: str) -> str:
    """Build a subquery that adds the current model's ``prediction`` to each row."""
    return build_score_by_model_id_sql(
        f"(SELECT *, {CURRENT_MODEL_ID} AS model_id FROM {relation})"
    )


def build_round_price_sql(price_expr: str) -> str:
    """Build an expression that rounds a double half to even, relying on DuckDB's cast to BIGINT."""
    return f"TRY_CAST({price_expr} AS BIGINT)"


CURRENT_MODEL_ID = "(SELECT max(model_id) FROM saved_models)"
CURRENT_LABELS = f"(SELECT * FROM model_labels WHERE model_id = {CURRENT_MODEL_ID})"

HAS_ALL_FEATURES = "city IS NOT NULL AND street IS NOT NULL AND floor IS NOT NULL AND rooms IS NOT NULL"
HAS_FEATURES_AND_PRICE = f"{HAS_ALL_FEATURES} AND price IS NOT NULL"
HAS_VALID_NAME_LENGTHS = (
    "coalesce(length(city), 0) <= 100 AND coalesce(length(street), 0) <= 100"
)
VALUE_COLUMNS = "city, street, floor, rooms, price"
SPLIT_BUCKET = f"CAST(CAST('0x' || md5(concat_ws('|', {VALUE_COLUMNS}))[:8] AS BIGINT) % 100 AS INT)"
ERROR_METRICS = """sqrt(avg((price - prediction) ^ 2)) AS rmse, avg(abs(price - prediction)) AS mae,
    CASE WHEN min(price) < max(price) THEN 1 - avg((price - prediction) ^ 2) / var_pop(price) END AS r2"""

LISTINGS = build_decode_sql("listing_messages", LISTING_SCHEMA)
REQUESTS = build_decode_sql("request_messages", REQUEST_SCHEMA)
REPLIES = build_decode_sql("reply_messages", REPLY_SCHEMA)
PRICEABLE = f"(SELECT * FROM {REQUESTS} WHERE {HAS_ALL_FEATURES})"
RECENT = f"(SELECT * FROM flats WHERE created_at >= DATE '2025-03-03' AND {HAS_FEATURES_AND_PRICE})"
ENCODED = indexed(RECENT, dictionary(RECENT))
CITY_LIST = build_csv_column_sql("city_csv", 1)
STREET_ARCHIVE = build_csv_column_sql("street_csv", 0)
