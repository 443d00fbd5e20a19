"""DuckDB reference queries for :mod:`flatworth.plans.encoding`."""

from flatworth.plans.inputs_sql import (
    SPLIT_BUCKET,
    CURRENT_LABELS,
    ENCODED,
    LISTINGS,
    HAS_FEATURES_AND_PRICE,
    RECENT,
    REQUESTS,
    VALUE_COLUMNS,
    dictionary,
    indexed,
    names,
)

TRAINING_INPUT_CHECK = f"""
    SELECT run_date, count(created_at) AS n_table,
        count(*) FILTER (created_at >= run_date - 28) AS n_window,
        count(*) FILTER (created_at >= run_date - 28 AND city IS NOT NULL AND street IS NOT NULL) AS n_named,
        count(*) FILTER (created_at >= run_date - 28 AND {HAS_FEATURES_AND_PRICE}) AS n_usable,
        n_usable > 0 AS can_train
    FROM (SELECT DATE '2025-03-31' + 7 * unnest([0, 1, 2, 3, 4, 5]) AS run_date) LEFT JOIN flats ON true
    GROUP BY run_date"""

TRAINING_SNAPSHOT = f"""
    SELECT {VALUE_COLUMNS} FROM flats WHERE created_at >= DATE '2025-03-03' AND city IS NOT NULL AND street IS NOT NULL"""

TRAIN_TEST_SPLIT = f"""
    SELECT *, {SPLIT_BUCKET} AS bucket,
        CASE WHEN bucket < 64 THEN 'fit' WHEN bucket < 80 THEN 'validation' ELSE 'test' END AS side
    FROM {RECENT}"""

CATEGORY_DICTIONARY = f"SELECT * FROM {dictionary('flats')}"

INDEX_CATEGORIES_KEEP = f"SELECT * EXCLUDE (unlisted) FROM {indexed('flats', dictionary(f'({TRAINING_SNAPSHOT})'))}"

INDEX_CATEGORIES_SKIP = f"""
    SELECT msg_offset, id, floor, rooms, city_index, street_index
    FROM {indexed(REQUESTS, CURRENT_LABELS)} WHERE NOT unlisted"""

UNSEEN_CATEGORIES = f"""
    SELECT feature, category, count(*) AS n_requests, min(msg_offset) AS first_offset, max(sent_at) AS last_sent_at
    FROM {names(REQUESTS)} ANTI JOIN {CURRENT_LABELS} USING (feature, category)
    GROUP BY ALL"""

EXTEND_SAVED_DICTIONARY = f"""
    SELECT feature, category,
        coalesce(
            old_index,
            coalesce(max(old_index) OVER (PARTITION BY feature), -1)
                + row_number() OVER (PARTITION BY feature, old_index IS NULL ORDER BY n DESC, category)
        ) AS category_index,
        coalesce(n, 0) AS n_messages, old_index IS NULL AS is_new
    FROM (SELECT feature, category, category_index AS old_index FROM {CURRENT_LABELS})
    FULL JOIN (SELECT feature, category, count(*) AS n FROM {names(LISTINGS)} GROUP BY ALL) USING (feature, category)"""

FEATURE_VECTORS = f"""
    SELECT {VALUE_COLUMNS}, CAST([floor, rooms, city_index, street_index] AS DOUBLE[]) AS features FROM {ENCODED}"""

ONE_HOT_FEATURES = f"""
    SELECT {VALUE_COLUMNS}, 2 + n_cities + n_streets AS n_slots,
        list_where([0, 1, 2 + city_index, 2 + n_cities + street_index], [floor <> 0, rooms <> 0, true, true])
            AS positions,
        [CAST(weight AS DOUBLE) FOR weight IN [floor, rooms, 1, 1] IF weight <> 0] AS weights
    FROM (
        SELECT *, max(city_index + 1) OVER () AS n_cities, max(street_index + 1) OVER () AS n_streets FROM {ENCODED})"""


def _out_of_fold_total(agg_expr: str, partition_by: str) -> str:
    return f"CAST({agg_expr} OVER (PARTITION BY {partition_by}) - {agg_expr} OVER (PARTITION BY {partition_by}, fold) AS DOUBLE)"


ADDRESS_PRICE_ENCODING = f"""
    SELECT {VALUE_COLUMNS}, fold, (city_total + 10 * overall) / (city_count + 10) AS city_level,
        (address_total + 10 * city_level) / (address_count + 10) AS address_level
    FROM (
        SELECT *, {_out_of_fold_total("sum(price)", "true")} / nullif({_out_of_fold_total("count(*)", "true")}, 0) AS overall,
            {_out_of_fold_total("sum(price)", "city")} AS city_total, {_out_of_fold_total("count(*)", "city")} AS city_count,
            {_out_of_fold_total("sum(price)", "city, street")} AS address_total,
            {_out_of_fold_total("count(*)", "city, street")} AS address_count
        FROM (SELECT *, {SPLIT_BUCKET} % 5 AS fold FROM {RECENT}))"""

FEATURE_MOMENTS = f"""
    WITH terms AS (
        SELECT unnest(['one', 'floor', 'rooms', 'city_index', 'street_index', 'price']) AS term,
            unnest(range(1, 7)) AS i)
    SELECT a.term AS term_a, b.term AS term_b, coalesce(sum(v[a.i] * v[b.i]), 0) AS sum_product,
        CASE WHEN min(v[a.i]) < max(v[a.i]) AND min(v[b.i]) < max(v[b.i]) THEN corr(v[a.i], v[b.i]) END AS correlation
    FROM terms a JOIN terms b ON a.i <= b.i
    LEFT JOIN (SELECT CAST([1, floor, rooms, city_index, street_index, price] AS DOUBLE[]) AS v FROM {ENCODED}) ON true
    GROUP BY a.term, b.term"""
