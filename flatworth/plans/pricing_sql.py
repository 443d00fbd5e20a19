"""DuckDB SQL equivalents of the plans in :mod:`flatworth.plans.pricing`."""

from flatworth.plans.inputs_sql import (
    ERROR_METRICS,
    PRICEABLE,
    RECENT,
    REQUESTS,
    VALUE_COLUMNS,
    names,
    build_score_sql,
    build_score_by_model_id_sql,
    build_round_price_sql,
)

SCORE_LISTINGS_BATCH = f"""
    SELECT {VALUE_COLUMNS}, created_at, prediction, {build_round_price_sql("prediction")} AS recommended_price,
        price - prediction AS price_gap
    FROM {build_score_sql("flats")}"""

MOST_UNDERPRICED_LISTINGS = f"""
    SELECT city,
        CAST(row_number() OVER (PARTITION BY city ORDER BY prediction - price DESC, price, street, floor, rooms) AS INT)
            AS rank_no,
        street, floor, rooms, price, prediction, prediction - price AS discount
    FROM {build_score_sql(f"(SELECT DISTINCT {VALUE_COLUMNS} FROM {RECENT} WHERE price > 0)")}
    WHERE prediction > price QUALIFY rank_no <= 10"""

EVALUATE_SAVED_MODELS = f"""
    SELECT *, row_number() OVER (ORDER BY rmse, model_id DESC) = 1 AS is_best
    FROM (
        SELECT model_id, count(*) AS n_rows, {ERROR_METRICS}
        FROM {build_score_by_model_id_sql(f"(SELECT {VALUE_COLUMNS}, model_id FROM {RECENT}, saved_models)")} GROUP BY model_id)"""

EVALUATE_BY_SEGMENT = f"""
    SELECT ['city_rooms', 'city', 'rooms', 'all'][grouping(city, rooms) + 1] AS segment, city, rooms,
        count(*) AS n_rows, avg(price - prediction) AS bias, {ERROR_METRICS}
    FROM {build_score_sql(RECENT)} GROUP BY CUBE (city, rooms) HAVING count(*) > 0"""

MODEL_SAVE_LOAD = f"""
    SELECT model_id, msg_offset, prediction
    FROM {build_score_by_model_id_sql(f"(SELECT r.*, model_id FROM {PRICEABLE} r, saved_models)")}"""

SPARK_ML_MODEL_EXPORT = (
    f"SELECT msg_offset, prediction FROM {build_score_sql(PRICEABLE)}"
)

PRICE_RANGE_FOR_REQUESTS = f"""
    WITH spreads AS (
        SELECT rooms, count(*) AS n, quantile_cont(price - prediction, [0.05, 0.95]) AS ends
        FROM {build_score_sql(RECENT)} GROUP BY ROLLUP (rooms))
    SELECT msg_offset, prediction, prediction + coalesce(own.ends, overall.ends)[1] AS price_low,
        prediction + coalesce(own.ends, overall.ends)[2] AS price_high, coalesce(own.n, overall.n) AS n_errors
    FROM {build_score_sql(PRICEABLE)} r
    LEFT JOIN spreads own ON own.rooms = r.rooms AND own.n >= 30
    JOIN spreads overall ON overall.rooms IS NULL"""

_MEDIAN_STATS = "{'n': count(*), 'median': median(CAST(price AS DOUBLE))} AS found"

COMPARABLE_PRICE = f"""
    SELECT msg_offset, id, coalesce(a.basis, c.basis, r.basis, 'all') AS basis,
        coalesce(a.found, c.found, r.found, everything.found).n AS n_comparables,
        coalesce(a.found, c.found, r.found, everything.found).median AS median_price
    FROM {REQUESTS}
    LEFT JOIN (
        SELECT 'address' AS basis, city, street, rooms, {_MEDIAN_STATS} FROM {RECENT} GROUP BY ALL HAVING count(*) >= 5) a
        USING (city, street, rooms)
    LEFT JOIN (SELECT 'city' AS basis, city, rooms, {_MEDIAN_STATS} FROM {RECENT} GROUP BY ALL HAVING count(*) >= 5) c
        USING (city, rooms)
    LEFT JOIN (SELECT 'rooms' AS basis, rooms, {_MEDIAN_STATS} FROM {RECENT} GROUP BY ALL HAVING count(*) >= 5) r
        USING (rooms),
    (SELECT {_MEDIAN_STATS} FROM {RECENT}) everything
    WHERE readable"""

SCORE_REQUESTS_BATCH_REFIT = f"""
    WITH hourly AS (
        SELECT date_trunc('hour', sent_at) AS batch_hour, feature, category,
            row_number() OVER (PARTITION BY batch_hour, feature ORDER BY count(*) DESC, category) - 1 AS i
        FROM {names(REQUESTS)} GROUP BY batch_hour, feature, category)
    SELECT msg_offset, c.batch_hour, c.i AS city_index, s.i AS street_index,
        intercept + coef_floor * c.i + coef_rooms * s.i + coef_city * floor + coef_street * rooms AS legacy_prediction,
        prediction
    FROM {build_score_sql(PRICEABLE)} JOIN saved_models USING (model_id)
    JOIN hourly c ON c.batch_hour = date_trunc('hour', sent_at) AND c.feature = 'city' AND c.category = city
    JOIN hourly s ON s.batch_hour = c.batch_hour AND s.feature = 'street' AND s.category = street"""

_FEATURE_VALUES = """unnest(['city', 'street', 'floor', 'rooms']) AS feature,
    unnest([city, street, CAST(floor AS VARCHAR), CAST(rooms AS VARCHAR)]) AS value"""

REQUEST_FEATURE_DRIFT = f"""
    WITH asked AS (
        SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY sent_date, feature) AS q
        FROM (SELECT CAST(sent_at AS DATE) AS sent_date, {_FEATURE_VALUES} FROM {PRICEABLE})
        GROUP BY sent_date, feature, value),
    baseline AS (
        SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p
        FROM (SELECT {_FEATURE_VALUES} FROM {RECENT}) GROUP BY feature, value)
    SELECT sent_date, feature, CAST(sum(n) AS BIGINT) AS n_requests,
        CAST(coalesce(sum(n) FILTER (p IS NULL), 0) AS BIGINT) AS n_unseen,
        CASE WHEN count(p) > 0 THEN sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2 END AS distance
    FROM asked
    FULL JOIN (SELECT * FROM baseline, (SELECT DISTINCT sent_date FROM asked)) USING (sent_date, feature, value)
    GROUP BY ALL"""

_FEATURE_MEDIANS = (
    "quantile_disc(floor, 0.5) AS floor, quantile_disc(rooms, 0.5) AS rooms"
)
_IMPUTED_REQUESTS = f"""(
    SELECT r.msg_offset, r.city, r.street,
        coalesce(r.floor, a.floor, c.floor, o.floor) AS floor, coalesce(r.rooms, a.rooms, c.rooms, o.rooms) AS rooms,
        CASE WHEN r.floor IS NOT NULL AND r.rooms IS NOT NULL THEN NULL
            WHEN a.city IS NOT NULL THEN 'address' WHEN c.city IS NOT NULL THEN 'city' ELSE 'all' END AS basis
    FROM {REQUESTS} r
    LEFT JOIN (SELECT city, street, {_FEATURE_MEDIANS} FROM {RECENT} GROUP BY ALL HAVING count(*) >= 30) a
        ON a.city = r.city AND a.street = r.street
    LEFT JOIN (SELECT city, {_FEATURE_MEDIANS} FROM {RECENT} GROUP BY ALL HAVING count(*) >= 30) c ON c.city = r.city
    CROSS JOIN (SELECT {_FEATURE_MEDIANS} FROM {RECENT}) o
    WHERE r.readable)"""

IMPUTE_MISSING_FEATURES = f"SELECT msg_offset, floor, rooms, basis, prediction FROM {build_score_sql(_IMPUTED_REQUESTS)}"
