"""DuckDB SQL equivalents of the plans in :mod:`flatworth.plans.monitoring` that can be expressed in SQL."""

from flatworth.plans.inputs_sql import (
    ERROR_METRICS,
    LISTINGS,
    HAS_FEATURES_AND_PRICE,
    REPLIES,
    REQUESTS,
    build_score_sql,
    build_round_price_sql,
)

_HAS_REPLY_KEY = "id IS NOT NULL AND prediction IS NOT NULL"
_TOPIC_REPLIES = f"""(
    SELECT * FROM (SELECT CAST(id AS VARCHAR) AS id, {build_round_price_sql("prediction")} AS prediction, sent_at FROM {REPLIES})
    WHERE {_HAS_REPLY_KEY})"""

HOURLY_CITY_PRICES_STREAM = f"""
    SELECT city, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_listings,
        avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
    FROM {LISTINGS} WHERE city IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""

LIVE_MODEL_ERROR_STREAM = f"""
    SELECT CAST(sent_at AS DATE) AS sent_date, count(*) AS n_rows, count(*) FILTER (unlisted) AS n_unlisted,
        avg(price - prediction) AS bias, {ERROR_METRICS}
    FROM {build_score_sql(f"(SELECT * FROM {LISTINGS} WHERE {HAS_FEATURES_AND_PRICE})")} GROUP BY sent_date"""

DROP_RESENT_REQUESTS_STREAM = f"""
    SELECT DISTINCT id, city, street, floor, rooms FROM {REQUESTS} WHERE id IS NOT NULL
    UNION ALL SELECT id, city, street, floor, rooms FROM {REQUESTS} WHERE readable AND id IS NULL"""

MATCH_REQUESTS_TO_REPLIES_STREAM = f"""
    SELECT q.msg_offset, q.id, a.msg_offset AS reply_offset, a.prediction,
        (epoch_us(a.sent_at) - epoch_us(q.sent_at)) / 1e6 AS wait_seconds
    FROM {REQUESTS} q
    LEFT JOIN (SELECT * FROM {REPLIES} WHERE prediction IS NOT NULL) a
        ON a.id = q.id AND a.sent_at BETWEEN q.sent_at AND q.sent_at + INTERVAL 10 MINUTES
    WHERE q.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.msg_offset ORDER BY a.sent_at, a.msg_offset) = 1"""

RECONCILE_REPLY_SINKS = f"""
    SELECT id, prediction, coalesce(sent, 0) AS n_topic, coalesce(kept, 0) AS n_table,
        CASE WHEN kept IS NULL THEN 'topic_only' WHEN sent IS NULL THEN 'table_only' ELSE 'count_differs' END AS finding
    FROM (SELECT id, prediction, count(*) AS sent FROM {_TOPIC_REPLIES} GROUP BY ALL)
    FULL JOIN (SELECT id, prediction, count(*) AS kept FROM stored_replies WHERE {_HAS_REPLY_KEY} GROUP BY ALL)
        USING (id, prediction)
    WHERE sent IS DISTINCT FROM kept"""

REPAIR_STORED_REPLIES = f"""
    SELECT * FROM stored_replies WHERE NOT ({_HAS_REPLY_KEY})
    UNION ALL SELECT id, prediction, min(created_at) FROM stored_replies WHERE {_HAS_REPLY_KEY} GROUP BY ALL
    UNION ALL
    SELECT id, prediction, CAST(min(sent_at) AS DATE)
    FROM {_TOPIC_REPLIES} ANTI JOIN stored_replies USING (id, prediction) GROUP BY ALL"""
