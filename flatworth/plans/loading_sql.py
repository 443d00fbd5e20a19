"""DuckDB SQL equivalents of the plans in :mod:`flatworth.plans.loading`."""

from flatworth.plans.inputs_sql import (
    LISTINGS,
    HAS_VALID_NAME_LENGTHS,
    HAS_FEATURES_AND_PRICE,
    REPLIES,
    REQUESTS,
    VALUE_COLUMNS,
    HAS_ALL_FEATURES,
)
from flatworth.schemas import LISTING_SCHEMA, REPLY_SCHEMA, REQUEST_SCHEMA

_ALL_MESSAGES = """(
    SELECT 'listings' AS topic, * FROM listing_messages
    UNION ALL SELECT 'requests', * FROM request_messages
    UNION ALL SELECT 'replies', * FROM reply_messages)"""


def _build_validation_cases(
    field: str, reason: str = "", invalid_condition: str = "false"
) -> str:
    return f"""
        WHEN coalesce(json_type(document, '$.{field}'), 'NULL') = 'NULL' THEN ['{field}', 'missing']
        WHEN {field} IS NULL THEN ['{field}', 'mistyped']
        WHEN {invalid_condition} THEN ['{field}', '{reason}']"""


DECODE_LISTING_MESSAGES = (
    f"SELECT msg_offset, readable, id, {VALUE_COLUMNS} FROM {LISTINGS}"
)

INGEST_LISTINGS_STREAM = f"""
    SELECT {VALUE_COLUMNS}, DATE '2025-04-07' AS created_at FROM {LISTINGS} WHERE readable AND {HAS_VALID_NAME_LENGTHS}"""

UPSERT_LISTINGS_STREAM = f"""
    SELECT id, city, street, floor, rooms,
        last(price ORDER BY sent_at, msg_offset) AS price, last(msg_offset ORDER BY sent_at, msg_offset) AS last_offset,
        min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS n_messages
    FROM {LISTINGS} WHERE id IS NOT NULL AND {HAS_FEATURES_AND_PRICE}
    GROUP BY id, city, street, floor, rooms"""

QUARANTINE_MESSAGES_STREAM = f"""
    SELECT topic, msg_offset, fault[1] AS field, fault[2] AS reason, payload
    FROM (
        SELECT *, CASE
            WHEN NOT readable THEN [NULL, 'unreadable']
            {_build_validation_cases("id")}
            {_build_validation_cases("city", "too_long", "length(city) > 100")}
            {_build_validation_cases("street", "too_long", "length(street) > 100")}
            {_build_validation_cases("floor", "out_of_range", "floor NOT BETWEEN 1 AND 20")}
            {_build_validation_cases("rooms", "out_of_range", "rooms NOT BETWEEN 1 AND 5")}
            WHEN topic = 'requests' THEN NULL
            {_build_validation_cases("price", "out_of_range", "price NOT BETWEEN 1000000 AND 10000000")}
            END AS fault
        FROM (
            SELECT 'listings' AS topic, * FROM {LISTINGS}
            UNION ALL BY NAME SELECT 'requests' AS topic, * FROM {REQUESTS}))
    WHERE fault IS NOT NULL"""

ARCHIVE_RAW_MESSAGES_STREAM = (
    f"SELECT *, CAST(sent_at AS DATE) AS sent_date FROM {_ALL_MESSAGES}"
)

LOAD_REPORT_STREAM = f"""
    SELECT topic, date_trunc('hour', sent_at) AS hour_start, count(*) AS rows_in,
        count(*) FILTER (accepted) AS rows_out, count(*) FILTER (NOT accepted) AS rows_rejected,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM (
        SELECT 'listings' AS topic, msg_offset, sent_at, readable AND {HAS_VALID_NAME_LENGTHS} AS accepted FROM {LISTINGS}
        UNION ALL SELECT 'requests', msg_offset, sent_at, {HAS_ALL_FEATURES} FROM {REQUESTS})
    GROUP BY ALL"""

LATE_MESSAGE_REPORT = f"""
    SELECT topic, allowed_seconds, count(msg_offset) AS n_messages,
        count(*) FILTER (latest > sent_at + to_seconds(allowed_seconds)) AS n_late
    FROM (SELECT unnest(['listings', 'requests', 'replies']) AS topic)
    LEFT JOIN (
        SELECT *, max(sent_at) OVER (PARTITION BY topic ORDER BY msg_offset) AS latest FROM {_ALL_MESSAGES}
    ) USING (topic), (SELECT unnest([0, 60, 600, 3600, 86400]) AS allowed_seconds)
    GROUP BY ALL"""

BACKFILL_LISTING_DAYS = f"""
    WITH accepted AS (
        SELECT sent_at, CAST(sent_at AS DATE) AS created_at, price FROM {LISTINGS} WHERE readable AND {HAS_VALID_NAME_LENGTHS}),
    loads AS (
        SELECT 0 AS load_no, created_at, price FROM flats
        UNION ALL SELECT 1, created_at, price FROM accepted WHERE sent_at < TIMESTAMP '2025-04-03 12:00:00'
        UNION ALL SELECT 2, created_at, price FROM accepted WHERE sent_at >= TIMESTAMP '2025-04-03 00:00:00')
    SELECT created_at, count(*) AS n_rows, count(price) AS n_priced,
        CAST(coalesce(sum(price), 0) AS DECIMAL(38, 0)) AS price_total
    FROM (SELECT * FROM loads QUALIFY load_no = max(load_no) OVER (PARTITION BY created_at))
    GROUP BY created_at"""

DAY_TOTALS_AFTER_LOADING = f"""
    SELECT created_at, count(*) AS n_rows, count(price) AS n_priced,
        CAST(coalesce(sum(price), 0) AS DECIMAL(38, 0)) AS price_total
    FROM (
        SELECT created_at, price FROM flats
        UNION ALL SELECT CAST(sent_at AS DATE), price FROM {LISTINGS} WHERE readable AND {HAS_VALID_NAME_LENGTHS})
    GROUP BY created_at"""

LISTINGS_DATABASE_ROUND_TRIP = f"SELECT * FROM flats WHERE {HAS_VALID_NAME_LENGTHS}"

PAYLOAD_SCHEMA_REPORT = f"""
    WITH objects AS (
        SELECT *, count(*) OVER (PARTITION BY topic) AS n_readable FROM (
            SELECT 'listings' AS topic, {list(LISTING_SCHEMA)} AS declared, msg_offset, document FROM {LISTINGS}
            UNION ALL SELECT 'requests', {list(REQUEST_SCHEMA)}, msg_offset, document FROM {REQUESTS}
            UNION ALL SELECT 'replies', {list(REPLY_SCHEMA)}, msg_offset, document FROM {REPLIES})
        WHERE document IS NOT NULL)
    SELECT topic, key AS member,
        CASE WHEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN replace(lower(type), 'varchar', 'string')
            WHEN type <> 'DOUBLE' AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
            ELSE 'number' END AS json_type,
        count(*) AS n_messages, count(*) / max(n_readable) AS share, min(msg_offset) AS first_offset,
        list_contains(declared, key) AS is_declared
    FROM objects, json_each(document) GROUP BY ALL"""
