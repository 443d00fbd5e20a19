"""DuckDB reference queries for :mod:`flatworth.plans.drills`. Expected results match a run with no failures."""

from flatworth.plans.inputs_sql import (
    LISTINGS,
    HAS_VALID_NAME_LENGTHS,
    PRICEABLE,
    VALUE_COLUMNS,
    build_score_sql,
    build_round_price_sql,
)

INGEST_LISTINGS_RESTART = f"""
    SELECT msg_offset, 'stored' AS outcome, {VALUE_COLUMNS} FROM {LISTINGS} WHERE readable AND {HAS_VALID_NAME_LENGTHS}
    UNION ALL BY NAME
    SELECT msg_offset, CASE WHEN readable THEN 'too_long' ELSE 'unreadable' END AS outcome
    FROM {LISTINGS} WHERE NOT (readable AND {HAS_VALID_NAME_LENGTHS})"""

SCORE_REQUESTS_RESTART = f"""
    SELECT unnest(['topic', 'table']) AS sink, msg_offset, id,
        unnest([prediction, {build_round_price_sql("prediction")}]) AS prediction
    FROM {build_score_sql(PRICEABLE)}"""
