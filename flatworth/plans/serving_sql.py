"""DuckDB equivalents of the :mod:`flatworth.plans.serving` jobs that can be expressed in SQL."""

from flatworth.plans.inputs_sql import (
    PRICEABLE,
    build_score_sql,
    build_score_by_model_id_sql,
    build_round_price_sql,
)

SCORE_REQUESTS_STREAM = f"""
    SELECT CAST(id AS VARCHAR) AS id, {build_round_price_sql("prediction")} AS prediction, DATE '2025-04-07' AS created_at
    FROM {build_score_sql(PRICEABLE)}"""

_LATEST_MODEL_AT_SEND_TIME = "(SELECT last(model_id ORDER BY saved_at, model_id) FROM saved_models WHERE saved_at <= sent_at)"

SCORE_WITH_MODEL_SWAP_STREAM = f"""
    SELECT msg_offset, id, model_id, prediction
    FROM {build_score_by_model_id_sql(f"(SELECT *, {_LATEST_MODEL_AT_SEND_TIME} AS model_id FROM {PRICEABLE})")}"""
