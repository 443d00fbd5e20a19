"""Score streaming price requests and write the replies to a topic and a table."""

from collections.abc import Callable
from datetime import date, datetime
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.streaming import StreamingQuery

from flatworth.errors import NotSaved
from flatworth.frames import cached
from flatworth.functions.conditions import first_match
from flatworth.functions.times import timestamp_literal
from flatworth.models.linear import LinearModel, ModelFamily
from flatworth.models.store import ModelStore
from flatworth.models.trees import TreeModel
from flatworth.operators.codec import encode
from flatworth.operators.replies import cast_to_stored_schema
from flatworth.operators.validation import build_completeness_rules
from flatworth.schemas import FLAT_SCHEMA, REPLY_SCHEMA, REQUEST_SCHEMA
from flatworth.sources.tables import Table
from flatworth.sources.topics import Topic
from flatworth.streaming.intake import IngestSource, sorted_out, add_created_at
from flatworth.streaming.runner import Batch, StreamOptions, start_job

# Adds ``model_id`` and ``prediction`` to a batch's complete requests. Must be deterministic across replays.
PricingFn = Callable[[Batch, DataFrame], DataFrame]


def score_requests(
    source: Topic,
    pricing_fn: PricingFn,
    replies_topic: Topic | None,
    replies_table: Table,
    quarantine: Table,
    options: StreamOptions,
    load_date: date | None = None,
) -> StreamingQuery:
    """Score requests that have every ``FLAT_SCHEMA`` field and quarantine the rest.

    The table and topic cannot commit atomically, so a failure in either fails the batch, and the replay
    completes the missing writes. The table is written first because its appends are idempotent. Messages
    are keyed by request offset, so consumers can deduplicate any that the broker receives twice.
    """

    def score_batch(batch: Batch) -> dict[str, int]:
        with sorted_out(batch, quarantine) as (requests_df, n_rejected):
            scored_df = pricing_fn(batch, requests_df).select(
                *REPLY_SCHEMA, col("msg_offset").alias("request_offset"), "model_id"
            )
            with cached(scored_df) as replies_df:
                output_df = cast_to_stored_schema(
                    replies_df.withColumn("exact_prediction", col("prediction"))
                )
                n_stored = replies_table.append(
                    add_created_at(output_df, load_date), batch.delivery
                )
                messages_df = encode(replies_df, REPLY_SCHEMA, key="request_offset")
                n_sent = (
                    replies_topic.send(messages_df, batch.delivery)
                    if replies_topic
                    else 0
                )
        return {"stored": n_stored, "sent": n_sent, "rejected": n_rejected}

    return start_job(
        "score requests",
        IngestSource(
            source, REQUEST_SCHEMA, build_completeness_rules(FLAT_SCHEMA)
        ).stream(options),
        options,
        score_batch,
    )


def make_fixed_model_pricer(model: LinearModel | TreeModel) -> PricingFn:
    """Return a pricer that scores every request with one model, loaded before the job starts."""
    model_id = lit(
        model.notes.get("model_id") if isinstance(model, LinearModel) else None
    ).cast("bigint")
    return lambda batch, requests_df: model.score(requests_df).withColumn(
        "model_id", model_id
    )


def make_current_model_pricer(store: ModelStore) -> PricingFn:
    """Return a pricer that uses the model version that is current on each batch's first attempt."""

    def get_current_model_id() -> int:
        if (model_id := store.current_id()) is None:
            raise NotSaved(
                "requests are waiting, but the model store has no current version"
            )
        return model_id

    return lambda batch, requests_df: make_fixed_model_pricer(
        store.load(batch.remember("model", get_current_model_id))
    )(batch, requests_df)


def make_point_in_time_pricer(store: ModelStore) -> PricingFn:
    """Return a pricer that uses the latest version saved as of each request's send time, or predicts null if none existed."""

    @lru_cache(maxsize=1)
    def load_model_family(*model_ids: int) -> ModelFamily:
        return ModelFamily.of(
            {model_id: store.load(model_id) for model_id in model_ids}
        )

    def price_requests(batch: Batch, requests_df: DataFrame) -> DataFrame:
        versions = batch.remember(
            "models", lambda: _get_effective_versions(store, requests_df)
        )
        if not versions:
            null_literal = lit(None)
            return requests_df.withColumns(
                {
                    "model_id": null_literal.cast("bigint"),
                    "prediction": null_literal.cast("double"),
                }
            )
        saved_times, model_ids = zip(*reversed(versions))
        model_index = first_match(
            (
                col("sent_at") >= timestamp_literal(datetime.fromisoformat(saved_at)),
                index,
            )
            for index, saved_at in enumerate(saved_times)
        )
        return load_model_family(*model_ids).score(requests_df, array(model_index))

    return price_requests


def _get_effective_versions(
    store: ModelStore, requests_df: DataFrame
) -> list[tuple[str, int]]:
    """Return ``(saved_at, model_id)`` for each version that was the latest during the requests' time range, oldest first."""
    min_sent_at, max_sent_at = requests_df.agg(
        F.min("sent_at"), F.max("sent_at")
    ).collect()[0]
    if min_sent_at is None:
        return []
    versions = sorted(
        (saved_at, model_id) for model_id, saved_at in store.saved_times().items()
    )
    effective_at_start = [version for version in versions if version[0] <= min_sent_at][
        -1:
    ]
    later_versions = [
        version for version in versions if min_sent_at < version[0] <= max_sent_at
    ]
    return [
        (saved_at.isoformat(), model_id)
        for saved_at, model_id in effective_at_start + later_versions
    ]
