"""Orchestrate the loader, trainer and scorer jobs, either sequentially or concurrently."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from flatworth.errors import EmptyInput, ModelFitError
from flatworth.frames import create_small_dataframe
from flatworth.functions.times import utc_today
from flatworth.models.store import ModelStore
from flatworth.models.training import fit_model, retrain_and_promote_if_better
from flatworth.operators.codec import encode
from flatworth.operators.training_data import BucketedListings
from flatworth.sources.tables import Table, quarantine_table, replies_table
from flatworth.sources.topics import FolderTopic, Topic
from flatworth.streaming.intake import ingest_listings
from flatworth.streaming.runner import (
    Batch,
    BatchReport,
    StreamOptions,
    start_job,
    subscribe,
)
from flatworth.streaming.scoring import score_requests, make_current_model_pricer

log = logging.getLogger(__name__)

_LOAD_NOTIFICATION = {"batch_id": "bigint", "n_stored": "bigint"}


class RunningJobs(NamedTuple):
    """The three streaming queries of a running service."""

    loader: StreamingQuery
    trainer: StreamingQuery
    scorer: StreamingQuery


@dataclass(frozen=True)
class PriceService:
    """The service's topics, tables and model store. ``today`` overrides the load and run date, e.g. for a replay."""

    listings_topic: Topic
    requests_topic: Topic
    replies_topic: Topic
    listings: Table
    replies: Table
    quarantine: Table
    models: ModelStore
    checkpoints: str
    today: date | None = None

    @classmethod
    def in_folder(
        cls,
        base_dir: str,
        listings_topic: Topic,
        requests_topic: Topic,
        today: date | None = None,
    ) -> PriceService:
        """Create a service that reads the two topics and stores everything else under ``base_dir`` on shared storage."""
        spark = listings_topic.spark
        return cls(
            listings_topic,
            requests_topic,
            FolderTopic(spark, "replies", f"{base_dir}/replies-topic"),
            BucketedListings(spark, f"{base_dir}/listings"),
            replies_table(spark, f"{base_dir}/replies"),
            quarantine_table(spark, f"{base_dir}/quarantine"),
            ModelStore(spark, f"{base_dir}/models"),
            f"{base_dir}/checkpoints",
            today,
        )

    def run_once(self) -> int:
        """Load pending listings, fit a model with the default settings, and score pending requests with it."""
        self._load_waiting()
        model_id = self.models.add(
            fit_model(self.listings, self._run_date()), promote=True
        )
        self._score(StreamOptions(f"{self.checkpoints}/scorer")).awaitTermination()
        return model_id

    def load_and_retrain(self) -> int:
        """Run the daily job: load pending listings, then :meth:`retrain` unless today's training has finished."""
        self._load_waiting()
        return self.retrain(f"daily {self._run_date()}")

    def retrain(self, run_id: str) -> int:
        """Tune and evaluate a new model version, promote it unless it performs worse, and return its id."""
        return retrain_and_promote_if_better(
            self.models, self.listings, self._run_date(), run_id
        )

    @contextmanager
    def running(
        self, cadence: str = "10 seconds", retrain_every: str = "1 hour"
    ) -> Iterator[RunningJobs]:
        """Run all three jobs until the context exits. The scorer switches to a promoted model on its next batch.

        The loader publishes a notification for every batch it stores. The trainer consumes those
        notifications, so it runs on its own trigger interval and only when there is new training data.
        If there is no current model, the service first loads pending listings and trains on them.
        """
        spark = self.listings_topic.spark
        notifications_topic = FolderTopic(
            spark, "loads", f"{self.checkpoints}/load-notices"
        )

        def publish_load_notification(report: BatchReport) -> None:
            if n_stored := report.counts["stored"]:
                notifications_topic.send(
                    encode(
                        create_small_dataframe(
                            spark, _LOAD_NOTIFICATION, [(report.batch_id, n_stored)]
                        ),
                        _LOAD_NOTIFICATION,
                    )
                )

        def retrain_model(batch: Batch) -> dict[str, int]:
            try:
                return {"model": self.retrain(batch.delivery)}
            except (EmptyInput, ModelFitError) as error:
                log.warning(
                    "version %s stays in service, as training failed: %s",
                    self.models.current_id(),
                    error,
                )
                return {"failed": 1}

        if self.models.current_id() is None:
            self.load_and_retrain()
        with ExitStack() as stack:
            loader = self._load(
                StreamOptions(
                    f"{self.checkpoints}/loader",
                    cadence,
                    on_batch=publish_load_notification,
                )
            )
            stack.callback(loader.stop)
            trainer_options = StreamOptions(
                f"{self.checkpoints}/trainer", retrain_every
            )
            trainer = start_job(
                "retrain",
                subscribe(notifications_topic, trainer_options),
                trainer_options,
                retrain_model,
            )
            stack.callback(trainer.stop)
            scorer = self._score(StreamOptions(f"{self.checkpoints}/scorer", cadence))
            stack.callback(scorer.stop)
            yield RunningJobs(loader, trainer, scorer)

    def _run_date(self) -> date:
        return self.today or utc_today()

    def _load_waiting(self) -> None:
        self._load(StreamOptions(f"{self.checkpoints}/loader")).awaitTermination()

    def _load(self, options: StreamOptions) -> StreamingQuery:
        return ingest_listings(
            self.listings_topic, self.listings, self.quarantine, options, self.today
        )

    def _score(self, options: StreamOptions) -> StreamingQuery:
        pricing_fn = make_current_model_pricer(self.models)
        return score_requests(
            self.requests_topic,
            pricing_fn,
            self.replies_topic,
            self.replies,
            self.quarantine,
            options,
            self.today,
        )
