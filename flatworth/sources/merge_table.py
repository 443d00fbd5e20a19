"""A keyed table that supports upserts from streaming micro-batches."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from flatworth.frames import conform_to_schema, create_small_dataframe
from flatworth.schemas import Fields, ddl
from flatworth.session import get_max_task_rows
from flatworth.sources.paths import SharedPath
from flatworth.sources.revisions import Revisions
from flatworth.sources.tables import write_parquet

_MAX_PARTS = 32


class MergeTable:
    """A table with one row per key, maintained by the order-independent aggregation ``combine``.

    The table is the job's only state, so messages may arrive arbitrarily late. A small table is
    rewritten on every merge. A large one accumulates deltas until they reach a quarter of the base
    size, and :meth:`read` merges them on read, so write cost scales with the batch, not the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.fields = fields
        self.combine = combine
        self._revisions = Revisions(SharedPath(spark, path))

    def merge(self, updates_df: DataFrame, delivery: str) -> int:
        """Atomically upsert ``updates_df`` and return the number of rows written.

        ``delivery`` is an idempotency key: retrying the most recent one is a no-op.
        """
        state = self._state()
        if state["delivery"] == delivery:
            return state["n_written"]
        parts_to_compact = self._parts_to_fold(state["parts"])
        retained_parts = {
            name: n_rows
            for name, n_rows in state["parts"].items()
            if name not in parts_to_compact
        }
        conformed_df = conform_to_schema(updates_df, self.fields)
        merged_df = self.combine(
            conformed_df.unionByName(self._scan(parts_to_compact))
            if parts_to_compact
            else conformed_df
        )

        def write_revision(revision_dir: SharedPath) -> dict:
            n_written = write_parquet(merged_df, revision_dir)
            return {
                **state,
                "delivery": delivery,
                "n_written": n_written,
                "parts": {**retained_parts, revision_dir.name: n_written},
            }

        return self._commit(write_revision)

    def add_final(self, df: DataFrame, delivery: str) -> int:
        """Like :meth:`merge`, for rows whose keys are unique across all deliveries. They are never compacted."""
        state = self._state()
        if state["delivery"] == delivery:
            return state["n_written"]

        def write_revision(revision_dir: SharedPath) -> dict:
            n_written = write_parquet(conform_to_schema(df, self.fields), revision_dir)
            return {
                **state,
                "delivery": delivery,
                "n_written": n_written,
                "final": [*state["final"], revision_dir.name],
            }

        return self._commit(write_revision)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        state = self._state()
        parts = list(state["parts"])
        final_parts = state["final"]
        if len(parts) <= 1:
            return (
                self._scan(parts + final_parts)
                if parts or final_parts
                else create_small_dataframe(self.spark, self.fields)
            )
        merged_df = self.combine(self._scan(parts)).select(*self.fields)
        return (
            merged_df.unionByName(self._scan(final_parts)) if final_parts else merged_df
        )

    def _commit(self, write_revision: Callable[[SharedPath], dict]) -> int:
        state = self._revisions.add(write_revision).facts
        self._revisions.trim(in_use=[*state["parts"], *state["final"]])
        return state["n_written"]

    def _state(self) -> dict:
        """Return the last delivery key, the ``final`` directories, and the ``parts`` with row counts, base first."""
        revision = self._revisions.latest()
        return {
            "delivery": None,
            "parts": {},
            "final": [],
            **(revision.facts if revision else {}),
        }

    def _parts_to_fold(self, row_counts: Mapping[str, int]) -> list[str]:
        if not row_counts:
            return []
        base, *deltas = row_counts
        if row_counts[base] <= max(
            get_max_task_rows(self.spark), 4 * sum(row_counts[name] for name in deltas)
        ):
            return [base, *deltas]
        return deltas if len(row_counts) >= _MAX_PARTS else []

    def _scan(self, parts: list[str]) -> DataFrame:
        paths = [(self._revisions.root / name).uri for name in parts]
        return self.spark.read.schema(ddl(self.fields)).parquet(*paths)
