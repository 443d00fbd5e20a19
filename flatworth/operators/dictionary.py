"""Category dictionaries that encode city and street names as integer indexes.

Misspellings make cardinality grow with the data, so a dictionary is stored as a table and encoding
is a join. The indexes match those of Spark ML's ``StringIndexer``, which keeps its labels in memory.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from flatworth.errors import ConfigurationError, UnknownCategoryError
from flatworth.frames import conform_to_schema, alias_columns
from flatworth.functions.conditions import filled
from flatworth.scaling.lookup import Lookup, join_lookups
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import Measured, measure, pin
from flatworth.schemas import NAME_COLUMNS

LABEL_SCHEMA = {"feature": "string", "category": "string", "category_index": "bigint"}
CATEGORY_KEY = ["feature", "category"]
INDEX_COLUMNS = [f"{name}_index" for name in NAME_COLUMNS]


@dataclass(frozen=True)
class Dictionary:
    """City and street labels (``LABEL_SCHEMA`` rows) and the cardinality of each feature."""

    labels: Measured
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame) -> Dictionary:
        """Index the categories in ``df`` from 0 by descending frequency, breaking ties in code point order."""
        counts = pin(count_categories(df), **_cardinality_aggregates())
        return cls(
            counts.derive(rank_categories(counts)),
            {name: counts.totals[name] for name in NAME_COLUMNS},
        )

    @classmethod
    def of(cls, labels: DataFrame) -> Dictionary:
        """Create a dictionary from stored ``LABEL_SCHEMA`` rows without reindexing them."""
        stored = measure(
            conform_to_schema(labels, LABEL_SCHEMA), **_cardinality_aggregates()
        )
        return cls(stored, {name: stored.totals[name] for name in NAME_COLUMNS})

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``city_index`` and ``street_index``, which are null for null or unknown categories."""
        return join_lookups(df, self._lookups)

    def fill_unknown(self, indexed_df: DataFrame) -> DataFrame:
        """Fill the null indexes left by :meth:`look_up` with an extra index equal to the feature's cardinality."""
        return indexed_df.fillna(
            {f"{name}_index": size for name, size in self.sizes.items()}
        )

    def encode(
        self, df: DataFrame, handle_unknown: Literal["keep", "skip", "error"] = "keep"
    ) -> DataFrame:
        """Add both index columns. Rows with a null or unknown category are kept, skipped or raise an error."""
        if handle_unknown == "keep":
            return self.fill_unknown(self.look_up(df))
        if handle_unknown == "error":
            self.require_known(df)
        elif handle_unknown != "skip":
            raise ConfigurationError(
                f"unknown must be 'keep', 'skip' or 'error', not {handle_unknown!r}"
            )
        return self.look_up(df).where(filled(INDEX_COLUMNS))

    def require_known(self, df: DataFrame) -> None:
        """Raise ``UnknownCategoryError`` with the offending value if any category is null or unknown."""
        invalid_row = (
            self.look_up(df.select(*NAME_COLUMNS)).where(~filled(INDEX_COLUMNS)).first()
        )
        if invalid_row is not None:
            feature = "city" if invalid_row.city_index is None else "street"
            reason = (
                "is null"
                if invalid_row[feature] is None
                else f"{invalid_row[feature]!r} is not in the dictionary"
            )
            raise UnknownCategoryError(f"{feature} {reason}")

    def unlisted(self, categories: DataFrame) -> DataFrame:
        """Return the rows whose ``feature`` and ``category`` pair is not in this dictionary."""
        return categories.join(self.labels.for_join(), CATEGORY_KEY, "anti")

    @cached_property
    def _lookups(self) -> list[Lookup]:
        return build_category_lookups(self.labels, "category_index", "index")


@dataclass(frozen=True)
class DictionarySet:
    """A small collection of dictionaries, such as one per fold or model, identified by zero-based position.

    ``names`` has one row per category with an ``indexes`` array, so a single lookup serves all dictionaries.
    """

    names: Measured
    sizes: Mapping[str, list[int]]

    @classmethod
    def of(
        cls, labels: DataFrame, id_column: str, dictionary_ids: Collection[int]
    ) -> DictionarySet:
        """Build a set from ``LABEL_SCHEMA`` rows, each assigned to one of ``dictionary_ids`` by ``id_column``."""
        dictionary_id = col(id_column)
        index = col("category_index")
        indexes = array(
            *(
                F.max(when(dictionary_id == id_value, index))
                for id_value in dictionary_ids
            )
        ).cast("array<bigint>")

        def count_labels(name: str) -> Column:
            feature_indexes = when(col("feature") == name, col("indexes"))
            return array(
                *(
                    count(get(feature_indexes, position))
                    for position in range(len(dictionary_ids))
                )
            )

        categories = pin(
            labels.groupBy(*CATEGORY_KEY).agg(indexes.alias("indexes")),
            **{name: count_labels(name) for name in NAME_COLUMNS},
        )
        return cls(
            categories, {name: list(categories.totals[name]) for name in NAME_COLUMNS}
        )

    def encode(self, df: DataFrame, positions: Column) -> DataFrame:
        """Explode ``positions`` into ``place`` and add both indexes; unknown categories get the feature's cardinality."""
        exploded = join_lookups(df, self._lookups).withColumn(
            "place", explode(positions)
        )
        indexes = {
            f"{name}_index": coalesce(
                get(f"{name}_indexes", "place"), get(lit(sizes), "place")
            )
            for name, sizes in self.sizes.items()
        }
        return exploded.select(*df.columns, "place", *alias_columns(indexes))

    @cached_property
    def _lookups(self) -> list[Lookup]:
        return build_category_lookups(self.names, "indexes", "indexes")


def unpivot_categories(df: DataFrame) -> DataFrame:
    """Unpivot city and street into ``feature`` and ``category`` columns, dropping null categories."""
    id_columns = [column for column in df.columns if column not in NAME_COLUMNS]
    return df.unpivot(id_columns, list(NAME_COLUMNS), *CATEGORY_KEY).where(
        isnotnull("category")
    )


def count_categories(
    df: DataFrame, group_keys: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and any ``extra_aggs`` per ``feature`` and non-null ``category`` in a single pass."""
    return (
        unpivot_categories(df)
        .groupBy(*group_keys, *CATEGORY_KEY)
        .agg(count("*").alias("n_rows"), *alias_columns(extra_aggs))
    )


def rank_categories(counts: Measured, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``category_index`` to the result of :func:`count_categories`."""
    order_by = [-col("n_rows"), "category"]
    return with_running(
        counts,
        [*group_keys, "feature"],
        order_by,
        category_index=RunningAggregate.count("before"),
    )


def build_category_lookups(
    table: Measured, value_column: str, suffix: str, group_keys: Sequence[str] = ()
) -> list[Lookup]:
    """Build lookups that add ``value_column`` as ``city_SUFFIX`` and ``street_SUFFIX`` from a table keyed by ``CATEGORY_KEY``."""
    lookups = []
    for name in NAME_COLUMNS:
        entries = table.frame.where(col("feature") == name).select(
            *group_keys, "category", value_column
        )
        lookups.append(
            Lookup(
                table.subset(entries.toDF(*group_keys, name, f"{name}_{suffix}")),
                [*group_keys, name],
            )
        )
    return lookups


def extend_labels(labels: DataFrame, df: DataFrame) -> DataFrame:
    """Merge the categories in ``df`` into stored ``LABEL_SCHEMA`` rows, preserving existing indexes.

    New categories are indexed after the feature's highest index, by descending frequency. The result
    also includes ``n_messages`` (the category's row count in ``df``) and ``is_new``.
    """
    feature = col("feature")
    index = col("category_index")
    merged = pin(
        conform_to_schema(labels, LABEL_SCHEMA)
        .join(count_categories(df), CATEGORY_KEY, "full")
        .withColumn("is_new", isnull(index)),
        **{
            f"next_{name}": coalesce(F.max(when(feature == name, index + 1)), lit(0))
            for name in NAME_COLUMNS
        },
    )
    next_index = when(feature == "city", merged.totals["next_city"]).otherwise(
        merged.totals["next_street"]
    )
    new_labels = rank_categories(
        merged.view(merged.frame.where("is_new").drop("category_index"))
    )
    extended = merged.frame.where(~col("is_new")).unionByName(
        new_labels.withColumn("category_index", next_index + index)
    )
    return extended.select(
        *LABEL_SCHEMA, coalesce("n_rows", lit(0)).alias("n_messages"), "is_new"
    )


def _cardinality_aggregates() -> dict[str, Column]:
    feature = col("feature")
    return {name: count_if(feature == name) for name in NAME_COLUMNS}
