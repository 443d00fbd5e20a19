"""Extend the repeats found in each shard's excerpts into repeats that are maximal across the whole corpus.

A repeat's ``shape`` is a hash of its occurrences, each relative to the first. Overlapping repeats with the same shape
are parts of one longer repeat and are merged without reading any text. Each repeat is then extended by the bytes
common to all its occurrences. The longest common prefix of a set of strings equals that of its min and max, so this is
a plain aggregation for any number of occurrences. A repeat that hits the extension limit is extended again in the next
iteration with a larger limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    bool_and,
    col,
    count,
    count_if,
    greatest,
    least,
    left,
    length,
    lit,
    reverse,
    startswith,
    struct,
    substr,
    when,
    xxhash64,
)

from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import Measured, pin, stored

_INITIAL_EXTENSION_BYTES = 16
_EXTENSION_GROWTH_FACTOR = 16


def find_maximal_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each repeat as far as possible without losing an occurrence, and deduplicate the results.

    ``occurrences`` has ``repeat_id``, ``length``, ``doc_id`` and ``start`` for every occurrence of each repeat.
    ``texts`` has one row of ``data`` per ``doc_id``. Both are scanned several times.
    """
    first = F.min(struct("doc_id", "start"))
    first_columns = first["doc_id"].alias("first_doc_id"), first["start"].alias(
        "first_start"
    )
    with_first = join_lookup(
        occurrences,
        pin(occurrences.groupBy("repeat_id").agg(*first_columns)),
        ["repeat_id"],
    )
    with_first = stored(
        with_first.withColumn("shift", col("start") - col("first_start")),
        "repeat-places",
    )
    fingerprinted = with_first.groupBy(
        "repeat_id", "first_doc_id", "first_start", "length"
    ).agg(
        count("*").alias("n_occurrences"),
        bit_xor(xxhash64("doc_id", "shift")).alias("shape"),
    )

    locations = with_first.select("repeat_id", "doc_id", "shift")
    repeats = _merge_overlapping_repeats(
        fingerprinted.withColumn("may_grow", lit(True))
    )
    max_bytes = _INITIAL_EXTENSION_BYTES
    while repeats.totals["n_growing"]:
        extendable = repeats.subset(repeats.frame.where("may_grow"))
        extended = _extend_repeats(
            extendable,
            texts.join(_join_repeat_locations(extendable, locations), "doc_id"),
            max_bytes,
        )
        repeats = _merge_overlapping_repeats(
            extended.unionByName(repeats.frame.where(~col("may_grow")))
        )
        max_bytes *= _EXTENSION_GROWTH_FACTOR
    result = _join_repeat_locations(repeats, locations)
    return result.select(
        "repeat_id", "length", "n_occurrences", "first_doc_id", "doc_id", "start"
    )


def _join_repeat_locations(repeats: Measured, locations: DataFrame) -> DataFrame:
    matched = join_lookup(locations, repeats, ["repeat_id"]).where(
        col("length").isNotNull()
    )
    return matched.withColumn("start", col("first_start") + col("shift"))


def _merge_overlapping_repeats(repeats: DataFrame) -> Measured:
    """Merge overlapping repeats with the same shape into one row. Each window partition is bounded by one document."""
    group_keys = ["shape", "n_occurrences", "first_doc_id"]
    end = col("first_start") + col("length")
    window = Window.partitionBy(group_keys).orderBy("first_start", "repeat_id")
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = repeats.withColumn("after_gap", col("first_start") > previous_max_end)
    overlap_groups = flagged.withColumn(
        "chain", count_if("after_gap").over(window)
    ).groupBy(*group_keys, "chain")
    merged = overlap_groups.agg(
        F.min("repeat_id").alias("repeat_id"),
        F.min("first_start").alias("first_start"),
        (F.max(end) - F.min("first_start")).alias("length"),
        bool_and("may_grow").alias("may_grow"),
    )
    return pin(merged.drop("chain"), n_growing=count_if("may_grow"))


def _extend_repeats(
    repeats: Measured, occurrences: DataFrame, max_bytes: int
) -> DataFrame:
    """Extend repeats by up to ``max_bytes`` on each side. Bytes are hex-encoded so that they can be reversed."""
    start = col("start")
    end = col("start") + col("length")
    n_before, n_after = (
        least(available, lit(max_bytes)).cast("int")
        for available in (start, length("data") - end)
    )
    contexts = occurrences.select(
        "repeat_id",
        reverse(F.hex(substr("data", start - n_before + 1, n_before))).alias("before"),
        F.hex(substr("data", end + 1, n_after)).alias("after"),
    )
    context_bounds = contexts.groupBy("repeat_id").agg(
        *(array(F.min(side), F.max(side)).alias(side) for side in ("before", "after"))
    )
    extensions = context_bounds.withColumns(
        {
            side: _common_prefix_length(col(side), max_bytes)
            for side in ("before", "after")
        }
    )
    before, after = col("before"), col("after")
    updates = {
        "first_start": col("first_start") - before,
        "length": before + col("length") + after,
        "may_grow": greatest(before, after) == max_bytes,
    }
    return (
        repeats.frame.join(extensions, "repeat_id")
        .withColumns(updates)
        .drop("before", "after")
    )


def _common_prefix_length(pair: Column, max_bytes: int) -> Column:
    """Return the common prefix length in bytes of two hex strings, using binary search."""

    def advance(prefix_length: Column, step: Column) -> Column:
        n_digits = 2 * (prefix_length + step).cast("bigint")
        is_match = (n_digits <= length(pair[0])) & startswith(
            pair[1], left(pair[0], n_digits)
        )
        return when(is_match, prefix_length + step).otherwise(prefix_length)

    steps = [1 << bit for bit in reversed(range(min(max_bytes.bit_length(), 31)))]
    return aggregate(lit(steps), lit(0), advance)
