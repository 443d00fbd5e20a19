"""Co-locate all occurrences of each recurring window in one small shard, without emitting a row per window.

1. Each document group reports its distinct anchors as arrays, and the counts are aggregated across the corpus.
2. Each recurring anchor is assigned a shard key (``home``), which is sent back to the groups that contain it.
3. Each group extracts the *excerpts* whose windows have a recurring anchor. Most text has none and is not shuffled.

All occurrences of an anchor get the same shard key, so no match is missed. The key depends on the anchor's frequency:

* a rare anchor is keyed by one of the documents that contain it. Adjacent anchors then usually share a key, so a
  copied passage is shuffled as one long excerpt;
* a common anchor is its own key, which spreads a frequently copied passage over many keys;
* an anchor too frequent for one task is not used as a key; each of its windows is keyed by its own hash instead.

Identical excerpts are deduplicated within each group and again across groups, so the data per shard key is bounded
regardless of how many documents share the text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, struct, when, xxhash64

from flatworth.llm.arrays import (
    to_list_array,
    numbers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from flatworth.llm.corpus import (
    Columns,
    DocumentGroups,
    map_groups,
    map_cogroups,
    deduplicate_group,
)
from flatworth.llm.parcels import Entries, ShuffleCodec, block_size
from flatworth.llm.windows import AnchorRuns, SlidingWindows
from flatworth.scaling.sizing import stored, observe_metrics
from flatworth.session import get_max_task_rows

_OWN_HOME, _BY_WINDOW = -1, -2
_MAX_RARE_OCCURRENCES = 64
# A long document provides one candidate shard key per this many text units.
_UNITS_PER_SHARD = 1 << 14

_ANCHOR_REPORT_FIELDS = {"prints": "int", "counts": "int", "offers": "smallint"}
_ASSIGNMENT_FIELDS = {"prints": "int", "homes": "bigint"}
_LOCATIONS_SCHEMA = "first_doc bigint, first_start int, n_places bigint, doc_ids array<bigint>, starts array<int>"


@dataclass(frozen=True)
class Excerpts:
    """One row per group and distinct excerpt, with its ``home``, ``body``, ``digest`` and locations in the group."""

    rows: DataFrame
    n_bytes: int

    def examine(
        self,
        shard_fn: Callable[[pa.Table], pa.ListArray],
        finding_schema: str,
        shard_bytes: int,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard to get a list of findings (``finding_schema`` structs) per excerpt.

        ``shard_fn`` receives the distinct excerpts ordered by first occurrence, with ``shard``, ``body``,
        ``first_doc``, ``first_start`` and ``n_places``. The result joins ``findings`` and ``first_doc`` to each
        ``group`` that contains the excerpt, along with its ``doc_ids`` and ``starts`` in that group.
        """

        def process_shard(shard: pa.Table) -> Columns:
            ordered = shard.sort_by(
                [("first_doc", "ascending"), ("first_start", "ascending")]
            )
            with_findings = ordered.append_column("findings", shard_fn(ordered))
            return with_findings.filter(
                pc.greater(pc.list_value_length(with_findings["findings"]), 0)
            )

        shard_id = pmod(
            xxhash64("home"), lit(max(1, math.ceil(self.n_bytes / shard_bytes)))
        )
        distinct_df = (
            self.rows.withColumn("shard", shard_id)
            .repartition("shard")
            .groupBy("shard", "home", "digest", "body")
            .agg(
                F.min(struct("first_doc", "first_start")).alias("first"),
                F.sum("n_places").alias("n_places"),
            )
            .select("shard", "home", "digest", "body", "first.*", "n_places")
        )
        schema = f"home bigint, digest bigint, first_doc bigint, findings array<struct<{finding_schema}>>"
        findings_df = stored(
            map_groups(distinct_df, "shard", process_shard, schema), "findings"
        )
        locations_df = self.rows.select("home", "digest", "group", "doc_ids", "starts")
        return locations_df.join(findings_df, ["home", "digest"]).drop("home", "digest")


def find_recurring_excerpts(
    groups: DocumentGroups, windows: SlidingWindows
) -> Excerpts:
    """Return excerpts covering every occurrence of each recurring window, plus a few false positives."""
    max_task_rows = get_max_task_rows(groups.rows.sparkSession)
    groups_per_block = block_size(groups.count, max_direct=max_task_rows)
    reports = ShuffleCodec("group", "bucket", _ANCHOR_REPORT_FIELDS, groups_per_block)
    replies = ShuffleCodec("bucket", "group", _ASSIGNMENT_FIELDS, groups_per_block)
    reports_df = map_groups(
        groups.rows,
        "group",
        partial(_report_anchors, windows, groups.count, reports),
        reports.ddl,
    )
    assign_fn = partial(
        _assign_shards,
        min(_MAX_RARE_OCCURRENCES, max_task_rows // 10),
        max_task_rows // 4,
        reports,
        replies,
    )
    assignments_df = replies.delivered(
        map_groups(reports.delivered(reports_df), "bucket", assign_fn, replies.ddl)
    )
    schema = f"group int, home bigint, body binary, {_LOCATIONS_SCHEMA}"
    excerpts_df = map_cogroups(
        groups,
        assignments_df,
        partial(_extract_excerpts, windows, groups.count, replies),
        schema,
    )

    digest = xxhash64("body")
    shard_key = when(col("home") == _BY_WINDOW, digest).otherwise(col("home"))
    observed_df, metrics = observe_metrics(
        excerpts_df.withColumns({"digest": digest, "home": shard_key}),
        n_bytes=F.sum(length("body")),
    )
    return Excerpts(stored(observed_df, "excerpts"), metrics.get["n_bytes"] or 0)


def _anchor_keys(runs: AnchorRuns, n_buckets: int) -> np.ndarray:
    """Pack a bucket (high 32 bits) and a fingerprint (low 32 bits). Colliding anchors just share a shard key."""
    return ((runs.anchors >> 32) % n_buckets << 32 | runs.anchors & 0x7FFFFFFF).astype(
        np.int64
    )


def _report_anchors(
    windows: SlidingWindows, n_buckets: int, reports: ShuffleCodec, group: pa.Table
) -> Columns:
    units = windows.units(deduplicate_group(group)["text"])
    runs = windows.anchor_runs(units)
    rows = units.rows_at(runs.starts)
    candidate_keys = lengths_to_offsets(np.diff(units.offsets) // _UNITS_PER_SHARD + 1)[
        rows
    ]
    candidate_keys += (runs.starts - units.offsets[rows]) // _UNITS_PER_SHARD

    anchor_keys = _anchor_keys(runs, n_buckets)
    order = np.argsort(anchor_keys)
    key_offsets = run_offsets(anchor_keys[order])
    distinct_keys = anchor_keys[order[key_offsets[:-1]]]
    min_candidate_keys = (
        np.minimum.reduceat(candidate_keys[order], key_offsets[:-1]) & 0x7FFF
    )
    sender = group["group"][0].as_py()
    fingerprints = distinct_keys.astype(np.int32)
    return reports.pack(
        sender,
        distinct_keys >> 32,
        prints=fingerprints,
        counts=np.diff(key_offsets),
        offers=min_candidate_keys,
    )


def _assign_shards(
    max_rare: int,
    max_common: int,
    reports: ShuffleCodec,
    replies: ShuffleCodec,
    bucket: pa.Table,
) -> Columns:
    entries = reports.unpack(bucket)
    order = np.argsort(entries["prints"])
    fingerprints = entries["prints"][order]
    group_ids = entries["group"][order]
    fingerprint_offsets = run_offsets(fingerprints)
    counts = np.add.reduceat(
        entries["counts"][order], fingerprint_offsets[:-1], dtype=np.int64
    )
    min_candidate_keys = np.minimum.reduceat(
        group_ids << 15 | entries["offers"][order], fingerprint_offsets[:-1]
    )
    anchor_shard_keys = np.select(
        [counts <= max_rare, counts <= max_common],
        [min_candidate_keys, _OWN_HOME],
        _BY_WINDOW,
    )

    recurring = np.flatnonzero(np.repeat(counts > 1, np.diff(fingerprint_offsets)))
    recurring = recurring[np.argsort(group_ids[recurring])]
    shard_keys = np.repeat(anchor_shard_keys, np.diff(fingerprint_offsets))[recurring]
    return replies.pack(
        bucket["bucket"][0].as_py(),
        group_ids[recurring],
        prints=fingerprints[recurring],
        homes=shard_keys,
    )


def _extract_excerpts(
    windows: SlidingWindows,
    n_buckets: int,
    replies: ShuffleCodec,
    docs: pa.Table,
    assigned: pa.Table,
) -> Columns:
    units = windows.units(docs["text"])
    starts, ends, shard_keys = _assigned_window_ranges(
        windows.anchor_runs(units), n_buckets, replies.unpack(assigned)
    )
    bodies = units.cut(starts, ends + windows.width - 1).to_arrow().dictionary_encode()
    order = np.argsort(numbers(bodies.indices), stable=True)
    body_offsets = run_offsets(numbers(bodies.indices)[order])

    rows = units.rows_at(starts)[order]
    first_indices = body_offsets[:-1]
    doc_ids = numbers(docs["doc_id"])[rows]
    starts = starts[order] - units.offsets[rows]
    return {
        "group": docs["group"].take(rows[first_indices]),
        "home": shard_keys[order[first_indices]],
        "body": bodies.dictionary,
        "first_doc": doc_ids[first_indices],
        "first_start": starts[first_indices],
        "n_places": np.diff(body_offsets),
        "doc_ids": to_list_array(body_offsets, doc_ids),
        "starts": to_list_array(body_offsets, starts),
    }


def _assigned_window_ranges(
    runs: AnchorRuns, n_buckets: int, assigned: Entries
) -> tuple[np.ndarray, ...]:
    """Return the start window, exclusive end window and shard key of each excerpt, in text order."""
    recurring_keys = pa.array(assigned["bucket"] << 32 | assigned["prints"])
    anchor_keys = _anchor_keys(runs, n_buckets)
    entry_indices = numbers(pc.index_in(anchor_keys, recurring_keys).fill_null(-1))
    matched = np.flatnonzero(entry_indices >= 0)
    starts = runs.starts[matched]
    ends = runs.ends[matched]
    shard_keys = assigned["homes"][entry_indices[matched]]
    shard_keys = np.where(
        shard_keys == _OWN_HOME, _BY_WINDOW - 1 - anchor_keys[matched], shard_keys
    )

    n_parts = np.where(shard_keys == _BY_WINDOW, ends - starts, 1)
    starts = concat_ranges(starts, n_parts)
    shard_keys = np.repeat(shard_keys, n_parts)
    ends = np.where(shard_keys == _BY_WINDOW, starts + 1, np.repeat(ends, n_parts))

    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (
        (starts[1:] != ends[:-1])
        | (shard_keys[1:] != shard_keys[:-1])
        | (shard_keys[1:] < 0)
    )
    return starts[is_boundary[:-1]], ends[is_boundary[1:]], shard_keys[is_boundary[1:]]
