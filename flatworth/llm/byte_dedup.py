"""Exact substring deduplication: find repeated byte strings and remove those that occur in an earlier document.

Candidate excerpts are shuffled into small shards. Each shard builds an enhanced suffix array and scans it for
maximal repeats and all their occurrences. A repeat that extends past an excerpt is continued by an overlapping
repeat group elsewhere. Together the groups cover every repeated byte, which is sufficient for removal. To list
the repeats, the groups are first extended to their full length.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, max_by

from flatworth.llm.arrays import (
    span_coverage_mask,
    flat,
    to_list_array,
    merge_spans,
    numbers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_struct_array,
)
from flatworth.llm.corpus import Columns, group_bytes, assign_hash_groups, map_cogroups
from flatworth.llm.excerpts import find_recurring_excerpts
from flatworth.llm.repeat_groups import find_maximal_repeats
from flatworth.llm.suffix_array import EnhancedSuffixArray
from flatworth.llm.texts import Texts
from flatworth.llm.windows import SlidingWindows
from flatworth.scaling.sizing import stored

_OCCURRENCE_SCHEMA = "repeat_id bigint, offset int, length int"
_REMOVAL_SPAN_SCHEMA = "start int, end int, spares_first_doc boolean"
_RESULT_SCHEMA = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, spans array<struct<start: int, end: int>>"

# A suffix array and its working arrays use about 100 times the memory of the input text.
_SHARDS_PER_GROUP = 32


class _Occurrences(NamedTuple):
    """Parallel arrays with one element per occurrence of a repeat in a shard's distinct excerpts."""

    repeat: np.ndarray
    excerpt: np.ndarray
    position: np.ndarray
    length: np.ndarray
    first_doc: np.ndarray


def maximal_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_bytes``, within or across documents.

    A repeat is maximal if extending it by one byte on either side would lose an occurrence. The results cover every
    repeated byte. A repeat may be omitted only if each of its ``min_bytes`` windows also occurs elsewhere.

    ``repeat_id``, ``length``, ``n_occurrences`` and ``first_doc_id`` describe the repeat; ``doc_id`` and ``start``
    locate the occurrence. Input edge cases are handled as in :func:`remove_repeated_bytes`.
    """
    groups = assign_hash_groups(docs)
    excerpts = find_recurring_excerpts(groups, SlidingWindows(min_bytes, "bytes"))
    excerpt_repeats = excerpts.examine(
        partial(_list_occurrences, min_bytes), _OCCURRENCE_SCHEMA, _shard_bytes(docs)
    )
    occurrences = excerpt_repeats.select(
        "findings", inline(arrays_zip("doc_ids", "starts"))
    ).select("*", inline("findings"))
    location_cols = col("doc_ids").alias("doc_id"), (
        col("starts") + col("offset")
    ).alias("start")
    texts = groups.rows.groupBy("doc_id").agg(
        max_by("text", "precedence").cast("binary").alias("data")
    )
    return find_maximal_repeats(
        stored(occurrences.select("repeat_id", "length", *location_cols), "repeats"),
        stored(texts, "texts"),
    )


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every span of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Duplicates are detected against the original input. Returns one row per document with ``doc_id``, the ``kept``
    bytes (which may end mid-character), ``n_bytes``, ``n_removed`` and the maximal removed ``spans``.

    Null text is treated as empty, and texts are never truncated. Among identical texts, the smallest id is kept.
    Rows with null ids are dropped, duplicate ids count once, and extra columns are ignored. Empty input returns an
    empty result.
    """
    groups = assign_hash_groups(docs)
    excerpts = find_recurring_excerpts(groups, SlidingWindows(min_bytes, "bytes"))
    removal_spans = excerpts.examine(
        partial(_list_removal_spans, min_bytes),
        _REMOVAL_SPAN_SCHEMA,
        _shard_bytes(docs),
    )
    return map_cogroups(groups, removal_spans, _remove_spans, _RESULT_SCHEMA)


def _shard_bytes(docs: DataFrame) -> int:
    return max(1, group_bytes(docs.sparkSession) // _SHARDS_PER_GROUP)


def _find_occurrences(
    min_bytes: int, excerpts: pa.Table, bodies: Texts
) -> _Occurrences:
    suffix_array = EnhancedSuffixArray.of(bodies)
    start, end, length = suffix_array.maximal_repeats(min_bytes)
    counts = end - start
    position = suffix_array.starts[concat_ranges(start, end - start)]

    # A duplicated excerpt is indexed only once, so it is a repeat even if no suffix array interval reports it.
    n_copies = numbers(excerpts["n_places"])
    body_length = np.diff(bodies.offsets)
    excerpt = np.searchsorted(bodies.offsets, position, "right") - 1
    unreported = np.setdiff1d(
        np.flatnonzero(n_copies > 1),
        excerpt[np.repeat(length, counts) == body_length[excerpt]],
    )
    counts = np.append(counts, np.ones_like(unreported))
    length = np.append(length, body_length[unreported])
    excerpt = np.append(excerpt, unreported)
    position = np.append(position, bodies.offsets[unreported])

    repeat = lengths_to_segment_ids(counts)
    repeat_starts = lengths_to_offsets(counts)[:-1]
    first_doc = np.minimum.reduceat(
        numbers(excerpts["first_doc"])[excerpt], repeat_starts
    )
    return _Occurrences(repeat, excerpt, position, length[repeat], first_doc[repeat])


def _list_occurrences(min_bytes: int, excerpts: pa.Table) -> pa.ListArray:
    bodies = Texts.of(excerpts["body"])
    occurrences = _find_occurrences(min_bytes, excerpts, bodies)
    entries = to_struct_array(
        repeat_id=(excerpts["shard"][0].as_py() << 32) + occurrences.repeat,
        offset=occurrences.position - bodies.offsets[occurrences.excerpt],
        length=occurrences.length,
    )
    return _group_by_row(entries, occurrences.excerpt, len(excerpts))


def _list_removal_spans(min_bytes: int, excerpts: pa.Table) -> pa.ListArray:
    """Merge occurrences into removal spans per excerpt, so that fewer fan out to each copy of the excerpt."""
    bodies = Texts.of(excerpts["body"])
    occurrences = _find_occurrences(min_bytes, excerpts, bodies)
    seen_earlier = (
        occurrences.first_doc < numbers(excerpts["first_doc"])[occurrences.excerpt]
    )
    copied_later = (
        ~seen_earlier & (numbers(excerpts["n_places"]) > 1)[occurrences.excerpt]
    )

    rows, spans = [], []
    for mask, keep_first in (seen_earlier, False), (copied_later, True):
        position = occurrences.position[mask]
        row, start, end = _merge_spans_per_text(
            bodies,
            occurrences.excerpt[mask],
            position,
            position + occurrences.length[mask],
        )
        rows.append(row)
        spans.append(
            to_struct_array(
                start=start, end=end, spares_first_doc=np.full(len(row), keep_first)
            )
        )
    return _group_by_row(pa.concat_arrays(spans), np.concatenate(rows), len(excerpts))


def _remove_spans(docs: pa.Table, excerpts: pa.Table) -> Columns:
    span_excerpt, span_start, span_end, keep_first = flat(
        excerpts["findings"], "start", "end", "spares_first_doc"
    )
    excerpt, doc_id = flat(excerpts["doc_ids"])
    span_offsets = np.searchsorted(span_excerpt, np.arange(len(excerpts) + 1))
    n_spans = np.diff(span_offsets)[excerpt]
    copy_idx = lengths_to_segment_ids(n_spans)
    span_idx = concat_ranges(span_offsets[excerpt], n_spans)
    should_remove = ~(
        keep_first[span_idx]
        & (doc_id == numbers(excerpts["first_doc"])[excerpt])[copy_idx]
    )
    copy_idx = copy_idx[should_remove]
    span_idx = span_idx[should_remove]

    texts = Texts.of(docs["text"])
    row = np.searchsorted(numbers(docs["doc_id"]), doc_id[copy_idx])
    excerpt_start = texts.offsets[row] + flat(excerpts["starts"])[1][copy_idx]
    row, start, end = _merge_spans_per_text(
        texts,
        row,
        excerpt_start + span_start[span_idx],
        excerpt_start + span_end[span_idx],
    )
    is_removed = span_coverage_mask(
        len(texts.data), texts.offsets[row] + start, texts.offsets[row] + end
    )
    n_bytes = np.diff(texts.offsets)
    n_removed = np.bincount(row, end - start, len(docs)).astype(np.int64)
    return {
        "doc_id": docs["doc_id"],
        "kept": Texts(
            texts.data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
        ).to_arrow(),
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": _group_by_row(to_struct_array(start=start, end=end), row, len(docs)),
    }


def _merge_spans_per_text(
    texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge buffer spans within each text. Return each span's row index and its start and end relative to that text."""
    padded_offsets = texts.offsets + np.arange(len(texts.offsets))
    starts, ends = merge_spans(starts + rows, ends + rows)
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    return rows, starts - padded_offsets[rows], ends - padded_offsets[rows]


def _group_by_row(items: pa.Array, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets(np.bincount(rows, minlength=n_rows)),
        items.take(np.argsort(rows, stable=True)),
    )
