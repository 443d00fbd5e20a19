"""Benchmark decontamination: find training documents that contain test set items.

Each document is split into passages with 50% overlap, and each passage queries a BM25 index of the items. All
candidates above the threshold are verified by word n-gram overlap, separately for the question and the answer.
Matching ignores case and punctuation. The index is broadcast, so the search does not shuffle documents. A test set
too large for one broadcast is sharded and searched in several passes, with at most one index per machine at a time.
Term statistics always cover the whole test set, so scores do not depend on the number of shards.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    left,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from flatworth.frames import union_all
from flatworth.llm.arrays import (
    to_list_array,
    numbers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    window_hashes,
)
from flatworth.llm.bm25 import Bm25Index, CollectionStats
from flatworth.llm.corpus import Columns, map_batches, text_or_empty
from flatworth.llm.texts import Words, slice_batches
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import pin, stored, observe_metrics
from flatworth.session import get_broadcast_threshold, add_library_to_worker_path

_SCORE_FIELDS = ["bm25", "question_overlap", "answer_overlap"]
_MATCHES_TYPE = f"array<struct<item_id: bigint, {', '.join(f'{score}: double' for score in _SCORE_FIELDS)}>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), **dict.fromkeys(_SCORE_FIELDS, pa.float64())})
)
_INDEX_BYTES_PER_TEXT_BYTE = 6
_INDEX_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Overlap is the fraction of words in a question or answer covered by n-grams of length ``gram_words`` that also
    occur near a retrieved passage. Both parts must reach ``min_overlap``, or one must reach ``min_overlap_alone``.
    Text shorter than ``min_item_words`` would match common phrases, so such items are ignored and such parts cannot
    trigger a match on their own.
    """

    passage_words: int = 128
    min_bm25: float = 0.4
    gram_words: int = 3
    min_overlap: float = 0.5
    min_overlap_alone: float = 0.8
    min_item_words: int = 8


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer`` at the last question mark, or near the midpoint if it has none."""
    text = text_or_empty()
    midpoint = (length(text) / 2).cast("int")
    word_boundary = midpoint + length(
        regexp_extract(substr(text, midpoint + 1), r"^\S*", 0)
    )
    split_pos = when(
        text.contains("?"), length(text) - length(substring_index(text, "?", -1))
    ).otherwise(word_boundary)
    return benchmark.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 1).alias("answer"),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the scored ``matches`` for each input row.

    ``items`` has ``item_id``, ``question`` and ``answer``. Null strings are treated as empty, an empty question or
    answer counts as matched, and items are deduplicated. Texts and items are never truncated, and all tied items are
    returned. Rows with null or duplicate ids are processed normally, and extra columns are ignored. If ``items`` is
    empty, nothing is flagged; if ``docs`` is empty, the result is empty.
    """
    matched = _with_matches(docs.select("doc_id", "text"), items, criteria)
    return matched.select(
        "row.doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def filter_uncontaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the rows not flagged by :func:`find_contamination`, preserving all columns."""
    return (
        _with_matches(docs, items, criteria).where(size("matches") == 0).select("row.*")
    )


def _with_matches(
    docs: DataFrame, items: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``matches`` sorted by item id."""
    spark = docs.sparkSession
    row = struct("*").alias("row")
    add_library_to_worker_path(spark)
    text_cols = [
        make_valid_utf8(col(name).cast("string")).alias(name)
        for name in ("question", "answer")
    ]
    distinct_items = pin(
        items.select(col("item_id").cast("bigint"), *text_cols).distinct()
    )
    index_bytes = (
        distinct_items.text_bytes * _INDEX_BYTES_PER_TEXT_BYTE
        + distinct_items.n_rows * _INDEX_BYTES_PER_ITEM
    )
    n_shards = math.ceil(index_bytes / get_broadcast_threshold(spark))
    if n_shards <= 1:
        index = spark.sparkContext.broadcast(
            ItemMatcher(distinct_items.frame.toArrow(), criteria)
        )
        return docs.select(row, sort_array(_matches(index)).alias("matches"))

    # Ids may be null or duplicated, so use a digest of the text as the join key for each shard's matches.
    digest = sha2(text_or_empty(), 256).alias("digest")
    shard_matches = []
    for matcher in _iter_shard_matchers(distinct_items.frame, n_shards, criteria):
        index = spark.sparkContext.broadcast(matcher)
        shard_matches.append(
            stored(
                docs.select(digest, explode(_matches(index)).alias("match")).distinct(),
                "matches",
            )
        )
        index.destroy()
    merged = (
        union_all(shard_matches)
        .groupBy("digest")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    joined = join_lookup(docs.select(row, digest), pin(merged), ["digest"])
    return joined.select(
        "row", coalesce("matches", array().cast(_MATCHES_TYPE)).alias("matches")
    )


def _iter_shard_matchers(
    items: DataFrame, n_shards: int, criteria: ContaminationCriteria
) -> Iterator["ItemMatcher"]:
    """Hash-partition the items and lazily build one matcher per shard, using global term statistics."""

    def chunk_items(batch: pa.RecordBatch) -> Columns:
        chunks = _ItemChunks(pa.table(batch), criteria)
        terms = to_list_array(
            lengths_to_offsets(chunks.lengths), chunks.indexed.view(np.int64)
        )
        return {"shard": batch["shard"].take(chunks.item_of), "terms": terms}

    sharded_items = items.withColumn(
        "shard", pmod(xxhash64(*items.columns), lit(n_shards))
    )
    chunks = map_batches(
        sharded_items,
        lambda batches: map(chunk_items, batches),
        "shard bigint, terms array<bigint>",
    )
    observed, metrics = observe_metrics(chunks, mean_length=avg(size("terms")))
    terms = stored(observed, "item-pieces").select(
        "shard", explode(array_distinct("terms")).alias("term")
    )
    counts = terms.groupBy("term").agg(
        count("*").alias("n"), collect_set("shard").alias("shards")
    )
    counts = stored(counts, "item-terms")
    for (shard,) in sharded_items.select("shard").distinct().collect():
        shard_terms = (
            counts.where(array_contains("shards", shard)).select("term", "n").toArrow()
        )
        doc_freq = pd.Series(
            numbers(shard_terms["n"]), numbers(shard_terms["term"]).view(np.uint64)
        )
        global_stats = CollectionStats(
            metrics.get["n_rows"], metrics.get["mean_length"], doc_freq
        )
        yield ItemMatcher(
            sharded_items.where(col("shard") == shard).toArrow(), criteria, global_stats
        )


def _matches(index: Broadcast) -> Column:
    def match(texts: pa.Array) -> pa.Array:
        matches = []
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            words = Words.terms_of(batch["text"])
            matches += index.value.match(words.hashes(), words.offsets)
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    return arrow_udf(match, _MATCHES_TYPE)(text_or_empty())


class _ItemChunks:
    """Tokenized benchmark items, split into chunks for indexing.

    A chunk is at most half a passage long, so any occurrence of it is fully contained in at least one passage.
    """

    def __init__(self, items: pa.Table, criteria: ContaminationCriteria) -> None:
        texts = pa.concat_arrays(
            [items["question"].combine_chunks(), items["answer"].combine_chunks()]
        )
        words = Words.terms_of(
            texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel())
        )
        self.terms = words.hashes()
        self.parts = words.offsets

        item_lengths = np.diff(self.parts[::2])
        n_chunks = -(-item_lengths // (criteria.passage_words // 2)) * (
            item_lengths >= criteria.min_item_words
        )
        self.item_of = lengths_to_segment_ids(n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        start, end = (
            item_lengths[self.item_of] * boundary // n_chunks[self.item_of]
            for boundary in (chunk_idx, chunk_idx + 1)
        )
        self.indexed = self.terms[
            concat_ranges(self.parts[2 * self.item_of] + start, end - start)
        ]
        self.lengths = end - start


class ItemMatcher:
    """Matches texts against indexed benchmark items. For a shard, ``whole`` holds the full test set's statistics."""

    def __init__(
        self,
        items: pa.Table,
        criteria: ContaminationCriteria,
        whole: CollectionStats | None = None,
    ) -> None:
        items = items.sort_by([(column, "ascending") for column in items.column_names])
        chunks = _ItemChunks(items, criteria)
        self._criteria = criteria
        self._stride = criteria.passage_words // 2
        self._item_ids = items["item_id"].to_pylist()
        self._terms = chunks.terms
        self._parts = chunks.parts
        self._item_of, self._index = chunks.item_of, None
        if len(chunks.indexed):
            self._index = Bm25Index(
                chunks.indexed, chunks.lengths, criteria.min_bm25, whole=whole
            )

    def match(self, terms: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        """Return the matching items for each text, given its term hashes.

        Each match is a tuple of item id, best BM25 score, question overlap and answer overlap.
        """
        matches = [[] for _ in offsets[1:]]
        if self._index is None:
            return matches
        stride = self._stride
        n_passages = np.maximum(-(-np.diff(offsets) // stride) - 1, 1)
        rows = lengths_to_segment_ids(n_passages)
        starts = offsets[rows] + concat_ranges(0, n_passages) * stride
        ends = np.minimum(starts + 2 * stride, offsets[rows + 1])
        context_starts = np.maximum(starts - stride, offsets[rows])
        context_ends = np.minimum(ends + stride, offsets[rows + 1])

        candidates = defaultdict(dict)
        for passage, chunk, score in self._index.search(terms, starts, ends):
            scores = candidates[rows[passage], self._item_of[chunk]]
            scores[passage] = max(score, scores.get(passage, 0))
        for (row, item), scores in sorted(candidates.items()):
            contexts = [
                terms[context_starts[passage] : context_ends[passage]]
                for passage in scores
            ]
            if overlaps := self._verified(item, contexts):
                matches[row].append(
                    (self._item_ids[item], min(max(scores.values()), 1.0), *overlaps)
                )
        return matches

    def _verified(
        self, item: int, contexts: list[np.ndarray]
    ) -> tuple[float, float] | None:
        start, answer_start, end = self._parts[2 * item : 2 * item + 3]
        question_overlap = self._overlap(self._terms[start:answer_start], contexts)
        answer_overlap = self._overlap(self._terms[answer_start:end], contexts)
        criteria = self._criteria
        parts = [
            (question_overlap, answer_start - start),
            (answer_overlap, end - answer_start),
        ]
        single_part_match = any(
            overlap >= criteria.min_overlap_alone and n_words >= criteria.min_item_words
            for overlap, n_words in parts
        )
        return (
            (question_overlap, answer_overlap)
            if single_part_match
            or min(question_overlap, answer_overlap) >= criteria.min_overlap
            else None
        )

    def _overlap(self, terms: np.ndarray, contexts: list[np.ndarray]) -> float:
        if not len(terms):
            return 1.0
        ngram_size = min(self._criteria.gram_words, len(terms))
        context_ngrams = set(
            np.concatenate(
                [window_hashes(context, ngram_size) for context in contexts]
            ).tolist()
        )
        is_matched = [
            ngram in context_ngrams
            for ngram in window_hashes(terms, ngram_size).tolist()
        ]
        return float(np.convolve(is_matched, np.ones(ngram_size, dtype=bool)).mean())
