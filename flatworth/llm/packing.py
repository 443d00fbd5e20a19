"""Pack documents into training sequences with best-fit decreasing, splitting only those longer than a sequence.

Only piece lengths are shuffled. Pieces are hash-partitioned into shards of similar size and length distribution,
which are packed independently. Compared with global packing, this costs about one extra sequence per shard.
"""

import math
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from flatworth.errors import ConfigurationError
from flatworth.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_struct_array,
)
from flatworth.llm.best_fit import pack_best_fit
from flatworth.llm.corpus import Columns, select_docs_with_id, map_groups
from flatworth.llm.tokens import TokenIds, Vocabulary
from flatworth.scaling.sizing import pin

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACEMENT_SCHEMA = f"doc_id bigint, {_PIECE_SCHEMA}, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    shard_pieces: int = 25_000,
) -> DataFrame:
    """Assign every token in the corpus to a sequence of at most ``capacity`` tokens.

    Longer documents are split into full-length pieces, with any remainder in the first piece. The result has one row
    per piece: ``doc_id``, the index ``piece``, its ``start`` and ``length`` in the document's token ids, the checksum
    ``ids_crc32`` of those ids as little-endian 32-bit integers, and its ``sequence_id`` and ``offset``.

    Null or empty texts encode to just the end token. Pieces of equal length are placed in id order. Rows with a null
    id are dropped, duplicate ids count once, extra columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ConfigurationError("a sequence must hold at least one token")
    split_df = vocabulary.map_ids(
        select_docs_with_id(docs),
        partial(_cut, capacity),
        f"doc_id bigint, precedence bigint, pieces array<struct<{_PIECE_SCHEMA}>>",
    )
    deduplicated_df = split_df.groupBy("doc_id").agg(
        max_by("pieces", "precedence").alias("pieces")
    )
    pieces = pin(deduplicated_df.select("doc_id", inline("pieces")))
    shard_id = pmod(
        xxhash64("doc_id", "piece"),
        lit(max(1, math.ceil(pieces.n_rows / shard_pieces))),
    )
    return map_groups(
        pieces.frame.withColumn("shard", shard_id),
        "shard",
        partial(_pack_shard, capacity),
        _PLACEMENT_SCHEMA,
    )


def build_packed_sequences(
    docs: DataFrame, placements: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build ``ids``, ``doc_ids`` and ``offsets`` for each ``sequence_id`` assigned by :func:`pack_documents`."""
    encoded_df = vocabulary.map_ids(
        select_docs_with_id(docs),
        _with_token_ids,
        "doc_id bigint, precedence bigint, ids array<int>",
    )
    deduplicated_df = encoded_df.groupBy("doc_id").agg(
        max_by("ids", "precedence").alias("ids")
    )
    token_ids = F.slice(
        "ids", (col("start") + 1).cast("int"), col("length").cast("int")
    ).alias("ids")
    parts = sort_array(collect_list(struct("offset", "doc_id", token_ids)))
    sequences_df = (
        placements.join(deduplicated_df, "doc_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences_df.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _cut(capacity: int, docs: pa.RecordBatch, tokens: TokenIds) -> Columns:
    n_tokens = np.diff(tokens.offsets)
    n_pieces = -(-n_tokens // capacity)
    rows = lengths_to_segment_ids(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    ends = n_tokens[rows] - (n_pieces[rows] - 1 - piece_indices) * capacity
    starts = np.maximum(ends - capacity, 0)
    doc_offsets = tokens.offsets[rows]
    checksums = np.array(
        [
            zlib.crc32(tokens.ids[start:end])
            for start, end in zip(doc_offsets + starts, doc_offsets + ends)
        ]
    )
    pieces = to_struct_array(
        piece=piece_indices, start=starts, length=ends - starts, ids_crc32=checksums
    )
    return {
        "doc_id": docs["doc_id"],
        "precedence": docs["precedence"],
        "pieces": to_list_array(lengths_to_offsets(n_pieces), pieces),
    }


def _with_token_ids(docs: pa.RecordBatch, tokens: TokenIds) -> Columns:
    return {
        "doc_id": docs["doc_id"],
        "precedence": docs["precedence"],
        "ids": to_list_array(tokens.offsets, tokens.ids),
    }


def _pack_shard(capacity: int, pieces: pa.Table) -> Columns:
    ordered = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    bins, offsets = np.array(
        list(pack_best_fit(ordered["length"].to_pylist(), capacity))
    ).T
    placements = {
        "sequence_id": (ordered["shard"][0].as_py() << 32) + bins,
        "offset": offsets,
    }
    return dict(zip(ordered.column_names, ordered.columns)) | placements
