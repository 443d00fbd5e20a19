"""Write a corpus as pre-shuffled binary shards that a trainer reads sequentially.

Documents are concatenated within their groups and split into sequences. A keyed permutation assigns each sequence a
global slot without a sort or a lookup table. Each shard holds a range of slots as fixed-length records, so a slot's
file and byte offset can be computed directly and a trainer can resume from just a slot number.

    FOLDER/shards/FIRST/part-N-*   shard FIRST + N. Per slot: token ids padded with the end id, then the 64-bit
                                   slot number, all little-endian
    FOLDER/index/                  per slot: record location, number of non-padding tokens, and source documents
    FOLDER/layout.json             the sizes; written last, so it also serves as the completion marker
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    lit,
    shiftright,
    substring,
    unhex,
)

from flatworth.errors import ConfigurationError, NotSaved
from flatworth.llm.arrays import (
    to_list_array,
    numbers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from flatworth.llm.corpus import (
    Columns,
    assign_hash_groups,
    map_groups,
    deduplicate_group,
)
from flatworth.llm.feistel import permute_position
from flatworth.llm.texts import Texts, slice_batches
from flatworth.llm.tokens import SLICE_BYTES, Vocabulary
from flatworth.scaling.running import RunningAggregate, with_running
from flatworth.scaling.sizing import pin, stored
from flatworth.session import eager_shuffle_cleanup
from flatworth.sources.paths import SharedPath

_SEQUENCE_SCHEMA = "group int, number bigint, n_tokens int, doc_ids array<bigint>, doc_offsets array<bigint>, record binary"
_SHARD_NUMBER_PATTERN = re.compile(r"/(\d+)/part-(\d+)-[^/]*$")
# Write shards in this many waves so that shuffle files hold only one wave's token ids at a time.
_WAVES = 3
_SLOT_BYTES = 8
_RECORDS_PER_BATCH = 512


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot."""

    n_sequences: int
    sequence_tokens: int
    shard_sequences: int
    id_bytes: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardLayout:
        """Load the layout of a complete set of shards."""
        path = SharedPath(spark, folder) / "layout.json"
        if not path.exists():
            raise NotSaved(f"{folder} holds no complete set of shards")
        return cls(**path.read_json())

    @property
    def stride(self) -> int:
        """The record size in bytes."""
        return self.sequence_tokens * self.id_bytes + _SLOT_BYTES

    def decode(self, records: bytes) -> np.ndarray:
        """Decode complete records into a matrix of token ids, one row per record."""
        rows = np.frombuffer(records, f"<u{self.id_bytes}").reshape(
            -1, self.stride // self.id_bytes
        )
        return rows[:, : self.sequence_tokens]


def write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    permutation_key: str,
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
) -> ShardLayout:
    """Write every token of the corpus to a new folder, with sequence order determined by ``permutation_key``.

    The output bytes depend on the documents and arguments, not on the cluster or input partitioning. Only the last
    sequence of each document group is padded. A null or empty text produces just the end id, and a long text spans
    as many sequences as needed. Rows with a null id are dropped, duplicate ids count once, extra columns are
    ignored, and empty input gives a shard set with no sequences.
    """
    if min(sequence_tokens, shard_sequences) < 1:
        raise ConfigurationError("sequences and shards must not be empty")
    spark = docs.sparkSession
    id_bytes = 2 if vocabulary.size() <= 1 << 16 else 4
    split_group = partial(_split_into_sequences, vocabulary, sequence_tokens, id_bytes)
    sequences = stored(
        map_groups(
            assign_hash_groups(docs, for_all_cores=False).rows,
            "group",
            split_group,
            _SEQUENCE_SCHEMA,
        ),
        "sequences",
    )

    group_sizes = pin(
        sequences.groupBy("group").count().withColumn("corpus", lit(0)),
        total=F.sum("count"),
    )
    group_offsets = group_sizes.derive(
        with_running(
            group_sizes,
            ["corpus"],
            ["group"],
            first=RunningAggregate("sum", "count", "before"),
        )
    )
    layout = ShardLayout(
        group_sizes.totals["total"] or 0, sequence_tokens, shard_sequences, id_bytes
    )

    sharded_df = (
        sequences.join(group_offsets.for_join(), "group")
        .withColumn("sequence_no", col("first") + col("number"))
        .withColumn(
            "slot",
            permute_position(col("sequence_no"), layout.n_sequences, permutation_key),
        )
        .withColumn("shard", expr(f"slot div {shard_sequences}").cast("int"))
        .withColumn("byte_offset", col("slot") % shard_sequences * layout.stride)
    )
    shards = range(max(1, math.ceil(layout.n_sequences / shard_sequences)))
    wave_size = math.ceil(len(shards) / _WAVES)
    for first_shard in shards[::wave_size]:
        _write_records(
            sharded_df,
            shards[first_shard : first_shard + wave_size],
            f"{folder}/shards/{first_shard:08}",
        )
    index = sharded_df.select(
        "slot",
        "shard",
        "byte_offset",
        "sequence_no",
        "n_tokens",
        "doc_ids",
        "doc_offsets",
    )
    index.write.parquet(f"{folder}/index")
    (SharedPath(spark, folder) / "layout.json").write_json(asdict(layout))
    return layout


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``shard``, ``byte_offset``, pre-shuffle ``sequence_no``, ``n_tokens`` and ``doc_ids`` of each ``slot``.

    ``doc_offsets`` holds each document's start offset, which is negative if it began in an earlier sequence.
    """
    return spark.read.parquet(f"{folder}/index")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``slot`` with its raw binary ``ids``. Records are read one at a time, regardless of shard size."""
    slot_bytes = concat(
        *(substring("record", -i, 1) for i in range(1, _SLOT_BYTES + 1))
    )
    stride = ShardLayout.load(spark, folder).stride
    return _read_fixed_length_records(spark, f"{folder}/shards/*", stride).select(
        conv(F.hex(slot_bytes), 16, 10).cast("bigint").alias("slot"),
        substring("record", 1, stride - _SLOT_BYTES).alias("ids"),
    )


def stream_sequences(
    folder: str, layout: ShardLayout, from_slot: int = 0
) -> Iterator[np.ndarray]:
    """Stream each slot's token ids to a trainer without Spark, seeking directly to ``from_slot``."""
    filesystem, path = fs.FileSystem.from_uri(f"{folder}/shards")
    matches = (
        _SHARD_NUMBER_PATTERN.search(info.path)
        for info in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    )
    shard_paths = {
        int(match[1]) + int(match[2]): match.string for match in matches if match
    }
    for shard in range(from_slot // layout.shard_sequences, len(shard_paths)):
        with filesystem.open_input_file(shard_paths[shard]) as file:
            file.seek(
                min(
                    max(from_slot - shard * layout.shard_sequences, 0) * layout.stride,
                    file.size(),
                )
            )
            while records := file.read(_RECORDS_PER_BATCH * layout.stride):
                yield from layout.decode(records)


def _read_fixed_length_records(
    spark: SparkSession, path_glob: str, stride: int
) -> DataFrame:
    """Read fixed-length binary records through the JVM API.

    Spark has no DataFrame source for them, and its Python reader would pass every record through a Python worker.
    """
    records = spark._jsc.binaryRecords(path_glob, stride).rdd()
    binary_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").BINARY()
    return DataFrame(
        spark._jsparkSession.createDataset(records, binary_encoder).toDF(), spark
    ).toDF("record")


def _split_into_sequences(
    vocabulary: Vocabulary, length: int, id_bytes: int, group: pa.Table
) -> Columns:
    docs = deduplicate_group(group)
    id_type = np.dtype(f"<u{id_bytes}")
    id_arrays, doc_lengths = [], []
    for batch in slice_batches([docs], SLICE_BYTES):
        tokens = vocabulary.encode(batch["text"])
        id_arrays.append(tokens.ids.astype(id_type))
        doc_lengths.append(np.diff(tokens.offsets))
    offsets = lengths_to_offsets(np.concatenate(doc_lengths))
    ids = np.concatenate(
        [*id_arrays, np.full(-offsets[-1] % length, vocabulary.end_id, id_type)]
    )

    starts = np.arange(0, offsets[-1], length)
    ends = np.minimum(starts + length, offsets[-1])
    first_doc = np.searchsorted(offsets, starts, "right") - 1
    n_docs = np.searchsorted(offsets, ends) - first_doc
    doc_indices = concat_ranges(first_doc, n_docs)
    return {
        "group": pa.repeat(group["group"][0], len(starts)),
        "number": np.arange(len(starts)),
        "n_tokens": ends - starts,
        "doc_ids": to_list_array(
            lengths_to_offsets(n_docs), numbers(docs["doc_id"])[doc_indices]
        ),
        "doc_offsets": to_list_array(
            lengths_to_offsets(n_docs),
            offsets[doc_indices] - starts[lengths_to_segment_ids(n_docs)],
        ),
        "record": Texts(
            ids.view(np.uint8), np.append(starts, len(ids)) * id_bytes
        ).to_arrow(),
    }


def _write_records(sharded_df: DataFrame, shards: range, folder: str) -> None:
    """Write the given shards as binary files, each sorted by slot.

    Spark's text writer copies bytes unchanged, and its committer discards output from failed and duplicate tasks.
    It requires a line separator, so a zero byte is used, which doubles as the slot's most significant byte.
    """
    slot_bytes = (
        unhex(F.hex(shiftright("slot", 8 * i).bitwiseAND(255)))
        for i in range(_SLOT_BYTES - 1)
    )
    wave_df = sharded_df.where(col("shard").between(shards[0], shards[-1]))
    sorted_df = wave_df.repartitionById(
        len(shards), col("shard") - shards[0]
    ).sortWithinPartitions("slot")
    lines = sorted_df.select(concat("record", *slot_bytes).cast("string"))
    with eager_shuffle_cleanup(sharded_df.sparkSession):
        lines.write.option("maxRecordsPerFile", 0).text(
            folder, compression="none", lineSep="\0"
        )
