"""Test that tokenized documents round-trip through shuffled binary shards."""

import hashlib
import math
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from flatworth.errors import NotSaved
from flatworth.llm.feistel import permute_position
from flatworth.llm.plans import standard_vocabulary
from flatworth.llm.training_order import (
    ShardLayout,
    read_index,
    read_shards,
    stream_sequences,
    write_shards,
)
from tests.llm.by_hand import tokenize
from tests.llm.support import EDGE_CASE_CORPUS, EDGE_CASE_ROWS, as_if_large, documents


def write(docs, output_dir, key="first"):
    with as_if_large(docs.sparkSession):
        return write_shards(
            docs,
            str(output_dir),
            standard_vocabulary(),
            key,
            sequence_tokens=64,
            shard_sequences=200,
        )


def read_shard_bytes(output_dir):
    return [
        file.read_bytes() for file in sorted(Path(output_dir).glob("shards/*/part-*"))
    ]


def get_shuffled_slots(spark, n_positions, size, key):
    return [
        slot
        for (slot,) in spark.range(n_positions)
        .select(permute_position(col("id"), size, key))
        .collect()
    ]


def compute_expected_slot(position, size, key):
    modulus = math.ceil(math.sqrt(size))
    round_keys = hashlib.shake_256(key.encode()).digest(64)
    while True:
        left, right = divmod(position, modulus)
        for start in range(0, 64, 8):
            seed = xxhash.xxh64_intdigest(round_keys[start : start + 8], 42)
            round_hash = xxhash.xxh64(right.to_bytes(8, "little"), seed)
            left, right = (
                right,
                (left + int.from_bytes(round_hash.digest(), signed=True)) % modulus,
            )
        if (position := left * modulus + right) < size:
            return position


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards")
    write(documents(spark, EDGE_CASE_ROWS), path)
    return str(path)


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 962, 1025, 5000])
def test_each_position_maps_to_unique_slot(spark, size):
    assert sorted(get_shuffled_slots(spark, size, size, "key")) == list(range(size))


def test_slots_are_uncorrelated_across_positions_and_keys(spark):
    positions = np.arange(20_000)
    first, second = (
        get_shuffled_slots(spark, len(positions), 3 * 10**12, key)
        for key in ("first", "second")
    )
    assert first[:100] == [
        compute_expected_slot(position, 3 * 10**12, "first") for position in range(100)
    ]
    assert (
        np.abs(
            np.corrcoef([first, np.roll(first, 1), second, positions]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_documents_round_trip_through_shards(spark, folder):
    layout = ShardLayout.load(spark, folder)
    index = read_index(spark, folder).orderBy("sequence_no").collect()
    assert [row.slot for row in index] == [
        compute_expected_slot(n, len(index), "first") for n in range(layout.n_sequences)
    ]
    shards, restored = read_shard_bytes(folder), {}
    assert {len(shard) for shard in shards[:-1]} == {200 * layout.stride}
    for row in index:
        token_ids = layout.decode(
            shards[row.shard][row.byte_offset : row.byte_offset + layout.stride]
        )[0].tolist()
        for doc_id, start, end in zip(
            row.doc_ids, row.doc_offsets, [*row.doc_offsets[1:], row.n_tokens]
        ):
            restored.setdefault(doc_id, []).extend(token_ids[max(start, 0) : end])
    assert restored == {
        doc_id: tokenize(standard_vocabulary().path, text)
        for doc_id, text in EDGE_CASE_CORPUS.items()
    }


def test_reading_resumes_at_any_slot(spark, folder):
    layout = ShardLayout.load(spark, folder)
    all_sequences = [
        token_ids.tobytes()
        for token_ids in layout.decode(b"".join(read_shard_bytes(folder)))
    ]
    for slot in 0, 199, 200, 437, layout.n_sequences, layout.n_sequences + 9:
        assert [
            token_ids.tobytes() for token_ids in stream_sequences(folder, layout, slot)
        ] == all_sequences[slot:]
    assert sorted(map(tuple, read_shards(spark, folder).collect())) == list(
        enumerate(all_sequences)
    )


def test_shard_bytes_are_independent_of_input_order(spark, folder, tmp_path):
    write(documents(spark, reversed(EDGE_CASE_ROWS)).repartition(5), tmp_path)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(folder)


def test_empty_corpus_writes_valid_empty_dataset(spark, tmp_path):
    with pytest.raises(NotSaved):
        read_shards(spark, str(tmp_path))
    assert write(documents(spark, []), tmp_path).n_sequences == 0
    assert (
        read_shards(spark, str(tmp_path)).isEmpty()
        and read_index(spark, str(tmp_path)).isEmpty()
    )
