"""Test that direct and two-stage shuffles route every entry to its destination group with its source ID."""

import numpy as np
import pytest

from flatworth.llm.byte_dedup import remove_repeated_bytes
from flatworth.llm.corpus import GROUP_BYTES_CONF, assign_hash_groups, map_groups
from flatworth.llm.parcels import ShuffleCodec, block_size
from flatworth.llm.phrase_dedup import remove_repeated_phrases
from flatworth.session import setting, get_max_task_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PASSAGE,
    as_if_large,
    documents,
    generate_text,
)
from tests.support import assert_same_rows

N_GROUPS = 50


@pytest.mark.parametrize(
    ("max_direct", "n_parcels"), [(N_GROUPS, 49 * 50), (N_GROUPS - 1, 7 * 50)]
)
def test_shuffle_preserves_entries_and_two_stage_routing_reduces_batch_count(
    spark, max_direct, n_parcels
):
    codec = ShuffleCodec(
        "origin", "goal", {"values": "bigint"}, block_size(N_GROUPS, max_direct)
    )
    all_destinations = np.repeat(np.arange(N_GROUPS), 2)

    def pack_entries(group):
        source = group["id"][0].as_py()
        destinations = all_destinations if source else all_destinations[:0]
        return codec.pack(source, destinations, values=1000 * source + destinations)

    def unpack_entries(batches):
        entries = codec.unpack(batches)
        return {
            "goal": np.full(len(entries["values"]), batches["goal"][0].as_py()),
            **entries,
        }

    shuffled_df = codec.delivered(
        map_groups(spark.range(N_GROUPS), "id", pack_entries, codec.ddl)
    )
    unpacked_df = map_groups(
        shuffled_df, "goal", unpack_entries, "origin int, goal int, values bigint"
    )
    expected = [
        (source, dest, 1000 * source + dest)
        for source in range(1, N_GROUPS)
        for dest in all_destinations.tolist()
    ]
    assert_same_rows(unpacked_df, expected)
    assert shuffled_df.count() == n_parcels


@pytest.mark.parametrize(
    ("remove", "kept"),
    [(remove_repeated_phrases, "text"), (remove_repeated_bytes, "kept")],
)
def test_two_stage_anchor_shuffle_preserves_dedup_results(spark, remove, kept):
    overlapping_rows = [
        (n, f"{generate_text(n, 9)} {generate_text(n % 7, 25)} {PASSAGE * (n % 2)}")
        for n in range(100, 160)
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *overlapping_rows])
    columns = ["doc_id", "n_removed", f"sha2({kept}, 256)"]
    direct_rows = remove(docs).selectExpr(*columns).collect()
    with as_if_large(spark), setting(spark, GROUP_BYTES_CONF, "2048"):
        assert block_size(assign_hash_groups(docs).count, get_max_task_rows(spark)) > 1
        assert_same_rows(remove(docs).selectExpr(*columns), direct_rows)
    assert sum(row.n_removed > 0 for row in direct_rows) > 50
