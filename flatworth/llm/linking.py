"""Find the connected members of each candidate cluster (``crowd``) without enumerating all pairs.

Tasks build spanning trees, comparing each member only with unvisited members. A cluster too large for one block is
split, and its most central member, the hub, is replicated to every block. In a cluster of duplicates, this resolves
nearly all members with one comparison each. Members left unconnected to the hub (``stray``) are then compared with
the whole cluster, in tiles.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from flatworth.llm.arrays import numbers, lengths_to_segment_ids, run_offsets
from flatworth.llm.corpus import Columns, group_bytes, group_count, map_groups
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import Measured, pin, observe_metrics
from flatworth.session import get_max_task_rows

# A factory takes a task's rows and returns a predicate that tests which pairs of row indices are linked.
LinkPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.Table], LinkPredicate]

_BLOCK_ROWS = 128
_BLOCKS_PER_TILE_SIDE = 4


def find_spanning_links(members: DataFrame, judge: LinkPredicateFactory) -> DataFrame:
    """Return id pairs that yield the same connected components as all linked pairs within the clusters.

    ``members`` is read several times. It must have ``crowd``, ``doc_id``, ``centrality``, the row size ``n_bytes``,
    and any columns required by the predicate factory ``judge``.
    """
    spark = members.sparkSession
    block_fraction = least(
        col("n_bytes") * (2 * _BLOCKS_PER_TILE_SIDE / group_bytes(spark)), lit(1)
    )
    clusters_df = members.groupBy("crowd").agg(
        ceil(greatest(F.count("*") / _block_rows(spark), F.sum(block_fraction))).alias(
            "n_blocks"
        ),
        max_by("doc_id", struct("centrality", "doc_id")).alias("hub"),
        F.count("*").alias("size"),
        F.sum("n_bytes").alias("crowd_bytes"),
    )
    observed_df, metrics = observe_metrics(clusters_df, n_bytes=F.sum("crowd_bytes"))
    large_clusters = pin(observed_df.where(col("n_blocks") > 1))

    hashed_block = array(pmod(xxhash64("doc_id"), coalesce("n_blocks", lit(1))))
    blocks = when(
        col("doc_id") == col("hub"), _index_sequence(col("n_blocks"))
    ).otherwise(hashed_block)
    block_links = _link_members_by_tile(
        join_lookup(members, large_clusters, ["crowd"]),
        blocks,
        metrics.get["n_bytes"] or 0,
        judge,
    )
    links_df = block_links.frame
    if block_links.totals["n_strays"]:
        unmatched = block_links.subset(
            links_df.where("stray").select("crowd", "doc_id", "stray")
        )
        links_df = links_df.unionByName(
            _link_unmatched_members(members, large_clusters, unmatched, judge).frame
        )
    return links_df.select("doc_id", "least")


def _block_rows(spark: SparkSession) -> int:
    return min(_BLOCK_ROWS, max(2, get_max_task_rows(spark) // 8))


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _link_unmatched_members(
    members: DataFrame,
    clusters: Measured,
    unmatched: Measured,
    judge: LinkPredicateFactory,
) -> Measured:
    """Compare unmatched members with their whole cluster, using a grid of tiles.

    Each unmatched member is replicated across one row of the grid, and every member down one column.
    """
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    unresolved_df = clusters.frame.join(
        unmatched.frame.groupBy("crowd").count(), "crowd"
    )
    grids_df = unresolved_df.withColumn(
        "n_columns", ceil(col("n_blocks") / _BLOCKS_PER_TILE_SIDE)
    )
    grids_df = grids_df.withColumn(
        "n_rows", ceil(n_columns * col("count") / col("size"))
    )
    grids = pin(grids_df, n_bytes=F.sum(2 * n_rows * col("crowd_bytes")))

    row = pmod(xxhash64("doc_id", "crowd"), n_rows)
    column = pmod(xxhash64("doc_id"), n_columns)
    column_tiles = transform(
        _index_sequence(n_rows), lambda row_index: row_index * n_columns + column
    )
    tiles = when(
        col("stray"),
        array_union(column_tiles, sequence(row * n_columns, (row + 1) * n_columns - 1)),
    )
    grid_members_df = members.join(grids.for_join(), "crowd").join(
        unmatched.for_join(), ["crowd", "doc_id"], "left"
    )
    return _link_members_by_tile(
        grid_members_df, tiles.otherwise(column_tiles), grids.totals["n_bytes"], judge
    )


def _link_members_by_tile(
    members: DataFrame, tiles: Column, n_bytes: int, judge: LinkPredicateFactory
) -> Measured:
    """Replicate each member to its ``tiles`` and build their spanning trees, batching many small tiles per task."""
    shard_id = pmod(
        xxhash64("crowd", "tile"), lit(group_count(members.sparkSession, 2 * n_bytes))
    )
    tiled_df = members.withColumn("tile", explode(tiles)).withColumn("shard", shard_id)
    schema = "crowd bigint, doc_id bigint, least bigint, stray boolean"
    return pin(
        map_groups(tiled_df, "shard", partial(_link_tiles, judge), schema),
        n_strays=count_if("stray"),
    )


def _link_tiles(judge: LinkPredicateFactory, rows: pa.Table) -> Columns:
    rows = rows.sort_by(
        [(column, "descending") for column in ("crowd", "tile", "centrality", "doc_id")]
    )
    doc_ids = numbers(rows["doc_id"])
    roots = build_spanning_forest(
        lengths_to_segment_ids(
            np.diff(run_offsets(numbers(rows["crowd"]), numbers(rows["tile"])))
        ),
        judge(rows),
    )
    min_ids = doc_ids.copy()
    np.minimum.at(min_ids, roots, doc_ids)
    is_unmatched = numbers(pc.not_equal(rows["hub"], doc_ids[roots]).fill_null(False))
    links = pa.table(
        {
            "crowd": rows["crowd"],
            "doc_id": doc_ids,
            "least": min_ids[roots],
            "stray": is_unmatched,
        }
    )
    return links.filter(is_unmatched | (min_ids[roots] != doc_ids))


def build_spanning_forest(tile_ids: np.ndarray, is_linked: LinkPredicate) -> np.ndarray:
    """Return the index of the first row each row is connected to within its tile. ``tile_ids`` must be sorted.

    All tiles are traversed together. In each iteration, a tile compares one pivot row with its unvisited rows. The
    pivot is a visited row that has not been expanded yet, or else the first unvisited row, which starts a new tree.
    """
    roots = np.arange(len(tile_ids))
    visited = np.zeros(len(tile_ids), dtype=bool)
    pending = np.arange(len(tile_ids))
    while len(pending):
        tile_offsets = run_offsets(tile_ids[pending])
        tile_starts = tile_offsets[:-1]
        sizes = np.diff(tile_offsets)
        pivots = np.repeat(
            np.minimum.reduceat(
                pending + len(tile_ids) * ~visited[pending], tile_starts
            )
            % len(tile_ids),
            sizes,
        )
        visited[pivots] = True
        left = pivots[~visited[pending]]
        right = pending[~visited[pending]]
        is_match = is_linked(left, right)
        visited[right[is_match]], roots[right[is_match]] = True, roots[left[is_match]]
        has_unvisited = ~np.logical_and.reduceat(visited[pending], tile_starts)
        pending = pending[np.repeat(has_unvisited, sizes) & (pending != pivots)]
    return roots
