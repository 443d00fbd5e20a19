"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019).

The edge count never grows, and long paths are halved in each iteration. Only unconverged nodes are looked up, and
the lookup joins tolerate skew from a single node with most of the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from flatworth.scaling.lookup import Lookup, join_lookups
from flatworth.scaling.sizing import Measured, pin, stored, observe_metrics
from flatworth.session import get_max_task_rows


def connected_components(edges: DataFrame) -> Measured:
    """Given pairs of ids, map each ``doc_id`` to the smallest id in its component (``component_id``), omitting roots."""
    graph = _materialize_edges(_canonicalize_edges(edges.toDF("one", "other")))
    spark = edges.sparkSession
    # There are far fewer edges than documents, so partition these many small jobs by edge count, not corpus size.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, graph.n_rows // get_max_task_rows(spark)
    )
    while (
        unconverged := pin(
            _find_unconverged_nodes(graph.frame.coalesce(n_partitions)).coalesce(
                n_partitions
            )
        )
    ).n_rows:
        parent_lookups = [
            Lookup(
                unconverged.view(unconverged.frame.toDF(endpoint, f"below_{endpoint}")),
                [endpoint],
            )
            for endpoint in ("high", "low")
        ]
        joined = join_lookups(graph.frame.coalesce(n_partitions), parent_lookups)
        parent = coalesce("below_high", "low")
        target = coalesce("below_low", "low")
        # Redirect a node's parent edge to its grandparent. Any other edge connects the parents of its endpoints.
        source = when(col("low") == parent, col("high")).otherwise(parent)
        graph = _materialize_edges(
            _canonicalize_edges(
                joined.select(source.alias("one"), target.alias("other"))
            ).coalesce(n_partitions)
        )
    return graph.view(graph.frame.toDF("doc_id", "component_id"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    return edges.where(col("one") != col("other")).select(*endpoints).distinct()


def _materialize_edges(edges: DataFrame) -> Measured:
    observed, metrics = observe_metrics(edges)
    return Measured(stored(observed, "links"), metrics.get["n_rows"])


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a smaller neighbour and more than one edge, each with its smallest neighbour."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("n_links")
    )
    return nodes.where((col("lowest") < col("node")) & (col("n_links") > 1)).select(
        "node", "lowest"
    )
