"""Cluster near-duplicate documents with b-bit MinHash.

1. Compute all signatures in one pass. Documents with identical shingle sets are collapsed to one representative.
2. Treat documents that share an LSH band as candidates, and cluster those whose packed signatures give a high
   enough similarity estimate.
3. Re-read the text of cluster members only, and verify links against their full shingle sets.

An oversized bucket, caused by boilerplate or mass duplication, is merged into a cluster without comparisons, and
oversized clusters are split by an exact filter. This avoids a number of comparisons quadratic in the bucket size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from flatworth.llm.arrays import (
    flat,
    to_list_array,
    names,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from flatworth.llm.components import connected_components
from flatworth.llm.corpus import Columns, select_docs_with_id, map_texts, precedence
from flatworth.llm.linking import LinkPredicate, find_spanning_links
from flatworth.llm.minhash import MinHashScheme
from flatworth.llm.prefix_filter import find_candidate_links
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import Measured, pin, stored

_SIGNATURE_SCHEMA = "doc_id bigint, precedence bigint, n_shingles bigint, set_hash string, bands array<bigint>, signature array<bigint>"
_ROW_BYTES = 64
# Above roughly this many members, counting their shingles is cheaper than comparing the members in tiles.
_HUGE = 10_000


def find_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component. That document is kept, even among identical texts.
    Null or empty texts have no shingles or links, and long texts are never truncated. Rows with a null id are dropped,
    duplicate ids count once, extra columns are ignored, and empty input gives empty output.
    """
    texts_df = select_docs_with_id(docs)
    signatures_df = stored(
        _deduplicate_by_id(
            map_texts(texts_df, partial(_compute_signatures, scheme), _SIGNATURE_SCHEMA)
        ),
        "signatures",
    )
    by_set_hash = signatures_df.where(col("n_shingles") > 0).groupBy("set_hash")
    duplicate_sets_df = (
        by_set_hash.agg(F.min("doc_id").alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    with_original_df = join_lookup(
        signatures_df, pin(duplicate_sets_df), ["set_hash"]
    ).withColumn("original", coalesce("original", "doc_id"))

    representatives_df = with_original_df.where(
        (col("doc_id") == col("original")) & (col("n_shingles") > 0)
    )
    candidates_df = texts_df.join(
        _find_candidate_clusters(representatives_df, scheme).for_join(),
        ["doc_id", "precedence"],
    )
    members_df = stored(
        candidates_df.withColumn(
            "n_bytes", octet_length("text").cast("bigint") + _ROW_BYTES
        ),
        "families",
    )
    components = connected_components(
        find_spanning_links(
            _split_oversized_clusters(members_df, scheme),
            partial(_exact_jaccard_predicate, scheme),
        )
    )

    labels = components.view(components.frame.toDF("original", "component_id"))
    labelled_df = join_lookup(
        with_original_df.select("doc_id", "n_shingles", "original"),
        labels,
        ["original"],
    )
    result_df = labelled_df.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "original").alias("component_id"),
    )
    return result_df.withColumn("kept", col("doc_id") == col("component_id"))


def deduplicate_documents(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_near_duplicates` keeps."""
    duplicates = pin(
        find_near_duplicates(docs, scheme).where(~col("kept")).select("doc_id")
    )
    keyed_df = docs.select(
        col("doc_id").cast("bigint"),
        precedence().alias("precedence"),
        struct("*").alias("row"),
    )
    retained_df = keyed_df.where(col("doc_id").isNotNull()).join(
        duplicates.for_join(), "doc_id", "anti"
    )
    ids_are_unique = docs.groupBy("doc_id").count().where(col("count") > 1).isEmpty()
    return (retained_df if ids_are_unique else _deduplicate_by_id(retained_df)).select(
        "row.*"
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(desc("precedence")))
    return rows.withColumn("rank", rank).where(col("rank") == 1).drop("rank")


def _compute_signatures(scheme: MinHashScheme, docs: pa.RecordBatch) -> Columns:
    sets = scheme.shingles(docs["text"])
    minima = scheme.minima(sets)
    matrices = {"bands": scheme.band_keys(minima), "signature": scheme.packed(minima)}
    return {
        "doc_id": docs["doc_id"],
        "precedence": docs["precedence"],
        "n_shingles": np.diff(sets.offsets),
        "set_hash": [
            xxhash.xxh3_128_hexdigest(hashes)
            for hashes in np.split(sets.hashes, sets.offsets[1:-1])
        ],
        **{
            name: to_list_array(
                np.arange(len(docs) + 1) * matrix.shape[1], matrix.ravel()
            )
            for name, matrix in matrices.items()
        },
    }


def _find_candidate_clusters(
    representatives: DataFrame, scheme: MinHashScheme
) -> Measured:
    """Return the documents likely to have a near duplicate, with their candidate cluster id as ``crowd``."""
    bands_df = representatives.select("doc_id", explode("bands").alias("crowd"))
    bucket_size = col("size")
    buckets_df = bands_df.groupBy("crowd").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    collisions_df = join_lookup(
        bands_df, pin(buckets_df.where(bucket_size > 1)), ["crowd"]
    ).where(bucket_size.isNotNull())
    doc_buckets_df = collisions_df.groupBy("doc_id").agg(
        collect_list(when(bucket_size <= _HUGE, col("crowd"))).alias("crowds"),
        collect_set(when(bucket_size > _HUGE, col("first"))).alias("taken_as_related"),
        # A source text appears in all the large buckets of its variants, which makes it the best hub.
        F.sum(bucket_size).alias("centrality"),
    )
    candidates_df = stored(
        doc_buckets_df.join(
            representatives.select("doc_id", "precedence", "signature"), "doc_id"
        ),
        "candidates",
    )

    n_bytes = (
        lit(scheme.n_minima * scheme.bits // 8 + _ROW_BYTES)
        .cast("bigint")
        .alias("n_bytes")
    )
    members_df = candidates_df.select(
        explode("crowds").alias("crowd"), "doc_id", "centrality", "signature", n_bytes
    )
    links_df = find_spanning_links(
        members_df, partial(_estimated_jaccard_predicate, scheme)
    )
    clusters_df = _clusters_from_links(
        links_df.union(candidates_df.select("doc_id", explode("taken_as_related")))
    )
    return pin(
        clusters_df.join(candidates_df.drop("crowds", "taken_as_related"), "doc_id")
    )


def _split_oversized_clusters(members: DataFrame, scheme: MinHashScheme) -> DataFrame:
    oversized_clusters = pin(
        members.groupBy("crowd").count().where(col("count") > _HUGE)
    )
    if not oversized_clusters.n_rows:
        return members
    oversized_df, remaining_df = (
        members.join(oversized_clusters.for_join(), "crowd", how)
        for how in ("semi", "anti")
    )
    reclustered_df = oversized_df.drop("crowd").join(
        _clusters_from_links(find_candidate_links(oversized_df, scheme)), "doc_id"
    )
    return remaining_df.unionByName(stored(reclustered_df, "split-families"))


def _clusters_from_links(links: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that is linked to another, with its connected component id as ``crowd``."""
    membership_df = connected_components(links).frame.select(
        explode(array("doc_id", "component_id")), "component_id"
    )
    return membership_df.toDF("doc_id", "crowd").distinct()


def _estimated_jaccard_predicate(
    scheme: MinHashScheme, rows: pa.Table
) -> LinkPredicate:
    signatures = flat(rows["signature"])[1].reshape(len(rows), -1)
    return (
        lambda left, right: scheme.estimate(signatures[left], signatures[right])
        >= scheme.least_estimate
    )


def _exact_jaccard_predicate(scheme: MinHashScheme, rows: pa.Table) -> LinkPredicate:
    is_candidate, (hashes, offsets) = _estimated_jaccard_predicate(
        scheme, rows
    ), scheme.shingles(rows["text"])
    shingle_ids = names(hashes)
    sizes = np.diff(offsets)
    in_left_set = np.zeros(len(shingle_ids), dtype=bool)

    def count_shared_shingles(left_row: int, right_rows: np.ndarray) -> np.ndarray:
        left_shingles = shingle_ids[offsets[left_row] : offsets[left_row + 1]]
        in_left_set[left_shingles] = True
        is_shared = in_left_set[
            shingle_ids[concat_ranges(offsets[right_rows], sizes[right_rows])]
        ]
        in_left_set[left_shingles] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[right_rows])[:-1], dtype=np.int64
        )

    def is_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(is_candidate(left, right))
        n_shared = np.zeros(len(left), np.int64)
        left_offsets = run_offsets(left[candidates]).tolist()
        for start, end in zip(left_offsets, left_offsets[1:]):
            n_shared[candidates[start:end]] = count_shared_shingles(
                left[candidates[start]], right[candidates[start:end]]
            )
        return 100 * n_shared >= scheme.min_percent * (
            sizes[left] + sizes[right] - n_shared
        )

    return is_linked
