"""Prefix filtering (Xiao et al., 2008) to split very large candidate groups without pairwise comparisons.

Shingles are ordered by ascending frequency. Two similar texts have a large overlap, so their first common shingle
falls in the prefix of both. Texts that share only boilerplate, and heavily edited copies, have only unique shingles
in their prefixes and are pruned. There are no false negatives, and the cost is linear in the number of shingles.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, min_by, row_number

from flatworth.llm.arrays import to_list_array
from flatworth.llm.corpus import Columns, map_texts
from flatworth.llm.minhash import MinHashScheme
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import pin, stored


def find_candidate_links(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return candidate id pairs that connect at least all the ``docs`` connected by true near-duplicate links."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = scheme.shingles(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_list_array(offsets, hashes.view("int64")),
        }

    shingle_sets = map_texts(
        docs.select("doc_id", "text"),
        shingle_batch,
        "doc_id bigint, shingles array<bigint>",
    )
    exploded = shingle_sets.select(
        "doc_id", F.size("shingles").cast("bigint"), explode("shingles")
    )
    exploded = exploded.toDF("doc_id", "size", "shingle")
    frequencies = pin(exploded.groupBy("shingle").count().where(col("count") > 1))
    shared = join_lookup(exploded, frequencies, ["shingle"]).where(
        col("count").isNotNull()
    )

    # Upper bound on the overlap of two texts whose first common shingle is this one.
    n_remaining = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), "shingle"))
        .cast("bigint")
    )
    min_percent = scheme.min_percent
    size = col("size")
    max_overlap = col("n_left")
    prefixes = stored(
        shared.withColumn("n_left", n_remaining).where(
            100 * max_overlap >= min_percent * size
        ),
        "prefixes",
    )
    smallest_docs = pin(
        prefixes.groupBy("shingle").agg(
            F.min(size).alias("least"), min_by("doc_id", size).alias("partner")
        )
    )
    candidates = join_lookup(prefixes, smallest_docs, ["shingle"]).where(
        (100 + min_percent) * max_overlap >= min_percent * (size + col("least"))
    )
    return candidates.select("doc_id", "partner")
