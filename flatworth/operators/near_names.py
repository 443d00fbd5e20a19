"""Candidate generation for fuzzy name matching by edit distance, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    left,
    length,
    lit,
    sequence,
    substr,
    xxhash64,
)


def explode_deletion_variants(
    df: DataFrame, text_column: str, max_deletions: int
) -> DataFrame:
    """Emit one row per ``variant``, a hash of ``text_column`` with up to ``max_deletions`` characters deleted.

    Two strings within that edit distance always share a variant, so an equi-join on it finds every such pair.
    """
    delete_position = col("_cut")
    # Delete from right to left so each combination of positions is generated once. Position 0 deletes nothing.
    next_positions = explode(sequence(lit(0), greatest(delete_position - 1, lit(0))))
    shortened = concat(
        left("variant", delete_position - 1), substr("variant", delete_position + 1)
    )
    variants = df.withColumns(
        {"variant": col(text_column), "_cut": length(text_column) + 1}
    )
    for _ in range(max_deletions):
        variants = variants.withColumn("_cut", next_positions).withColumn(
            "variant", shortened
        )
    return variants.select(*df.columns, xxhash64("variant").alias("variant"))
