"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels
and the benchmark. Every stage except the last returns the retained rows with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flatworth.llm.decontamination import (
    parse_benchmark_items,
    filter_uncontaminated_documents,
)
from flatworth.llm.near_dedup import deduplicate_documents
from flatworth.llm.packing import pack_documents
from flatworth.llm.plans import (
    read_repartitioned_documents,
    get_pseudonym_key,
    read_corpus_table,
    read_labels,
    standard_vocabulary,
)
from flatworth.llm.pseudonyms import with_pseudonyms
from flatworth.llm.quality_rules import filter_by_quality, learn_quality_rules
from flatworth.scaling.sizing import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the rules learned from the quality labels."""
    return filter_by_quality(
        docs, learn_quality_rules(docs, read_labels(spark, sf_dir, "quality"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Ids are unique after this stage."""
    return deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return filter_uncontaminated_documents(
        docs, parse_benchmark_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize the text of every document and recompute ``n_chars`` if that column is present."""
    masked_df = with_pseudonyms(docs, get_pseudonym_key(spark))
    return (
        masked_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(docs, standard_vocabulary())


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory.

    The first stage drops null and empty texts, and the second drops rows with null or duplicate ids. Texts are never
    truncated, extra columns are passed through, and every stage accepts an empty table.
    """
    docs = read_repartitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
