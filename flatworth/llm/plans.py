"""Entry points that run each corpus operator on a data directory, as functions of ``(spark, data_dir)``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from flatworth.llm.byte_dedup import remove_repeated_bytes
from flatworth.llm.decontamination import find_contamination, parse_benchmark_items
from flatworth.llm.near_dedup import find_near_duplicates
from flatworth.llm.packing import pack_documents
from flatworth.llm.phrase_dedup import remove_repeated_phrases
from flatworth.llm.pseudonyms import pseudonymize
from flatworth.llm.quality_rules import evaluate_quality, learn_quality_rules
from flatworth.llm.tokens import Vocabulary
from flatworth.llm.toxicity import fit_toxicity, score_toxicity
from flatworth.llm.training_order import read_index, read_shards, write_shards
from flatworth.scaling.sizing import stored
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import table_path
from flatworth.sources.paths import SharedPath

PSEUDONYM_SECRET_CONF = "spark.flatworth.pseudonymSecret"
TOXICITY_THRESHOLD = 0.7

_PUBLIC_FALLBACK_KEY = "public key for trial runs"
_REPARTITION_BYTES_RANGE = range(4 << 20, 256 << 20)
_log = logging.getLogger(__name__)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A small single file is usually one row group, and so one task, so it is repartitioned."""
    docs = read_corpus_table(spark, data_dir)
    n_bytes = (
        SharedPath(spark, table_path(data_dir, "documents")).size()
        if len(docs.inputFiles()) == 1
        else 0
    )
    if n_bytes not in _REPARTITION_BYTES_RANGE:
        return docs
    return stored(docs.repartition(spark.sparkContext.defaultParallelism), "documents")


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and the ``quality`` or ``toxic`` column, aliased as ``label``."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def standard_vocabulary() -> Vocabulary:
    """Load the byte-level BPE vocabulary of 50,257 tokens, with id 0 as the end-of-document token."""
    return Vocabulary.installed("byte_bpe_50k.json")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization secret. If unset, log a warning and use a publicly known fallback."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_SECRET_CONF,
        )
    return (secret or _PUBLIC_FALLBACK_KEY).encode()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from the labels."""
    docs = read_repartitioned_documents(spark, data_dir)
    return evaluate_quality(
        docs, learn_quality_rules(docs, read_labels(spark, data_dir, "quality"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens and return the position of each document chunk."""
    return pack_documents(
        read_repartitioned_documents(spark, data_dir), standard_vocabulary()
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by pseudonyms."""
    return pseudonymize(read_corpus_table(spark, data_dir), get_pseudonym_key(spark))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 20-grams seen earlier in the corpus, and hash the remaining words."""
    deduplicated = remove_repeated_phrases(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte windows seen in an earlier document, and hash the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_corpus_table(spark, data_dir))
    summary_columns = size("spans").cast("bigint").alias("n_spans"), sha2(
        "kept", 256
    ).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels for a third of the ids are held out as a test set."""
    docs = read_repartitioned_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_labels(spark, data_dir, "toxic").where(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains text from a benchmark item, and from which one."""
    items = parse_benchmark_items(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(read_repartitioned_documents(spark, data_dir), items)


def training_shards(
    spark: SparkSession, data_dir: str, key: str = "epoch 0"
) -> DataFrame:
    """Write the corpus as shuffled binary shards. Return their index, with a checksum of each record as read back."""
    output_dir = new_workspace_path(spark, "training-shards")
    write_shards(
        read_corpus_table(spark, data_dir), output_dir, standard_vocabulary(), key
    )
    checksums = read_shards(spark, output_dir).select(
        "slot", crc32("ids").alias("ids_crc32")
    )
    return read_index(spark, output_dir).join(checksums, "slot")
