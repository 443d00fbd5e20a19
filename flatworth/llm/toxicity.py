"""Score toxicity with a k-nearest-neighbour vote over labelled documents.

Abusive language is typically a few words in a long text, so over the full vocabulary the nearest neighbours would
only share language and topic. The TF-IDF cosine similarity therefore matches only terms associated with toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    max_by,
)

from flatworth.errors import ConfigurationError
from flatworth.llm.arrays import (
    flat,
    to_list_array,
    names,
    numbers,
    lengths_to_offsets,
    sorted_unique,
    to_struct_array,
)
from flatworth.llm.corpus import (
    Columns,
    sample_labels,
    map_batches,
    map_texts,
    precedence,
    select_texts,
)
from flatworth.llm.cosine_index import CosineIndex, SparseVectors
from flatworth.llm.texts import Words, slice_batches
from flatworth.scaling.sizing import pin, stored

_TERM_COUNTS_SCHEMA = (
    "doc_id bigint, label int, counts array<struct<term: int, n: int>>, n_other bigint"
)
_EVIDENCE_TYPE = "array<struct<example_id: bigint, label: int, similarity: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Selected terms, their IDF weights, the indexed training examples and the Platt scaling coefficients."""

    terms: pd.Index
    idf: np.ndarray
    index: CosineIndex
    example_ids: np.ndarray
    labels: np.ndarray
    base_rate: float
    n_neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the log odds of toxicity, weighting each neighbour by cosine similarity and the base rate by 1."""
        toxic_weight = similarities @ self.labels[neighbours] + self.base_rate
        return float(np.log(toxic_weight / (similarities.sum() + 1 - toxic_weight)))

    def probability(self, logits: np.ndarray) -> np.ndarray:
        """Convert log odds to calibrated probabilities."""
        return _sigmoid(self.slope * logits + self.intercept)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 100_000,
    max_terms: int = 10_000,
    min_g_statistic: float = 12.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` rows of ``labels`` (``doc_id``, and ``label`` 1 for toxic).

    The model uses at most ``max_terms`` terms: those that occur mostly in toxic examples, with a G statistic of at
    least ``min_g_statistic``. Their document frequencies are computed over all of ``docs``. Scores are calibrated by
    Platt scaling on leave-one-out predictions.

    Duplicate texts count as one example. Null, conflicting and unmatched labels are ignored; with no examples,
    every score is 0.5.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    base_rate = examples.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    terms = _select_toxic_terms(examples, base_rate, max_terms, min_g_statistic)
    idf = _compute_idf(docs, terms)

    def count_terms(batch: pa.RecordBatch) -> Columns:
        tf_vectors = _count_terms(terms, batch["text"])
        counts = to_list_array(
            tf_vectors.offsets,
            to_struct_array(term=tf_vectors.terms, n=tf_vectors.weights),
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "counts": counts,
            "n_other": tf_vectors.n_other,
        }

    term_counts = pin(map_texts(examples, count_terms, _TERM_COUNTS_SCHEMA))
    if not term_counts.fits_broadcast:
        raise ConfigurationError(
            "the examples are too many to send to every executor; lower max_examples or max_terms"
        )
    table = term_counts.frame.toArrow().sort_by("doc_id")
    row_indices, term_ids, frequencies = flat(table["counts"], "term", "n")
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(table)))
    vectors = SparseVectors(
        term_ids, frequencies, offsets, numbers(table["n_other"])
    ).tf_idf(idf)
    doc_ids = numbers(table["doc_id"])
    doc_labels = numbers(table["label"])
    model = ToxicityModel(
        terms,
        idf,
        CosineIndex(vectors, len(terms)),
        doc_ids,
        doc_labels,
        base_rate,
        n_neighbours,
    )
    return _calibrate_model(model, vectors)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, n_evidence: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and nearest examples (``evidence``).

    The score depends only on the text. A text that shares no term with any example, including a null or empty one,
    has no evidence and gets the calibrated base rate. Similarity ties are broken by lowest example id. Texts are never
    truncated, rows with null or duplicate ids are scored like any other, extra columns are ignored, and empty input
    gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        fitted = broadcast_model.value
        vectors = _count_terms(fitted.terms, batch["text"]).tf_idf(fitted.idf)
        logits = np.full(len(batch), fitted.vote(np.arange(0), np.zeros(0)))
        evidence = [[]] * len(batch)
        for row in np.flatnonzero(np.diff(vectors.offsets)):
            neighbours, similarities = fitted.index.nearest(
                *vectors.at(row), fitted.n_neighbours
            )
            logits[row] = fitted.vote(neighbours, similarities)
            evidence[row] = list(
                zip(
                    fitted.example_ids[neighbours],
                    fitted.labels[neighbours],
                    similarities[:n_evidence],
                )
            )
        return {
            "doc_id": batch["doc_id"],
            "score": fitted.probability(logits),
            "evidence": evidence,
        }

    return map_texts(
        select_texts(docs),
        score_batch,
        f"doc_id bigint, score double, evidence {_EVIDENCE_TYPE}",
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Deduplicate labelled documents by text, keeping the lowest id and the majority label."""
    labelled = select_texts(docs).join(
        broadcast(sample_labels(labels, max_examples)), "doc_id"
    )
    by_id = labelled.groupBy("doc_id", "label").agg(
        max_by("text", precedence()).alias("text")
    )
    majority_label = F.round(avg("label")).cast("int")
    return stored(
        by_id.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), majority_label.alias("label")
        ),
        "examples",
    )


def _select_toxic_terms(
    examples: DataFrame, base_rate: float, max_terms: int, min_g_statistic: float
) -> pd.Index:
    def count_examples(batch: pa.RecordBatch) -> pa.Table:
        words = Words.terms_of(batch["text"])
        hashes = words.hashes()
        term_ids = names(hashes)
        row_indices, row_term_ids = np.divmod(
            sorted_unique(words.rows() << 32 | term_ids), 1 << 32
        )
        n_toxic = np.bincount(
            row_term_ids, numbers(batch["label"])[row_indices]
        ).astype(np.int64)
        return pa.table(
            {
                "term": pd.unique(hashes).view(np.int64),
                "n": np.bincount(row_term_ids),
                "toxic": n_toxic,
            }
        )

    def preaggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, 8 << 20):
            counts = pa.concat_tables(map(count_examples, slice_batches([batch])))
            yield counts.group_by("term", use_threads=False).aggregate(
                [("n", "sum"), ("toxic", "sum")]
            )

    def g_contribution(observed: Column, expected_rate: float) -> Column:
        return (
            2 * observed * log(greatest(observed, lit(1)) / (expected_rate * col("n")))
        )

    partial_counts = map_batches(
        examples, preaggregate_counts, "term bigint, n_sum bigint, toxic_sum bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("n_sum").alias("n"), F.sum("toxic_sum").alias("toxic")
    )
    g_statistic = g_contribution(col("toxic"), base_rate) + g_contribution(
        col("n") - col("toxic"), 1 - base_rate
    )
    toxic_terms = totals.where(
        (col("toxic") > max(0.5, base_rate) * col("n"))
        & (g_statistic >= min_g_statistic)
    )
    top_terms = (
        toxic_terms.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term")
        .toArrow()
    )
    return pd.Index(numbers(top_terms["term"]).view(np.uint64))


def _count_terms(terms: pd.Index, texts: pa.Array) -> SparseVectors:
    words = Words.terms_of(texts)
    term_ids = terms.get_indexer(words.hashes())
    pairs, counts = np.unique(
        (words.rows() << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return SparseVectors(
        pairs & 0xFFFFFFFF,
        counts,
        offsets,
        words.counts - np.diff(lengths_to_offsets(counts)[offsets]),
    )


def _compute_idf(docs: DataFrame, terms: pd.Index) -> np.ndarray:
    """Compute smoothed IDF weights. A sentinel term, counted once per document, gives the total document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in slice_batches(batches):
            counts += np.append(
                np.bincount(
                    _count_terms(terms, batch["text"]).terms, minlength=len(terms)
                ),
                len(batch),
            )
        yield {"term": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        select_texts(docs).select("text"), count_documents, "term int, n bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_frequency = np.bincount(
        numbers(totals["term"]), numbers(totals["n"]), len(terms) + 1
    )
    return 1 + np.log((1 + doc_frequency[-1]) / (1 + doc_frequency[:-1]))


def _calibrate_model(model: ToxicityModel, examples: SparseVectors) -> ToxicityModel:
    logits = np.full(len(model.labels), model.vote(np.arange(0), np.zeros(0)))
    for row in np.flatnonzero(np.diff(examples.offsets)):
        neighbours, similarities = model.index.nearest(
            *examples.at(row), model.n_neighbours + 1
        )
        other_indices = np.flatnonzero(neighbours != row)[: model.n_neighbours]
        logits[row] = model.vote(neighbours[other_indices], similarities[other_indices])
    slope, intercept = fit_logistic_calibration(logits, model.labels)
    return replace(model, slope=slope, intercept=intercept)


def fit_logistic_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, with weak L2 regularization towards the identity mapping."""
    design = np.column_stack([logits, np.ones(len(logits))])
    prior = np.array([1.0, 0.0])

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ params)).sum()
            + np.square(params - prior).sum() / 2
        )

    params, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-8:
        probabilities = _sigmoid(design @ params)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + params - prior
        )
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
    return float(params[0]), float(params[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
