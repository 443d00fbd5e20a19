"""Exact sufficient statistics (cross-product sums) for linear regression.

A single pass reduces any number of listings to a small Gram matrix. Least-squares fits and their errors depend only
on that matrix, so evaluating more candidates needs no additional scan. Because the sums are exact, they are
independent of row order, and an extreme outlier cannot cause the other rows' contributions to be lost to rounding.
"""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from flatworth.frames import create_small_dataframe
from flatworth.functions.conditions import quoted_col
from flatworth.models.exact import symmetric_elimination, to_fractions
from flatworth.schemas import FEATURES
from flatworth.session import add_library_to_worker_path

log = logging.getLogger(__name__)

FEATURES_AND_PRICE = (*FEATURES, "price")

# Values are split into fixed-width digits before multiplying. The batch size keeps sums of digit products within int64.
_DIGIT_BITS = 22
_ROWS_PER_BATCH = 1 << 16


@dataclass(frozen=True, eq=False)
class Moments:
    """Cross-product ``sums`` of the constant 1, the features and the label, in that order, stored as fractions."""

    sums: np.ndarray

    @classmethod
    def empty(cls, n_columns: int = len(FEATURES_AND_PRICE)) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(to_fractions(np.zeros((n_columns + 1, n_columns + 1))))

    @classmethod
    def from_json(cls, serialized: list) -> Moments:
        """Deserialize the output of :meth:`to_json`."""
        return cls(to_fractions(serialized))

    def to_json(self) -> list:
        """Serialize the sums as nested lists of strings to preserve full precision."""
        return self.sums.astype(str).tolist()

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two datasets."""
        return Moments(self.sums + other.sums)

    @property
    def n(self) -> int:
        """The number of rows."""
        return int(self.sums[0, 0])

    @cached_property
    def mean(self) -> np.ndarray:
        """The exact mean of each column."""
        return self.sums[0, 1:] / max(self.n, 1)

    @cached_property
    def scatter(self) -> np.ndarray:
        """The exact scatter matrix: cross-product sums of the mean-centered columns."""
        return self.sums[1:, 1:] - np.outer(self.sums[0, 1:], self.mean)

    @cached_property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, as doubles."""
        return np.sqrt(np.diag(self.scatter).astype(float) / max(self.n, 1))

    @cached_property
    def whitening(self) -> np.ndarray:
        """The whitening matrix, which maps centered features to uncorrelated features with unit variance.

        A feature's row is 0 if it is constant or linearly dependent on the preceding features.
        """
        elimination, pivots = symmetric_elimination(self.scatter[:-1, :-1])
        return elimination.astype(float) * [
            [math.sqrt(self.n / pivot) if pivot else 0] for pivot in pivots
        ]

    def whitened(self, features: Sequence[str]) -> list[Column]:
        """Center the features and apply :attr:`whitening`. Double precision suffices for their cross-product sums."""
        centered = [
            quoted_col(name) - float(mean) for name, mean in zip(features, self.mean)
        ]
        matrix = self.whitening.tolist()
        return [
            sum(
                (column * weight for column, weight in zip(centered, row) if weight),
                lit(0.0),
            )
            for row in matrix
        ]

    @property
    def is_collinear(self) -> bool:
        """Whether any non-constant feature is linearly dependent on the others."""
        return np.count_nonzero(np.diag(self.whitening)) < np.count_nonzero(
            self.deviation[:-1]
        )

    def warn_if_collinear(self) -> None:
        """Log a warning if features are collinear, for fits that proceed with a non-unique solution."""
        if self.is_collinear:
            log.warning(
                "some features are collinear; the fit cannot tell their effects apart"
            )


def moments(df: DataFrame, columns: Sequence[str] = FEATURES_AND_PRICE) -> Moments:
    """Compute the moments of numeric columns. Values must be finite and non-null."""
    return compute_moments_by(df, lit(0), columns)[0]


def compute_moments_by(
    df: DataFrame, key: Column | str, columns: Sequence[str] = FEATURES_AND_PRICE
) -> dict[Hashable, Moments]:
    """Compute moments grouped by a low-cardinality key, such as a fold. Missing keys map to empty moments."""
    add_library_to_worker_path(df.sparkSession)
    dtypes = dict(df.dtypes)
    numeric_cols = (
        quoted_col(name).cast("bigint" if dtypes[name].endswith("int") else "double")
        for name in columns
    )
    keyed_df = df.select(key, *numeric_cols).toDF(
        "key", *(f"column_{i}" for i in range(len(columns)))
    )
    partials_df = keyed_df.mapInArrow(
        _sum_products,
        f"key {keyed_df.dtypes[0][1]}, a int, b int, shift int, total decimal(38,0)",
    )

    upper_triangles = defaultdict(lambda: Moments.empty(len(columns)).sums)
    for group, a, b, shift, total in (
        partials_df.groupBy("key", "a", "b", "shift").sum("total").collect()
    ):
        upper_triangles[group][a, b] += int(total) * Fraction(2) ** shift
    moments_by_key = {
        group: Moments(upper + np.triu(upper, 1).T)
        for group, upper in upper_triangles.items()
    }
    return defaultdict(lambda: Moments.empty(len(columns)), moments_by_key)


def cross_product_table(
    df: DataFrame, columns: Sequence[str] = FEATURES_AND_PRICE
) -> DataFrame:
    """Return the cross-product sum and correlation for each pair of columns, including the constant ``one``."""
    stats = moments(df, columns)
    terms = ["one", *columns]
    scatter = np.pad(stats.scatter.astype(float), (1, 0))
    stddev = np.append(0, stats.deviation)

    def compute_correlation(a: int, b: int) -> float | None:
        denominator = stats.n * stddev[a] * stddev[b]
        return np.clip(scatter[a, b] / denominator, -1, 1) if denominator else None

    pairs = combinations_with_replacement(range(len(terms)), 2)
    fields = {
        "term_a": "string",
        "term_b": "string",
        "sum_product": "double",
        "correlation": "double",
    }
    rows = [
        (terms[a], terms[b], float(stats.sums[a, b]), compute_correlation(a, b))
        for a, b in pairs
    ]
    return create_small_dataframe(df.sparkSession, fields, rows)


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums for column pairs ``a <= b``. Each row contributes ``total * 2 ** shift``."""
    totals, key_type = Counter(), None
    for chunk in (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    ):
        keys = chunk["key"].dictionary_encode(null_encoding="encode")
        key_type = chunk["key"].type
        columns = [
            np.ones(len(chunk), np.int64),
            *(column.to_numpy() for column in chunk.columns[1:]),
        ]
        digits = {
            (i, shift): digit
            for i, values in enumerate(columns)
            for shift, digit in _split_into_digits(values)
        }
        matrix = np.array(list(digits.values()))
        for key_index, key in enumerate(keys.dictionary.to_pylist()):
            group_digits = matrix.compress(keys.indices.to_numpy() == key_index, axis=1)
            for (a, a_shift), products in zip(
                digits, (group_digits @ group_digits.T).tolist()
            ):
                for (b, b_shift), product in zip(digits, products):
                    totals[key, a, b, a_shift + b_shift] += product * (a <= b)
    if rows := [(*sum_key, total) for sum_key, total in totals.items() if total]:
        fields = {
            "key": key_type,
            **dict.fromkeys(["a", "b", "shift"], pa.int32()),
            "total": pa.decimal128(38),
        }
        yield pa.record_batch(list(zip(*rows)), pa.schema(fields))


def _split_into_digits(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Decompose the values into small integer digits such that ``sum(digit * 2 ** shift)`` restores them exactly."""
    if not np.isfinite(values).all():
        raise ValueError("a feature is infinite or not a number")
    shift = 0
    while values.any():
        if values.dtype.kind == "i":
            digit = np.fmod(values, 1 << _DIGIT_BITS)
            yield shift, digit
            values = (values - digit) >> _DIGIT_BITS
            shift = shift + _DIGIT_BITS
        else:
            shift = (
                (math.frexp(np.abs(values).max())[1] - 1) // _DIGIT_BITS * _DIGIT_BITS
            )
            digit = np.trunc(np.ldexp(values, -shift))
            yield shift, digit.astype(np.int64)
            values = values - np.ldexp(digit, shift)
