"""Naive pure-Python reference implementations used to verify the library's results."""

import hashlib
from collections import Counter
from collections.abc import Sequence
from datetime import date

import numpy as np

from tests.odd_rows import odd_tables


def get_complete_flats(
    start_date: date = date(2025, 3, 3), end_date: date = date.max
) -> list[tuple]:
    """Return city, street, floor, rooms and price for the complete edge-case listings in ``[start_date, end_date)``."""
    return [
        row[:5]
        for row in odd_tables()["flats"]
        if None not in row and start_date <= row[5] < end_date
    ]


def bucket(flat: tuple) -> int:
    return int(hashlib.md5("|".join(map(str, flat)).encode()).hexdigest()[:8], 16) % 100


def filter_by_bucket_range(flats: Sequence[tuple], start: int, end: int) -> list[tuple]:
    return [flat for flat in flats if start <= bucket(flat) < end]


def index_names(names: Sequence[str]) -> dict[str, int]:
    counts = Counter(names)
    return {
        name: index
        for index, name in enumerate(
            sorted(counts, key=lambda name: (-counts[name], name))
        )
    }


def build_design_matrix(
    flats: Sequence[tuple], dictionary_flats: Sequence[tuple]
) -> np.ndarray:
    """Build a matrix with columns for the intercept, floor, rooms, city index and street index."""
    cities, streets = (
        index_names([flat[column] for flat in dictionary_flats]) for column in (0, 1)
    )
    rows = [
        [1, f[2], f[3], cities.get(f[0], len(cities)), streets.get(f[1], len(streets))]
        for f in flats
    ]
    return np.array(rows, float)


def prices(flats: Sequence[tuple]) -> np.ndarray:
    return np.array([flat[4] for flat in flats], float)


def solve(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(matrix, target)[0]


def compute_holdout_metrics(
    train: Sequence[tuple], test: Sequence[tuple], dictionary_flats: Sequence[tuple]
) -> tuple:
    """Return the train and test set sizes and the test RMSE, MAE and R2 of a least-squares fit."""
    errors = prices(test) - build_design_matrix(test, dictionary_flats) @ solve(
        build_design_matrix(train, dictionary_flats), prices(train)
    )
    mse = float(np.mean(errors**2))
    return (
        len(train),
        len(test),
        mse**0.5,
        float(np.abs(errors).mean()),
        1 - mse / float(prices(test).var()),
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
