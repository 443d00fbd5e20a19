"""Linear model training: hyperparameter tuning, refitting, evaluation and promotion."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from flatworth.errors import EmptyInput
from flatworth.models.evaluation import regression_metrics, evaluate
from flatworth.models.least_squares import fit_linear, root_mean_squared_error
from flatworth.models.linear import SETTINGS_FIELDS, LinearModel, FitSettings
from flatworth.models.moments import Moments, moments, compute_moments_by
from flatworth.models.store import ModelStore, save_model
from flatworth.operators.dictionary import Dictionary
from flatworth.operators.features import infer_feature_columns
from flatworth.operators.training_data import (
    WINDOW_DAYS,
    read_pinned_window,
    split_train_test,
    with_split,
)
from flatworth.schemas import NAME_COLUMNS
from flatworth.sources.tables import Table

log = logging.getLogger(__name__)

# Hyperparameter grid: regularization strength, intercept and L1 ratio. Includes the service's default settings.
PARAM_GRID = [
    FitSettings(*params)
    for params in product((0.1, 0.01), (False, True), (0.0, 0.3, 1.0))
]
DEFAULT_SETTINGS = FitSettings(reg_param=0.1, fit_intercept=True, elastic_net_param=0.3)

# Relative tolerance: identical models can differ in RMSE because floating-point summation order is nondeterministic.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SplitData:
    """The category dictionary and per-split moments of the valid listings, computed in two passes."""

    dictionary: Dictionary
    features: tuple[str, ...]
    fit: Moments
    validation: Moments
    test: Moments

    @classmethod
    def of(cls, valid_df: DataFrame) -> SplitData:
        """Fit the dictionary and compute per-split moments. Raises ``EmptyInput`` if there are no listings."""
        features = infer_feature_columns(valid_df)
        dictionary = _fit_dictionary(valid_df)
        split_moments = compute_moments_by(
            with_split(dictionary.encode(valid_df), "_bucket", "_side"),
            "_side",
            [*features, "price"],
        )
        splits = cls(
            dictionary,
            features,
            split_moments["fit"],
            split_moments["validation"],
            split_moments["test"],
        )
        splits.training.warn_if_collinear()
        return splits

    @property
    def training(self) -> Moments:
        """The combined moments of the fit and validation splits."""
        return self.fit + self.validation

    def validation_errors(
        self, candidates: Sequence[FitSettings] = PARAM_GRID
    ) -> Mapping[FitSettings, float]:
        """Fit each candidate and return its RMSE on the validation set."""
        if self.fit.n == 0 or self.validation.n == 0:
            raise EmptyInput(
                f"cannot tune with {self.fit.n} listings to fit and {self.validation.n} to validate"
            )
        return {
            settings: root_mean_squared_error(
                self.validation, fit_linear(self.fit, settings)
            )
            for settings in candidates
        }


class TrainingReport(NamedTuple):
    """The best hyperparameters and the saved model's test metrics."""

    n_train: int
    n_test: int
    settings: FitSettings
    rmse: float | None
    mae: float | None
    r2: float | None


REPORT_SCHEMA = {
    "n_train": "bigint",
    "n_test": "bigint",
    **SETTINGS_FIELDS,
    "rmse": "double",
    "mae": "double",
    "r2": "double",
}


class ModelEvaluation(NamedTuple):
    """A model's evaluation result on the test set."""

    model_id: int
    n_test: int
    rmse: float | None


def train_model(
    listings: Table,
    model_path: str,
    run_date: date,
    window_days: int = WINDOW_DAYS,
    candidates: Sequence[FitSettings] = PARAM_GRID,
) -> TrainingReport:
    """Tune and train on the recent listings, and replace the model at ``model_path``.

    Any additional numeric column is used as a feature. All passes read the same snapshot, despite concurrent appends.
    Raises ``EmptyInput`` without saving if there are too few valid listings.
    """
    model, report, _ = _tune_and_evaluate(
        read_pinned_window(listings, run_date, window_days), candidates
    )
    save_model(model, model_path)
    return report


def retrain_and_promote_if_better(
    store: ModelStore, listings: Table, run_date: date, run: str
) -> int:
    """Tune a new version, save it with its test metrics, and promote it unless the serving version has a lower RMSE.

    Both are evaluated on the same held-out listings, each with its own dictionary. Returns the new version's ID.
    Idempotent per ``run``: a completed run is not repeated. A failure leaves the serving version in place.
    """
    if (existing_id := store.id_of_run(run)) is not None:
        return existing_id
    serving_model = None if store.current_id() is None else store.load()
    model, report, serving_rmse = _tune_and_evaluate(
        read_pinned_window(listings, run_date), PARAM_GRID, serving_model
    )
    should_promote = serving_rmse is None or report.rmse <= serving_rmse * (
        1 + _ROUNDING_TOLERANCE
    )
    metadata = {
        **model.notes,
        "run_date": run_date.isoformat(),
        "serving_rmse": serving_rmse,
        "promoted": should_promote,
    }
    log.info(
        "the serving version has test RMSE %s; promoted the new one: %s",
        serving_rmse,
        should_promote,
    )
    return store.add(replace(model, notes=metadata), run=run, promote=should_promote)


def fit_model(
    listings: Table,
    run_date: date,
    window_days: int = WINDOW_DAYS,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> LinearModel:
    """Fit a model with fixed hyperparameters on a snapshot of the recent listings, with no holdout set."""
    valid_df = read_pinned_window(listings, run_date, window_days)
    features = infer_feature_columns(valid_df)
    dictionary = _fit_dictionary(valid_df)
    train_moments = moments(dictionary.encode(valid_df), [*features, "price"])
    train_moments.warn_if_collinear()
    metadata = {"n_train": train_moments.n, "settings": settings._asdict()}
    return LinearModel(
        fit_linear(train_moments, settings), dictionary, metadata, features
    )


def run_champion_challenger(
    store: ModelStore, valid_df: DataFrame
) -> dict[str, ModelEvaluation]:
    """Train a challenger, add it to the store, and promote it only if it beats the current model's test RMSE."""
    champion_id = store.current_id()
    champion_metrics = _evaluate_on_test_set(store.load(champion_id), valid_df)
    splits = SplitData.of(valid_df)
    coefficients = fit_linear(splits.training, FitSettings())
    rmse = root_mean_squared_error(splits.test, coefficients) if splits.test.n else None
    metadata = {"n_train": splits.training.n, "n_test": splits.test.n, "rmse": rmse}
    challenger_id = store.add(
        LinearModel(coefficients, splits.dictionary, metadata, splits.features)
    )
    if rmse is not None and rmse < champion_metrics.rmse * (1 - _ROUNDING_TOLERANCE):
        store.promote(challenger_id)
    log.info(
        "test RMSE: model %d has %s, model %d has %s",
        champion_id,
        champion_metrics.rmse,
        challenger_id,
        rmse,
    )
    return {
        "champion": ModelEvaluation(
            champion_id, champion_metrics.n_rows, champion_metrics.rmse
        ),
        "challenger": ModelEvaluation(challenger_id, splits.test.n, rmse),
    }


def _tune_and_evaluate(
    valid_df: DataFrame,
    candidates: Sequence[FitSettings],
    baseline: LinearModel | None = None,
) -> tuple[LinearModel, TrainingReport, float | None]:
    """Return the refitted best model, its training report, and the test RMSE of ``baseline``, if given."""
    splits = SplitData.of(valid_df)
    best_settings = candidates[0]
    if len(candidates) > 1:
        best_settings = min(candidates, key=splits.validation_errors(candidates).get)
    model = LinearModel(
        fit_linear(splits.training, best_settings),
        splits.dictionary,
        features=splits.features,
    )
    metrics = _evaluate_on_test_set(model, valid_df, baseline)
    report = TrainingReport(
        splits.training.n,
        metrics.n_rows,
        best_settings,
        metrics.rmse,
        metrics.mae,
        metrics.r2,
    )
    log.info(
        "fitted %s on %s; test RMSE %s, MAE %s, R2 %s",
        best_settings,
        splits.features,
        report.rmse,
        report.mae,
        report.r2,
    )
    return (
        replace(model, notes={**report._asdict(), "settings": best_settings._asdict()}),
        report,
        metrics.rival_rmse,
    )


def _fit_dictionary(valid_df: DataFrame) -> Dictionary:
    dictionary = Dictionary.fit(valid_df.select(*NAME_COLUMNS))
    if dictionary.labels.n_rows == 0:
        raise EmptyInput(
            "no listing in the training window has all of city, street, floor, rooms and price"
        )
    return dictionary


def _evaluate_on_test_set(
    model: LinearModel, valid_df: DataFrame, baseline: LinearModel | None = None
) -> Row:
    """Compute the model's test metrics and the baseline's RMSE (``rival_rmse``) in a single pass."""
    _, test_df = split_train_test(valid_df)
    baseline_rmse = lit(None)
    if baseline is not None:
        test_df = baseline.score(test_df).withColumnRenamed("prediction", "_rival")
        baseline_rmse = regression_metrics("_rival")["rmse"]
    return evaluate(model.score(test_df), rival_rmse=baseline_rmse).collect()[0]
