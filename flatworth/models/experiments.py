"""Out-of-sample error estimates for the least-squares model. All fits in an experiment share the same data passes."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, posexplode, when

from flatworth.frames import create_small_dataframe
from flatworth.models.evaluation import evaluate
from flatworth.models.least_squares import least_squares
from flatworth.models.linear import ModelFamily
from flatworth.models.moments import Moments, compute_moments_by
from flatworth.operators.dictionary import (
    CATEGORY_KEY,
    Dictionary,
    DictionarySet,
    count_categories,
    rank_categories,
)
from flatworth.operators.outliers import compute_city_fences, flag_outliers
from flatworth.operators.training_data import (
    N_FOLDS,
    WINDOW_DAYS,
    split_train_test,
    with_fold,
)
from flatworth.scaling.sizing import pin
from flatworth.schemas import Fields

_RESULT_FIELDS = {
    "n_train": "bigint",
    "n_test": "bigint",
    "rmse": "double",
    "mae": "double",
    "r2": "double",
}


class Trial(NamedTuple):
    """The predicates that select the training and test rows for one model fit."""

    trains_on: Column
    tests_on: Column


def cross_validate(usable_listings: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return metrics for each non-empty ``fold``, with the model and dictionaries fitted on the other folds."""
    fold = col("fold")
    trials = {
        fold_id: Trial(fold != fold_id, fold == fold_id) for fold_id in range(n_folds)
    }
    return run_trials(
        with_fold(usable_listings, n_folds), "fold", {"fold": "int"}, trials
    ).where(col("n_test") > 0)


def backtest(
    complete_listings: DataFrame,
    run_dates: Sequence[date],
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """For each ``run_date``, fit on the preceding window and evaluate on the week starting that day."""
    created_at = col("created_at")
    window = timedelta(window_days)
    rest_of_week = timedelta(6)
    trials = {
        day: Trial(
            created_at.between(day - window, day - timedelta(1)),
            created_at.between(day, day + rest_of_week),
        )
        for day in run_dates
    }
    in_range_df = complete_listings.where(
        created_at.between(min(run_dates) - window, max(run_dates) + rest_of_week)
    )
    return run_trials(in_range_df, "created_at", {"run_date": "date"}, trials)


def run_trials(
    listings: DataFrame,
    split_col: str,
    key_field: Fields,
    trials: Mapping[Hashable, Trial],
) -> DataFrame:
    """Fit and evaluate each trial with its own dictionaries, in three passes regardless of the number of trials.

    Trial predicates may reference only ``split_col``. The result holds each trial's key in the column
    defined by ``key_field``. Metrics are null if a fit has no unique solution.
    """
    trial_ids = range(len(trials))
    in_trial = isnotnull("place")
    train_trial_ids = _matching_indices(trial.trains_on for trial in trials.values())
    test_trial_ids = _matching_indices(trial.tests_on for trial in trials.values())

    counts = (
        count_categories(listings, [split_col])
        .withColumn("place", explode(train_trial_ids))
        .where(in_trial)
    )
    counts = pin(
        counts.groupBy("place", *CATEGORY_KEY).agg(F.sum("n_rows").alias("n_rows"))
    )
    dictionaries = DictionarySet.of(
        rank_categories(counts, ["place"]), "place", trial_ids
    )
    moments = compute_moments_by(
        dictionaries.encode(listings, train_trial_ids).where(in_trial), "place"
    )
    models = ModelFamily(
        {trial_id: least_squares(moments[trial_id]) for trial_id in trial_ids},
        dictionaries,
    )
    scored_df = models.score(listings, test_trial_ids).where(isnotnull("model_id"))
    return _summarize_trials(
        scored_df,
        key_field,
        {key: moments[trial_id] for trial_id, key in enumerate(trials)},
    )


def compare_outlier_filtering(usable_listings: DataFrame) -> DataFrame:
    """Train with outliers (``all``) and without them (``fenced``), then evaluate both on the unfiltered test set."""
    dictionary, (train_df, test_df) = Dictionary.fit(usable_listings), split_train_test(
        usable_listings
    )
    moments_by_verdict = compute_moments_by(
        flag_outliers(dictionary.encode(train_df), compute_city_fences(train_df)),
        "verdict",
    )
    variants = {
        "all": sum(moments_by_verdict.values(), Moments.empty()),
        "fenced": moments_by_verdict["ok"],
    }
    models = map(least_squares, variants.values())
    predictions = array(
        *(model.prediction() if model else lit(None).cast("double") for model in models)
    )
    scored_df = dictionary.encode(test_df).select(
        "price", posexplode(predictions).alias("model_id", "prediction")
    )
    return _summarize_trials(scored_df, {"variant": "string"}, variants)


def _matching_indices(conditions: Iterable[Column]) -> Column:
    """Build an array with the index of each true condition and null for the others."""
    return array(*(when(condition, i) for i, condition in enumerate(conditions)))


def _summarize_trials(
    scored_df: DataFrame, key_field: Fields, train_moments: Mapping[Hashable, Moments]
) -> DataFrame:
    """Return one row per trial. ``model_id`` in ``scored_df`` is the trial's position in ``train_moments``."""
    metric_rows = evaluate(scored_df, ["model_id"]).collect()
    metrics = {
        row.model_id: (row.n_rows, row.rmse, row.mae, row.r2) for row in metric_rows
    }
    empty_metrics = (0, None, None, None)
    rows = [
        (key, moments.n, *metrics.get(i, empty_metrics))
        for i, (key, moments) in enumerate(train_moments.items())
    ]
    return create_small_dataframe(
        scored_df.sparkSession, {**key_field, **_RESULT_FIELDS}, rows
    )
