"""Jobs that train, tune and evaluate price models on recent listings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_diff, lit

from flatworth.frames import create_small_dataframe
from flatworth.functions.conditions import filled
from flatworth.models.experiments import (
    backtest,
    compare_outlier_filtering,
    cross_validate,
)
from flatworth.models.least_squares import (
    fit_linear,
    least_squares,
    objective,
    standard_errors,
)
from flatworth.models.linear import COEFFICIENT_FIELDS, SETTINGS_FIELDS, FitSettings
from flatworth.models.moments import moments
from flatworth.models.per_city import fit_city_models
from flatworth.models.premiums import fit_premiums
from flatworth.models.robust import fit_huber
from flatworth.models.store import ModelStore, load_model
from flatworth.models.training import (
    DEFAULT_SETTINGS,
    REPORT_SCHEMA,
    SplitData,
    run_champion_challenger,
    train_model,
)
from flatworth.models.trees import boosted_trees, random_forest, train_and_evaluate
from flatworth.operators.features import assemble_features
from flatworth.operators.training_data import split_train_test, filter_usable_listings
from flatworth.plans.inputs import (
    RUN_DATE,
    materialize_as_table,
    load_encoded_listings,
    load_recent_listings,
    saved_models,
)
from flatworth.schemas import FEATURES, PRICED_FLAT_SCHEMA, STORED_LISTING_SCHEMA
from flatworth.session import new_workspace_path
from flatworth.sources.dataset import read_table, table_path
from flatworth.sources.tables import ParquetTable, listings_table

_CANDIDATE = {
    **SETTINGS_FIELDS,
    "n_fit": "bigint",
    "n_validation": "bigint",
    "validation_rmse": "double",
}
_TERM = {
    "term": "string",
    "coefficient": "double",
    "std_error": "double",
    "n_rows": "bigint",
}
_CONTENDER = {
    "contender": "string",
    "model_id": "bigint",
    "n_test": "bigint",
    "rmse": "double",
}


def train_price_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Grid-search twelve linear models, save the best one, and report its hyperparameters and test errors."""
    listings = listings_table(spark, table_path(data_dir, "flats"))
    n_train, n_test, settings, *errors = train_model(
        listings, new_workspace_path(spark, "model"), run_date
    )
    return create_small_dataframe(
        spark, REPORT_SCHEMA, [(n_train, n_test, *settings, *errors)]
    )


def train_with_extra_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add listing age and one-hot features for low floors and room counts, train a model, and score the test set."""
    one_hot_values = {"floor": range(1, 11), "rooms": range(1, 4)}
    indicators = {
        f"{name}_{n}": (col(name) == n).cast("int")
        for name, values in one_hot_values.items()
        for n in values
    }
    usable_df = filter_usable_listings(read_table(spark, data_dir, "flats"), run_date)
    features_df = usable_df.withColumns(
        {"age_days": date_diff(lit(run_date), "created_at"), **indicators}
    )

    work_dir = new_workspace_path(spark, "wider-model")
    table = ParquetTable(spark, f"{work_dir}/listings", dict(features_df.dtypes))
    table.append(features_df)
    train_model(table, f"{work_dir}/model", run_date, candidates=[DEFAULT_SETTINGS])
    model, (_, test_df) = load_model(spark, f"{work_dir}/model"), split_train_test(
        table.read()
    )
    prediction = model.coefficients.prediction(model.features).alias("prediction")
    return assemble_features(model.dictionary.encode(test_df), model.features).select(
        *STORED_LISTING_SCHEMA, "features", prediction
    )


def grid_search_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write each grid search candidate's validation error to a table, flagging the best candidate."""
    splits = SplitData.of(load_recent_listings(spark, data_dir, run_date))
    errors = splits.validation_errors()
    best_settings = min(errors, key=errors.get)
    rows = [
        (*settings, splits.fit.n, splits.validation.n, rmse, settings == best_settings)
        for settings, rmse in errors.items()
    ]
    return materialize_as_table(
        create_small_dataframe(spark, {**_CANDIDATE, "is_best": "boolean"}, rows),
        "candidates",
    )


def least_squares_fit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit an ordinary least squares model and return each coefficient with its standard error."""
    stats = moments(load_encoded_listings(spark, data_dir, run_date))
    std_errors = standard_errors(stats)
    rows = [
        (*term, stats.n)
        for term in zip(("intercept", *FEATURES), least_squares(stats), std_errors)
    ]
    return create_small_dataframe(spark, _TERM, rows)


def elastic_net_path(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    penalties: Sequence[float] = (0.1, 1e4, 1e5, 1e6),
    l1_shares: Sequence[float] = (0.0, 0.3, 1.0),
) -> DataFrame:
    """Compute the elastic net regularization path to show which coefficients stay nonzero."""
    stats = moments(load_encoded_listings(spark, data_dir, run_date))
    stats.warn_if_collinear()

    def fit_path_point(penalty: float, l1_ratio: float) -> tuple:
        settings = FitSettings(reg_param=penalty, elastic_net_param=l1_ratio)
        coefficients = fit_linear(stats, settings)
        return (
            penalty,
            l1_ratio,
            *coefficients,
            objective(stats, settings, coefficients),
        )

    schema = {
        "reg_param": "double",
        "elastic_net_param": "double",
        **COEFFICIENT_FIELDS,
        "objective": "double",
    }
    return create_small_dataframe(
        spark,
        schema,
        [
            fit_path_point(penalty, ratio)
            for penalty in penalties
            for ratio in l1_shares
        ],
    )


def robust_price_fit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a linear model with Huber loss, which is robust to mistyped prices without dropping any listings."""
    fit = fit_huber(load_encoded_listings(spark, data_dir, run_date))
    schema = {
        "n_rows": "bigint",
        **COEFFICIENT_FIELDS,
        "error_scale": "double",
        "objective": "double",
    }
    return create_small_dataframe(
        spark, schema, [(fit.n_rows, *fit.coefficients, fit.error_scale, fit.objective)]
    )


def one_hot_ridge_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a price premium for each city and street name with ridge regression and write them to a table."""
    return materialize_as_table(
        fit_premiums(load_recent_listings(spark, data_dir, run_date)), "premiums"
    )


def per_city_models(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Regress price on floor and rooms for each city with at least 30 listings and write the results to a table."""
    return materialize_as_table(
        fit_city_models(load_recent_listings(spark, data_dir, run_date)), "city-models"
    )


def random_forest_prices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, seed: int = 42
) -> DataFrame:
    """Train and save a random forest, and score the held-out listings."""
    listings_df = load_recent_listings(spark, data_dir, run_date)
    return train_and_evaluate(
        listings_df, random_forest(seed), new_workspace_path(spark, "forest")
    )


def boosted_tree_prices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, seed: int = 42
) -> DataFrame:
    """Train and save gradient-boosted trees, and score the held-out listings."""
    listings_df = load_recent_listings(spark, data_dir, run_date)
    return train_and_evaluate(
        listings_df, boosted_trees(seed), new_workspace_path(spark, "trees")
    )


def cross_validated_error(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run five-fold cross-validation of the linear model and return the error per fold."""
    return cross_validate(load_recent_listings(spark, data_dir, run_date))


def train_without_outliers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the linear model's test error when trained with and without price outliers."""
    return compare_outlier_filtering(load_recent_listings(spark, data_dir, run_date))


def weekly_retrain_backtest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, weeks: int = 8
) -> DataFrame:
    """Return each past week's error for a model trained on the preceding four weeks."""
    complete_df = read_table(spark, data_dir, "flats").where(filled(PRICED_FLAT_SCHEMA))
    return backtest(
        complete_df, [run_date - timedelta(weeks=n) for n in range(weeks, 0, -1)]
    )


def promote_better_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Evaluate a newly trained challenger against the current model, using a copy of the model store."""
    store = saved_models(spark, data_dir).copy_to(
        ModelStore(spark, new_workspace_path(spark, "models"))
    )
    results = run_champion_challenger(
        store, load_recent_listings(spark, data_dir, run_date)
    )
    rows = [
        (role, *result, result.model_id == store.current_id())
        for role, result in results.items()
    ]
    return create_small_dataframe(spark, {**_CONTENDER, "is_current": "boolean"}, rows)
