"""Tests for model training, tree models, and model persistence and promotion."""

from datetime import date, datetime

import numpy as np
import pytest

from flatworth.errors import (
    ConfigurationError,
    EmptyInput,
    MissingColumnError,
    NotSaved,
)
from flatworth.models.linear import Coefficients, LinearModel
from flatworth.models.store import ModelStore, load_model, save_model
from flatworth.models.training import (
    PARAM_GRID,
    run_champion_challenger,
    retrain_and_promote_if_better,
    train_model,
)
from flatworth.models.trees import (
    TreeModel,
    boosted_trees,
    random_forest,
    train_and_evaluate,
)
from flatworth.operators.dictionary import LABEL_SCHEMA, Dictionary
from flatworth.plans import training
from flatworth.schemas import FLAT_SCHEMA, PRICED_FLAT_SCHEMA, STORED_LISTING_SCHEMA
from flatworth.sources.dataset import read_table
from flatworth.sources.tables import ParquetTable, listings_table
from tests.by_hand import (
    get_complete_flats,
    build_design_matrix,
    compute_holdout_metrics,
    filter_by_bucket_range,
    prices,
    solve,
)
from tests.odd_rows import odd_tables
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    get_sample_data_dir,
    make_constant_model,
)

FLATS = get_complete_flats()
TRAIN = filter_by_bucket_range(FLATS, 0, 80)
TEST = filter_by_bucket_range(FLATS, 80, 100)
RUN_DATE = date(2025, 3, 31)


def compute_nearly_unpenalized_residuals(train, test, fit_intercept):
    columns = slice(0 if fit_intercept else 1, None)
    return prices(test) - build_design_matrix(test, FLATS)[:, columns] @ solve(
        build_design_matrix(train, FLATS)[:, columns], prices(train)
    )


def test_grid_search_evaluates_all_candidates(spark, odd_data):
    report = training.grid_search_report(spark, odd_data).collect()
    fit_rows = filter_by_bucket_range(FLATS, 0, 64)
    validation_rows = filter_by_bucket_range(FLATS, 64, 80)
    assert sorted(row[:3] for row in report) == sorted(PARAM_GRID)
    assert [row.validation_rmse for row in report if row.is_best] == [
        min(row.validation_rmse for row in report)
    ]
    for row in report:
        residuals = compute_nearly_unpenalized_residuals(
            fit_rows, validation_rows, row.fit_intercept
        )
        assert (row.n_fit, row.n_validation) == (len(fit_rows), len(validation_rows))
        assert row.validation_rmse == pytest.approx(
            np.sqrt(np.mean(residuals**2)), rel=1e-6
        )


def test_saved_best_model_matches_reported_metrics(spark, odd_data, tmp_path):
    report = train_model(
        listings_table(spark, f"{odd_data}/flats.parquet"), str(tmp_path), RUN_DATE
    )
    predictions_df = load_model(spark, str(tmp_path)).score(
        frame(spark, PRICED_FLAT_SCHEMA, TEST)
    )
    assert (report.n_train, report.n_test) == (len(TRAIN), len(TEST))
    assert collect_rows(predictions_df.selectExpr("avg(abs(price - prediction))"))[0][
        0
    ] == pytest.approx(report.mae)
    residuals = compute_nearly_unpenalized_residuals(
        TRAIN, TEST, report.settings.fit_intercept
    )
    assert report.rmse == pytest.approx(np.sqrt(np.mean(residuals**2)), rel=1e-6)


def test_training_plan_reports_best_candidate(spark, odd_data):
    (report,) = training.train_price_model(spark, odd_data).collect()
    fit_rows = filter_by_bucket_range(FLATS, 0, 64)
    validation_rows = filter_by_bucket_range(FLATS, 64, 80)
    best_fit_intercept = min(
        (False, True),
        key=lambda fit_intercept: np.sum(
            compute_nearly_unpenalized_residuals(
                fit_rows, validation_rows, fit_intercept
            )
            ** 2
        ),
    )
    residuals = compute_nearly_unpenalized_residuals(TRAIN, TEST, best_fit_intercept)
    expected = (
        np.sqrt(np.mean(residuals**2)),
        np.abs(residuals).mean(),
        1 - np.mean(residuals**2) / prices(TEST).var(),
    )
    assert (report.n_train, report.n_test, report.fit_intercept) == (
        len(TRAIN),
        len(TEST),
        best_fit_intercept,
    )
    assert (report.rmse, report.mae, report.r2) == pytest.approx(expected, rel=1e-5)


def test_extra_numeric_columns_become_features_regardless_of_name(spark, tmp_path):
    schema = {
        "key": "string",
        **STORED_LISTING_SCHEMA,
        "area m.2": "double",
        "side": "int",
    }
    extra_features = [(20.25 + n % 50, n % 3) for n in range(len(FLATS))]
    rows = [
        ("k", *flat[:4], int(400 * area) - side, RUN_DATE, area, side)
        for flat, (area, side) in zip(FLATS, extra_features)
    ]
    ParquetTable(spark, f"{tmp_path}/listings", schema, ["created_at"]).append(
        frame(spark, schema, rows)
    )
    train_model(
        listings_table(spark, f"{tmp_path}/listings").with_stored_columns(),
        f"{tmp_path}/model",
        RUN_DATE,
    )
    model = load_model(spark, f"{tmp_path}/model")
    assert model.features == (
        "floor",
        "rooms",
        "area m.2",
        "side",
        "city_index",
        "street_index",
    )
    input_df = frame(
        spark,
        {"side": "int", "area m.2": "double", **FLAT_SCHEMA},
        [(1, 100.0, "unseen", "", 1, 1)],
    )
    assert model.score(input_df).first().prediction == pytest.approx(39_999, abs=30)
    with pytest.raises(MissingColumnError, match="side"):
        model.score(input_df.drop("side"))
    table_with_string_column = ParquetTable(
        spark, f"{tmp_path}/listings", {**schema, "note": "string"}
    )
    with pytest.raises(ConfigurationError, match="note"):
        train_model(table_with_string_column, f"{tmp_path}/model", RUN_DATE)


def test_extra_features_plan_matches_ordinary_least_squares(spark, odd_data):
    rows = [
        row
        for row in odd_tables()["flats"]
        if None not in row and row[5] >= date(2025, 3, 3)
    ]
    base_matrix = build_design_matrix(rows, rows)
    age_days = [(RUN_DATE - row[5]).days for row in rows]
    one_hot_features = base_matrix[:, [1]] == np.arange(1, 11), base_matrix[
        :, [2]
    ] == np.arange(1, 4)
    extended_matrix = np.column_stack(
        [base_matrix[:, :3], age_days, *one_hot_features, base_matrix[:, 3:]]
    )
    test_mask = np.array([row[:5] in TEST for row in rows])
    predictions = extended_matrix @ solve(
        extended_matrix[~test_mask], prices(rows)[~test_mask]
    )
    expected = [
        (*rows[i], extended_matrix[i, 1:].tolist(), float(predictions[i]))
        for i in np.flatnonzero(test_mask)
    ]
    assert_same_rows(
        training.train_with_extra_features(spark, odd_data), expected, rel=1e-4
    )


def test_training_without_valid_rows_raises_and_saves_no_model(spark, tmp_path):
    listings = listings_table(spark, f"{tmp_path}/listings")
    listings.append(
        frame(spark, STORED_LISTING_SCHEMA, [("a", "x", None, 1, 1, RUN_DATE)])
    )
    with pytest.raises(EmptyInput):
        train_model(listings, f"{tmp_path}/model", RUN_DATE)
    assert not (tmp_path / "model").exists()


def test_save_overwrites_model_and_preserves_edge_case_labels(spark, tmp_path):
    labels_df = frame(
        spark, LABEL_SCHEMA, [("city", "", 0), ("city", " ж\n", 1), ("street", "🏠", 0)]
    )
    save_model(make_constant_model(spark, 5), str(tmp_path))
    save_model(
        LinearModel(Coefficients(0.1, 1, 10, 100, 1000), Dictionary.of(labels_df)),
        str(tmp_path),
    )
    input_df = frame(spark, FLAT_SCHEMA, [(" ж\n", "🏠", 1, 2), ("ж", "", 1, 2)])
    assert_same_rows(
        load_model(spark, str(tmp_path)).score(input_df).select("prediction"),
        [(121.1,), (1221.1,)],
    )


@pytest.mark.parametrize("lost", ["*/_commit.json", "*/labels/part-*"])
def test_load_raises_for_missing_or_partially_written_model(spark, tmp_path, lost):
    with pytest.raises(NotSaved):
        load_model(spark, str(tmp_path))
    save_model(make_constant_model(spark, 5), str(tmp_path))
    for file in tmp_path.glob(lost):
        file.unlink()
    with pytest.raises(NotSaved):
        load_model(spark, str(tmp_path))


def test_model_version_is_immutable_and_served_only_after_promotion(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    first_id = store.add(make_constant_model(spark, 1), saved_at=datetime(2025, 1, 1))
    with pytest.raises(NotSaved):
        store.load()
    store.promote(store.add(make_constant_model(spark, 2)))
    assert (
        store.load().coefficients.intercept,
        store.load(first_id).coefficients.intercept,
    ) == (2, 1)
    assert store.saved_times()[first_id] == datetime(2025, 1, 1)
    with pytest.raises(ConfigurationError):
        store.add(make_constant_model(spark, 3), first_id)
    with pytest.raises(NotSaved):
        store.promote(9)


def test_store_evicts_unused_versions_from_cache(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    model = make_constant_model(spark, 1)
    loaded_models = [store.load(store.add(model)) for _ in range(5)]
    assert store.load(5) is loaded_models[-1] and store.load(1) is not loaded_models[0]


def test_retrained_model_is_promoted_only_if_no_worse_than_current(
    spark, odd_data, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    listings = listings_table(spark, f"{odd_data}/flats.parquet")
    test_fit_coefficients = Coefficients(
        *solve(build_design_matrix(TEST, FLATS), prices(TEST))
    )
    store.add(
        LinearModel(
            test_fit_coefficients,
            Dictionary.fit(frame(spark, PRICED_FLAT_SCHEMA, FLATS)),
        ),
        promote=True,
    )
    assert [
        retrain_and_promote_if_better(store, listings, RUN_DATE, "monday")
        for _ in range(2)
    ] == [2, 2]
    with pytest.raises(EmptyInput):
        retrain_and_promote_if_better(store, listings, date(2030, 1, 1), "years later")
    assert (
        store.current_id(),
        store.notes(2)["promoted"],
        list(store.saved_times()),
    ) == (1, False, [1, 2])
    assert store.notes(2)["serving_rmse"] == pytest.approx(
        compute_holdout_metrics(TEST, TEST, FLATS)[2]
    )
    store.promote(2)
    assert (
        retrain_and_promote_if_better(store, listings, RUN_DATE, "tuesday")
        == store.current_id()
        == 3
    )


def test_model_with_lower_test_rmse_is_current(spark, odd_data):
    champion, challenger = training.promote_better_model(spark, odd_data).collect()
    assert (
        champion.model_id,
        challenger.model_id,
        champion.n_test,
        challenger.n_test,
    ) == (7, 8, len(TEST), len(TEST))
    assert challenger.rmse == pytest.approx(
        compute_holdout_metrics(TRAIN, TEST, FLATS)[2]
    )
    assert (
        challenger.is_current
        == (challenger.rmse < champion.rmse)
        != champion.is_current
    )


def test_challenger_is_promoted_only_if_strictly_better(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    listings_df = frame(spark, PRICED_FLAT_SCHEMA, FLATS)
    store.promote(store.add(make_constant_model(spark, -1e9)))
    run_champion_challenger(store, listings_df)
    assert store.current_id() == 2
    assert run_champion_challenger(store, listings_df)["challenger"].model_id == 3
    assert store.current_id() == 2


@pytest.mark.parametrize("regressor", [random_forest, boosted_trees])
def test_saved_tree_model_predicts_within_training_price_range(
    spark, tmp_path, regressor
):
    predictions_df = train_and_evaluate(
        frame(spark, PRICED_FLAT_SCHEMA, FLATS), regressor(), str(tmp_path)
    )
    model = TreeModel.load(spark, str(tmp_path))
    assert_same_rows(
        model.score(frame(spark, PRICED_FLAT_SCHEMA, TEST)),
        collect_rows(predictions_df),
    )
    outlier_row = model.score(
        frame(spark, FLAT_SCHEMA, [("unseen", "unseen", -(2**31), 2**31 - 1)])
    ).first()
    assert prices(TRAIN).min() <= outlier_row.prediction <= prices(TRAIN).max()


@pytest.mark.parametrize("regressor", [random_forest, boosted_trees])
def test_tree_model_fits_city_with_much_higher_prices(spark, regressor):
    base_prices = {"Dearby": 100_000_000, **{f"Town {i}": 3_000_000 for i in range(9)}}
    flats = [
        (city, f"Street {n % 7}", n % 9, n % 4, base_prices[city] + 1000 * n)
        for city in base_prices
        for n in range(99)
    ]
    model = TreeModel.fit(frame(spark, PRICED_FLAT_SCHEMA, flats), regressor())
    predictions_df = model.score(
        frame(spark, FLAT_SCHEMA, [(city, "Street 1", 2, 2) for city in base_prices])
    )
    assert {
        row.city: row.prediction for row in predictions_df.collect()
    } == pytest.approx(base_prices, rel=0.2)


def test_random_forest_uses_unaggregated_rows_and_boosting_uses_validation_split(
    spark, monkeypatch
):
    flats, fit_inputs = TRAIN + TRAIN[:1] * 2500, []
    for regressor in random_forest(), boosted_trees():
        monkeypatch.setattr(regressor, "fit", fit_inputs.append)
        TreeModel.fit(frame(spark, PRICED_FLAT_SCHEMA, flats), regressor)
    assert fit_inputs[0].count() == len(flats)
    split_counts_df = (
        fit_inputs[1].groupBy(boosted_trees().getValidationIndicatorCol()).sum("n_rows")
    )
    assert_same_rows(
        split_counts_df,
        [
            (False, len(filter_by_bucket_range(flats, 0, 64))),
            (True, len(filter_by_bucket_range(flats, 64, 80))),
        ],
    )


def test_random_forest_depends_on_seed_but_not_partitioning(spark):
    train_df = frame(spark, PRICED_FLAT_SCHEMA, TRAIN)
    test_df = frame(spark, PRICED_FLAT_SCHEMA, TEST)
    runs = [(train_df, 1), (train_df.repartition(7), 1), (train_df, 2)]
    baseline, repartitioned, reseeded = (
        collect_rows(TreeModel.fit(df, random_forest(seed)).score(test_df))
        for df, seed in runs
    )
    assert baseline == repartitioned != reseeded


def test_holdout_prices_do_not_leak_into_random_forest(spark, tmp_path):
    holdout_outliers = filter_by_bucket_range(
        [("Oxbury", "Street 7", 3, 2, 10**9 + n) for n in range(500)], 80, 100
    )
    prediction_dfs = [
        train_and_evaluate(
            frame(spark, PRICED_FLAT_SCHEMA, flats).coalesce(1),
            random_forest(),
            str(tmp_path),
        )
        for flats in (FLATS, FLATS + holdout_outliers)
    ]
    assert_same_rows(
        prediction_dfs[0], collect_rows(prediction_dfs[1].where("price < 1e9"))
    )


@pytest.mark.parametrize(
    "plan", [training.random_forest_prices, training.boosted_tree_prices]
)
def test_tree_model_outperforms_floor_and_rooms_linear_baseline(spark, plan):
    data_dir = get_sample_data_dir("sf0.001")
    flats = collect_rows(
        read_table(spark, data_dir, "flats")
        .where("created_at >= '2025-03-03'")
        .dropna()
        .drop("created_at")
    )
    train = filter_by_bucket_range(flats, 0, 80)
    test = filter_by_bucket_range(flats, 80, 100)
    baseline_predictions = build_design_matrix(test, [])[:, :3] @ solve(
        build_design_matrix(train, [])[:, :3], prices(train)
    )
    scored_rows = collect_rows(plan(spark, data_dir))
    assert_same_rows([row[:5] for row in scored_rows], test)
    assert len({(*row[:4], row[5]) for row in scored_rows}) == len(
        {row[:4] for row in scored_rows}
    )
    assert (
        np.mean([abs(row[4] - row[5]) for row in scored_rows])
        < np.abs(prices(test) - baseline_predictions).mean()
    )
