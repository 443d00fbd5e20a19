"""Tests comparing linear models with Spark ML and with direct solutions on the full dataset."""

from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from flatworth.errors import EmptyInput, ModelFitError
from flatworth.models.exact import to_fractions
from flatworth.models.least_squares import (
    fit_linear,
    least_squares,
    objective,
    standard_errors,
)
from flatworth.models.linear import Coefficients, FitSettings
from flatworth.models.moments import FEATURES_AND_PRICE, Moments, moments
from flatworth.models.premiums import fit_premiums
from flatworth.models.robust import HUBER_THRESHOLD, fit_huber
from flatworth.models.training import train_model
from flatworth.plans import training
from flatworth.schemas import FEATURES, PRICED_FLAT_SCHEMA
from flatworth.sources.tables import listings_table
from tests.by_hand import (
    bucket,
    get_complete_flats,
    build_design_matrix,
    compute_holdout_metrics,
    filter_by_bucket_range,
    prices,
    solve,
)
from tests.support import assert_same_rows, write_data_dir, frame, collect_rows

FLATS = get_complete_flats()
X = build_design_matrix(FLATS, FLATS)
Y = prices(FLATS)
TABLE = np.column_stack([X[:, 1:], Y])
EXTREME_OUTLIERS = [
    ("Oxbury", "Street 7", 2**31 - 1, 2**31 - 1, millions * 1_000_000)
    for millions in (2, 3, 5, 8)
]

training_matrices = st.lists(
    st.lists(st.integers(-50, 50), min_size=5, max_size=5), min_size=1, max_size=12
).map(np.array)


def moments_of(table):
    augmented = np.pad(table.astype(int), [(0, 0), (1, 0)], constant_values=1).astype(
        object
    )
    return Moments(to_fractions(augmented.T @ augmented))


def make_encoded_df(spark, table):
    return frame(
        spark, dict.fromkeys(FEATURES_AND_PRICE, "bigint"), table.astype(int).tolist()
    )


def fit_with_spark_ml(spark, table, **params):
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(make_encoded_df(spark, table))
    model = LinearRegression(labelCol="price", tol=1e-12, maxIter=500, **params).fit(
        assembled_df.coalesce(1)
    )
    return Coefficients.of(model.intercept, model.coefficients), model


@given(training_matrices, training_matrices)
def test_moments_are_additive_across_partitions(first, second):
    merged = moments_of(first) + moments_of(second) + Moments.empty()
    expected = moments_of(np.vstack([first, second]))
    assert merged.n == expected.n
    assert (merged.mean == expected.mean).all() and (
        merged.scatter == expected.scatter
    ).all()
    assert (Moments.from_json(merged.to_json()).sums == expected.sums).all()


@settings(deadline=None, derandomize=True)
@given(
    training_matrices,
    st.sampled_from([0.0, 0.1, 5.0]),
    st.booleans(),
    st.sampled_from([0.0, 0.3, 1.0]),
)
def test_perturbations_do_not_improve_regularized_fit(
    table, penalty, fit_intercept, l1_ratio
):
    stats = moments_of(table)
    fit_settings = FitSettings(penalty, fit_intercept, l1_ratio)
    fitted = fit_linear(stats, fit_settings)
    free_mask = np.append(fit_intercept, stats.deviation[:-1] > 0)
    for delta in np.random.default_rng(0).normal(0, 1e-3, (20, 5)) * free_mask:
        assert (
            objective(stats, fit_settings, Coefficients(*(fitted + delta)))
            >= objective(stats, fit_settings, fitted) - 1e-8
        )


def test_moments_preserve_precision_with_large_offset(spark):
    assert (
        moments(make_encoded_df(spark, TABLE + 10**9)).scatter
        == moments_of(TABLE).scatter
    ).all()


def test_moments_are_exact_for_extreme_bigints_and_doubles(spark):
    rows = [(2**63 - 1, 0.1), (-(2**63), -1e300), (-(2**63), 5e-324), (7, 62.5)]
    values = to_fractions(np.array([(1, *row) for row in rows], dtype=object))
    stats = moments(
        frame(spark, {"whole": "bigint", "area": "double"}, rows), ["whole", "area"]
    )
    assert (stats.sums == values.T @ values).all()


@pytest.mark.parametrize(
    "chosen",
    [
        FitSettings(0.1, True, 0.3),
        FitSettings(1e5, False, 0.3),
        FitSettings(1e6, True, 0.0),
    ],
)
def test_regularized_fits_match_spark_ml(spark, chosen):
    expected, _ = fit_with_spark_ml(
        spark,
        TABLE,
        regParam=chosen[0],
        fitIntercept=chosen[1],
        elasticNetParam=chosen[2],
    )
    fitted = fit_linear(moments(make_encoded_df(spark, TABLE)), chosen)
    np.testing.assert_allclose(X @ fitted, X @ expected, atol=1e-6 * Y.std())


@pytest.mark.parametrize(
    "table",
    [TABLE[:4], TABLE * [0, 1, 1, 1, 1], TABLE[:, [0, 0, 2, 3, 4]] * [1, 3, 1, 1, 1]],
)
def test_rank_deficient_input_has_no_unique_solution(table):
    assert least_squares(moments_of(table)) is None
    with pytest.raises(ModelFitError):
        standard_errors(moments_of(table))


def test_warns_only_for_collinear_features(caplog):
    for non_collinear in (
        TABLE,
        TABLE * [0, 1, 1, 1, 1],
        TABLE[:1],
        np.vstack([TABLE, [2**31 - 1, 2**31 - 1, 0, 0, 1]]),
    ):
        moments_of(non_collinear).warn_if_collinear()
    Moments.empty().warn_if_collinear()
    assert not caplog.text
    moments_of(TABLE[:, [0, 0, 2, 3, 4]]).warn_if_collinear()
    assert "collinear" in caplog.text


def test_least_squares_with_standard_errors(spark, odd_data):
    weights = solve(X, Y)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(X.T @ X)) * np.sum((Y - X @ weights) ** 2) / (len(Y) - 5)
    )
    expected = [
        (*term, len(Y)) for term in zip(("intercept", *FEATURES), weights, std_errors)
    ]
    assert_same_rows(training.least_squares_fit(spark, odd_data), expected)


def test_elastic_net_path_satisfies_kkt_conditions(spark, odd_data):
    path = collect_rows(training.elastic_net_path(spark, odd_data))
    assert len(path) == 12
    assert 0.0 in path[-1][3:7]
    for penalty, l1_ratio, *coefficients, actual_loss in path:
        residuals = Y - X @ coefficients
        feature_std = X[:, 1:].std(axis=0)
        scaled = coefficients[1:] * feature_std
        l2_penalty = penalty * (1 - l1_ratio) / Y.std()
        expected_loss = (
            np.mean(residuals**2) / 2
            + penalty * l1_ratio * np.abs(scaled).sum()
            + l2_penalty * (scaled @ scaled) / 2
        )
        assert actual_loss == pytest.approx(expected_loss, rel=1e-10)
        neg_gradient = (
            X[:, 1:].T @ residuals / len(Y) / feature_std - l2_penalty * scaled
        )
        assert abs(residuals.mean()) < 1e-6
        assert np.all(np.abs(neg_gradient) <= penalty * l1_ratio + 1e-6)
        np.testing.assert_allclose(
            neg_gradient[scaled != 0],
            penalty * l1_ratio * np.sign(scaled[scaled != 0]),
            atol=1e-6,
        )


def test_regularized_fit_is_order_independent_and_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    feature_std = X[:, 1:].std(axis=0)
    fits = set()
    for _ in range(100):
        partitions = np.array_split(rng.permutation(TABLE), rng.integers(1, 5))
        fits.add(
            fit_linear(
                sum(map(moments_of, partitions), Moments.empty()),
                FitSettings(0.1, True, 0.3),
            )
        )
    (fitted,) = fits
    scaled = fitted.weights * feature_std
    neg_gradient = (
        X[:, 1:].T @ (Y - X @ fitted) / len(Y) / feature_std - 0.07 / Y.std() * scaled
    )
    np.testing.assert_allclose(neg_gradient, 0.03 * np.sign(scaled), atol=1e-6)


def test_lasso_with_many_correlated_features_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 9, (200, 16)) + rng.integers(0, 30, (200, 1))
    target = features[:, :5] @ [40, -35, 20, 9, -3] + rng.integers(0, 99, 200)
    fitted = fit_linear(
        moments_of(np.column_stack([features, target])), FitSettings(1.0, True, 1.0)
    )
    neg_gradient = (
        features.T
        @ (target - fitted.intercept - features @ fitted.weights)
        / 200
        / features.std(axis=0)
    )
    assert (
        3 < np.count_nonzero(fitted.weights) < 16
        and np.abs(neg_gradient).max() <= 1 + 1e-9
    )
    np.testing.assert_allclose(
        neg_gradient[fitted.weights != 0], np.sign(fitted.weights[fitted.weights != 0])
    )


def test_cross_validation(spark, odd_data, either_size):
    expected = []
    for fold in range(5):
        train = [flat for flat in FLATS if bucket(flat) % 5 != fold]
        expected.append(
            (
                fold,
                *compute_holdout_metrics(
                    train, [flat for flat in FLATS if bucket(flat) % 5 == fold], train
                ),
            )
        )
    assert_same_rows(training.cross_validated_error(spark, odd_data), expected)


def test_backtest_trains_only_on_past_data(spark, odd_data):
    expected = []
    for monday in (date(2025, 2, 3) + timedelta(weeks=n) for n in range(8)):
        train = get_complete_flats(monday - timedelta(28), monday)
        test = get_complete_flats(monday, monday + timedelta(7))
        expected.append((monday, *compute_holdout_metrics(train, test, train)))
    assert_same_rows(training.weekly_retrain_backtest(spark, odd_data), expected)


def test_iqr_outlier_filter_applies_only_to_training_set(spark, odd_data):
    train = filter_by_bucket_range(FLATS, 0, 80)
    test = filter_by_bucket_range(FLATS, 80, 100)

    def is_inlier(flat):
        q1, q3 = np.quantile(
            [other[4] for other in train if other[0] == flat[0]], [0.25, 0.75]
        )
        return q1 - 1.5 * (q3 - q1) <= flat[4] <= q3 + 1.5 * (q3 - q1)

    inliers = list(filter(is_inlier, train))
    expected = [
        ("all", *compute_holdout_metrics(train, test, FLATS)),
        ("fenced", *compute_holdout_metrics(inliers, test, FLATS)),
    ]
    assert_same_rows(training.train_without_outliers(spark, odd_data), expected)


def test_experiments_without_unique_solution_report_counts_and_null_metrics(
    spark, tmp_path
):
    flat = ("a", "x", 1, 1, 100)
    data_dir = write_data_dir(
        tmp_path, flats=[(*flat, date(2025, 3, 23)), (*flat, date(2025, 3, 24))]
    )
    assert collect_rows(training.cross_validated_error(spark, data_dir)) == [
        (bucket(flat) % 5, 0, 2, None, None, None)
    ]
    weeks = collect_rows(training.weekly_retrain_backtest(spark, data_dir))
    assert [week[1:] for week in weeks[-3:]] == [
        (*counts, None, None, None) for counts in ((0, 0), (0, 1), (1, 1))
    ]
    assert {
        row[3:]
        for row in collect_rows(training.train_without_outliers(spark, data_dir))
    } == {(None, None, None)}


def huber_objective(table, coefficients, scale):
    z = (
        np.abs(table[:, -1] - coefficients[0] - table[:, :-1] @ coefficients[1:])
        / scale
    )
    return np.mean(
        scale
        + scale
        * np.where(
            z <= HUBER_THRESHOLD, z**2, 2 * HUBER_THRESHOLD * z - HUBER_THRESHOLD**2
        )
    )


def test_huber_loss_is_no_worse_than_spark_ml(spark, odd_data):
    n_rows, *coefficients, scale, actual_loss = collect_rows(
        training.robust_price_fit(spark, odd_data)
    )[0]
    spark_coefficients, model = fit_with_spark_ml(
        spark, TABLE, loss="huber", epsilon=HUBER_THRESHOLD
    )
    assert n_rows == len(TABLE)
    assert actual_loss == pytest.approx(
        huber_objective(TABLE, coefficients, scale), rel=1e-10
    )
    assert actual_loss <= huber_objective(TABLE, spark_coefficients, model.scale) * (
        1 + 1e-9
    )


def fit_huber_irls(table):
    """Return a reference minimum of the Huber objective, alternating scale updates and weighted least squares."""
    matrix = np.pad(table[:, :-1], [(0, 0), (1, 0)], constant_values=1)
    target = table[:, -1]
    fitted = solve(matrix, target)
    scale = target.std()
    for _ in range(500):
        abs_residuals = np.abs(target - matrix @ fitted)
        scale = np.sqrt(
            np.mean(np.minimum(abs_residuals, HUBER_THRESHOLD * scale) ** 2)
        )
        sqrt_weights = np.sqrt(
            1 / np.maximum(abs_residuals / (HUBER_THRESHOLD * scale), 1)
        )
        fitted = solve(matrix * sqrt_weights[:, None], target * sqrt_weights)
    return huber_objective(table, fitted, scale)


@pytest.mark.parametrize("n_absurd", [1, 4])
def test_fits_are_numerically_stable_with_extreme_outliers(spark, tmp_path, n_absurd):
    flats = FLATS + EXTREME_OUTLIERS[:n_absurd]
    data_dir = write_data_dir(
        tmp_path, flats=[(*flat, date(2025, 3, 30)) for flat in flats]
    )
    matrix = build_design_matrix(flats, flats)
    target = prices(flats)
    ols_coefficients = [
        row[1] for row in collect_rows(training.least_squares_fit(spark, data_dir))
    ]
    np.testing.assert_allclose(ols_coefficients, solve(matrix, target), rtol=1e-5)

    table = np.column_stack([matrix[:, 1:], target])
    _, *coefficients, scale, actual_loss = collect_rows(
        training.robust_price_fit(spark, data_dir)
    )[0]
    assert actual_loss == pytest.approx(
        huber_objective(table, coefficients, scale), rel=1e-8
    )
    assert actual_loss <= fit_huber_irls(table) * (1 + 1e-8)

    listings = listings_table(spark, f"{data_dir}/flats.parquet")
    result = train_model(
        listings, f"{tmp_path}/model", date(2025, 3, 31), candidates=[FitSettings()]
    )
    expected = compute_holdout_metrics(
        filter_by_bucket_range(flats, 0, 80),
        filter_by_bucket_range(flats, 80, 100),
        flats,
    )
    assert (result.n_train, result.n_test, *result[3:]) == pytest.approx(
        expected, rel=1e-5
    )


def test_huber_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("flatworth.models.robust._MAX_PASSES", 2)
    with pytest.raises(ModelFitError):
        fit_huber(make_encoded_df(spark, TABLE))


def test_huber_fit_recovers_true_coefficients_despite_outliers(spark):
    table = TABLE[:60] * [1, 1, 0, 1, 0]
    table[:, -1] = 1000 + table[:, :-1] @ [10, 200, 0, 3]
    table[:3, -1] *= 1000
    np.testing.assert_allclose(
        fit_huber(make_encoded_df(spark, table)).coefficients,
        [1000, 10, 200, 0, 3],
        atol=0.01,
    )


@pytest.mark.parametrize(
    "flats",
    [
        FLATS + [("Alone", "Only Lane", 1, 1, 30_000_000)] * 400,
        [("a", "x", 1, 1, 5), ("b", "x", 1, 1, 900)],
        FLATS + EXTREME_OUTLIERS,
    ],
    ids=["hot address", "constant features", "absurd numbers"],
)
def test_premiums_minimize_ridge_objective(spark, flats):
    fitted = collect_rows(fit_premiums(frame(spark, PRICED_FLAT_SCHEMA, flats)))

    def build_design_column(feature, category):
        if feature in ("city", "street"):
            return [flat[feature == "street"] == category for flat in flats]
        return [
            {"intercept": 1, "floor": flat[2], "rooms": flat[3]}[feature]
            for flat in flats
        ]

    matrix = np.array(
        [build_design_column(feature, category) for feature, category, _, _ in fitted],
        float,
    ).T
    is_premium = np.array([row[0] in ("city", "street") for row in fitted])
    assert is_premium.sum() == len({flat[0] for flat in flats}) + len(
        {flat[1] for flat in flats}
    )
    assert [row[2] for row in fitted] == np.where(
        is_premium, matrix.sum(axis=0), len(flats)
    ).tolist()
    augmented = np.vstack([matrix, np.diag(is_premium * 10**0.5)])
    target = np.pad(prices(flats), (0, len(fitted)))
    actual_loss = np.sum((target - augmented @ [row[3] for row in fitted]) ** 2)
    min_loss = np.sum((target - augmented @ solve(augmented, target)) ** 2)
    assert actual_loss <= min_loss * 1.00005


@pytest.mark.parametrize(
    "plan",
    [
        training.train_price_model,
        training.grid_search_report,
        training.elastic_net_path,
        training.robust_price_fit,
        training.one_hot_ridge_model,
        training.random_forest_prices,
    ],
)
def test_training_raises_on_empty_input(spark, no_data, plan):
    with pytest.raises(EmptyInput):
        plan(spark, no_data)
