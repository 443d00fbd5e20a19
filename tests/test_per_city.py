"""City models where doubles would fail: absurd numbers, perfect fits and collinear features."""

from flatworth.models.per_city import fit_city_models
from tests.support import assert_same_rows, frame, get_physical_plan

LISTING = {"city": "string", "floor": "int", "rooms": "int", "price": "bigint"}
FLATS = [(floor, rooms) for floor in range(1, 7) for rooms in range(1, 4)]


def make_priced_listings(city, flats, residual, base=1000):
    """Return two listings per flat, priced ``residual`` above and below a plane so that it is the least-squares fit."""
    return [
        (city, floor, rooms, base + 7 * floor + 300 * rooms + delta)
        for floor, rooms in flats
        for delta in (residual, -residual)
    ]


def test_well_conditioned_cities_are_fitted_without_python_udfs(spark):
    models_df = fit_city_models(
        frame(
            spark,
            LISTING,
            make_priced_listings("plain", FLATS, 50)
            + make_priced_listings("small", FLATS[:14], 50),
        )
    )
    assert_same_rows(models_df, [("plain", 36, 1000.0, 7.0, 300.0, 50.0)])
    assert "Arrow" not in get_physical_plan(models_df)


def test_coefficients_are_null_only_for_rank_deficient_cities(spark, either_size):
    rows = [
        *make_priced_listings("plain", FLATS, 50),
        *make_priced_listings("absurd flat", [*FLATS, (2**31 - 1, 2**31 - 1)], 50),
        *make_priced_listings(None, [*FLATS, (-(2**31), -(2**31))], 50, base=-(2**62)),
        *make_priced_listings("perfect", FLATS, 0),
        *make_priced_listings(
            "collinear", [(floor, 2 * floor + 1) for floor in range(18)], 50
        ),
        *make_priced_listings("constant", [(floor, 2) for floor in range(18)], 50),
    ]
    expected = [
        ("plain", 36, 1000.0, 7.0, 300.0, 50.0),
        ("absurd flat", 38, 1000.0, 7.0, 300.0, 50.0),
        (None, 38, -(2.0**62), 7.0, 300.0, 50.0),
        ("perfect", 36, 1000.0, 7.0, 300.0, 0.0),
        ("collinear", 36, None, None, None, None),
        ("constant", 36, None, None, None, None),
    ]
    assert_same_rows(fit_city_models(frame(spark, LISTING, rows)), expected)
