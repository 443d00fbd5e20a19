"""Standardization of city and street spellings, so a model sees each location as a single category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from flatworth.operators.city_names import match_official_cities
from flatworth.operators.street_names import unify_streets
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import pin
from flatworth.schemas import NAME_COLUMNS


def repair_names(
    listings: DataFrame, official_cities: DataFrame, known_streets: DataFrame
) -> DataFrame:
    """Replace city and street names with their canonical spellings. Unmatched names are left unchanged.

    Cities are corrected first so that streets are matched within the correct city.
    """
    with_official_cities = _corrected(
        listings,
        match_official_cities(listings, official_cities),
        ["city"],
        "official_city",
    )
    return _corrected(
        with_official_cities,
        unify_streets(with_official_cities, known_streets),
        list(NAME_COLUMNS),
        "unified_street",
    )


def _corrected(
    listings: DataFrame, mapping: DataFrame, keys: list[str], correction_column: str
) -> DataFrame:
    """Correct the last column in ``keys``, joining only the small subset of ``mapping`` that changes its value."""
    changes = pin(
        mapping.where(col(correction_column) != col(keys[-1])).select(
            *keys, correction_column
        )
    )
    return (
        join_lookup(listings, changes, keys)
        .withColumn(keys[-1], coalesce(correction_column, keys[-1]))
        .drop(correction_column)
    )
