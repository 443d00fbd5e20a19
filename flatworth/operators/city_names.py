"""Fuzzy matching of misspelled cities against the official list. Matching runs on distinct names, not on listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    levenshtein,
    lower,
    struct,
    trim,
)

from flatworth.operators.near_names import explode_deletion_variants
from flatworth.scaling.sizing import checkpoint_frame, pin


def match_official_cities(
    listings: DataFrame, official_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Map each distinct city to an official ``name``: an exact match, or else the closest within ``max_distance``.

    Uses Levenshtein distance, ignoring case and leading or trailing spaces.
    Ties are broken by taking the first name in code point order.
    """
    cities_df = (
        listings.where(isnotnull("city"))
        .groupBy("city")
        .agg(count("*").alias("n_rows"))
    )
    cities_df = checkpoint_frame(cities_df.withColumn("typed", lower(trim("city"))))
    reference_df = official_df.select(
        col("name").alias("official_city"), lower(trim("name")).alias("listed")
    )
    reference_variants = pin(
        explode_deletion_variants(reference_df, "listed", max_distance),
        longest=F.max(length("listed")),
    )

    candidates_df = cities_df.where(
        length("typed") <= (reference_variants.totals["longest"] or 0) + max_distance
    )
    ranking_key = struct(
        (col("official_city") != col("city")).alias("differs"),
        "distance",
        "official_city",
    )
    best_matches_df = (
        explode_deletion_variants(candidates_df, "typed", max_distance)
        .join(reference_variants.for_join(), "variant")
        .withColumn("distance", levenshtein("typed", "listed"))
        .where(col("distance") <= max_distance)
        .groupBy("city")
        .agg(F.min(ranking_key).alias("best"))
    )
    return cities_df.join(best_matches_df, "city", "left").select(
        "city", "n_rows", "best.official_city", "best.distance"
    )
