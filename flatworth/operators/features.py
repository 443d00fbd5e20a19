"""Feature engineering for listings: dense vectors, one-hot encoding and target encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    get,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import NumericType

from flatworth.errors import ConfigurationError, MissingColumnError
from flatworth.functions.conditions import filled
from flatworth.functions.prices import decimal_sum
from flatworth.operators.dictionary import INDEX_COLUMNS, Dictionary
from flatworth.operators.training_data import N_FOLDS, with_fold
from flatworth.scaling.lookup import join_lookup
from flatworth.scaling.sizing import pin
from flatworth.schemas import (
    METADATA_COLUMNS,
    FEATURES,
    NAME_COLUMNS,
    SPLIT_BUCKET_COLUMN,
    quoted,
)

_NON_FEATURE_COLUMNS = (*NAME_COLUMNS, "price", *METADATA_COLUMNS, SPLIT_BUCKET_COLUMN)


def infer_feature_columns(listings: DataFrame) -> tuple[str, ...]:
    """Return all columns except city, street, price and metadata in schema order, then the two index columns."""
    feature_fields = [
        field
        for field in listings.schema
        if field.name not in (*_NON_FEATURE_COLUMNS, *INDEX_COLUMNS)
    ]
    if non_numeric := [
        field.name
        for field in feature_fields
        if not isinstance(field.dataType, NumericType)
    ]:
        raise ConfigurationError(
            f"the columns {non_numeric} are not numeric, so they cannot be features"
        )
    return *(field.name for field in feature_fields), *INDEX_COLUMNS


def assemble_features(
    encoded_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``features``, an array of doubles whose column metadata lists the feature names in order.

    Rows with a null feature are dropped rather than failing the job.
    """
    available = [
        name for name in encoded_df.columns if name not in _NON_FEATURE_COLUMNS
    ]
    if unknown := [name for name in features if name not in available]:
        raise MissingColumnError(f"unknown features {unknown}; choose from {available}")
    vector = array(*map(quoted, features)).cast("array<double>")
    vector_with_metadata = vector.alias(
        "features", metadata={"feature_names": list(features)}
    )
    return encoded_df.where(filled(features)).select("*", vector_with_metadata)


def one_hot_encode(listings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add a sparse vector as ``n_slots``, ``positions`` and ``weights``.

    The slots are floor, rooms, one per city and one per street. Zeros and unknown categories are omitted.
    """
    city_offset = 2
    street_offset = city_offset + dictionary.sizes["city"]
    slots = array(
        lit(0),
        lit(1),
        col("city_index") + city_offset,
        col("street_index") + street_offset,
    )
    weights = array("floor", "rooms", lit(1.0), lit(1.0))
    active_entries = F.filter(
        arrays_zip(slots.alias("slot"), weights.alias("weight")),
        lambda entry: (entry["weight"] != 0) & isnotnull(entry["slot"]),
    )
    return (
        dictionary.look_up(listings)
        .withColumn("_used", active_entries)
        .select(
            *listings.columns,
            lit(street_offset + dictionary.sizes["street"])
            .cast("bigint")
            .alias("n_slots"),
            col("_used.slot").alias("positions"),
            col("_used.weight").alias("weights"),
        )
    )


def target_encode_out_of_fold(
    listings: DataFrame, prior_weight: int = 10, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``fold`` and the out-of-fold mean price encodings ``city_level`` and ``address_level``.

    Each listing's own fold is excluded to avoid target leakage. Address means are smoothed towards the city
    encoding, and city means towards the global mean, with the prior counting as ``prior_weight`` listings.
    """
    fold = col("fold")
    n = col("n")
    total = col("total")

    def compute_mean_excluding_fold(fold_id: int) -> Column:
        return F.sum(when(fold != fold_id, total)).cast("double") / F.sum(
            when(fold != fold_id, n)
        )

    def compute_smoothed_mean(group_keys: Sequence[str], prior: Column) -> Column:
        window = Window.partitionBy(*group_keys)
        oof_total = F.sum(total).over(window) - total
        oof_count = F.sum(n).over(window) - n
        return (oof_total.cast("double") + prior * prior_weight) / (
            oof_count + prior_weight
        )

    listings_with_fold = with_fold(listings, n_folds)
    address_stats = pin(
        listings_with_fold.groupBy(*NAME_COLUMNS, "fold").agg(
            count("*").alias("n"), decimal_sum("price").alias("total")
        ),
        overall=array(*map(compute_mean_excluding_fold, range(n_folds))),
    )
    global_mean = get(lit(list(address_stats.totals["overall"])), fold).cast("double")
    city_stats = address_stats.frame.groupBy("city", "fold").agg(
        F.sum(n).alias("n"), F.sum(total).alias("total")
    )
    city_encodings = city_stats.select(
        "city", "fold", compute_smoothed_mean(["city"], global_mean).alias("city_level")
    )
    encodings = join_lookup(
        address_stats.frame, address_stats.derive(city_encodings), ["city", "fold"]
    ).select(
        *NAME_COLUMNS,
        "fold",
        "city_level",
        compute_smoothed_mean(NAME_COLUMNS, col("city_level")).alias("address_level"),
    )
    return join_lookup(
        listings_with_fold, address_stats.derive(encodings), [*NAME_COLUMNS, "fold"]
    )
