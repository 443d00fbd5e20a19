"""Random forests and gradient-boosted trees from Spark ML.

Cities and streets are target-encoded as price levels, so any cardinality fits the trees' fixed number of bins.
Training prices are not filtered or clipped; the log transform reduces the influence of mistyped ones.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sinh,
    when,
)

from flatworth.errors import EmptyInput, NotSaved
from flatworth.models.evaluation import regression_metrics
from flatworth.operators.dictionary import (
    CATEGORY_KEY,
    unpivot_categories,
    build_category_lookups,
)
from flatworth.operators.training_data import with_split
from flatworth.scaling.lookup import join_lookup, join_lookups
from flatworth.scaling.sizing import Measured, checkpoint_frame, measure, pin
from flatworth.schemas import NAME_COLUMNS, PRICED_FLAT_SCHEMA
from flatworth.sources.paths import SharedPath
from flatworth.sources.revisions import Revisions

log = logging.getLogger(__name__)

TREE_FEATURES = ["floor", "rooms", "city_level", "street_level"]

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestRegressionModel, GBTRegressionModel)
}

# The label is asinh(price), a log-like transform that makes location and size effects additive and also accepts
# zero and negative prices. It is scaled and rounded so that sums are exact and independent of row order.
_LABEL_SCALE = 256
# Adjacent price levels differ by about 3%.
_LEVEL_STEP = 8
_PRIOR_WEIGHT = 10

# Spread even modest training sets over a few partitions, and add more once those reach the per-task row limit.
_FEW_TASKS = 8
_LEAST_TASK_ROWS = 20_000
_MOST_TASK_ROWS = 2_000_000
_COPIES_PER_CHUNK = 1000


def random_forest(seed: int = 42) -> RandomForestRegressor:
    """Create a random forest regressor with 20 trees of max depth 5, each fitted on its own bootstrap sample."""
    return RandomForestRegressor(
        numTrees=20, maxDepth=5, featureSubsetStrategy="3", seed=seed
    )


def boosted_trees(seed: int = 42) -> GBTRegressor:
    """Create a GBT regressor that stops early once a new tree improves the validation error by less than 1%."""
    return GBTRegressor(
        maxIter=50,
        stepSize=0.3,
        seed=seed,
        weightCol="n_rows",
        validationIndicatorCol="validates",
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble with its target encodings and training price range."""

    trees: RandomForestRegressionModel | GBTRegressionModel
    levels: Measured
    low: float
    high: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, regressor: RandomForestRegressor | GBTRegressor
    ) -> TreeModel:
        """Train on listings with no missing values. Boosting holds out the validation split for early stopping.

        The result is deterministic for the same listings and seed, regardless of row order or file layout.
        """
        is_boosting = isinstance(regressor, GBTRegressor)
        split_df = train_df if "side" in train_df.columns else with_split(train_df)
        is_validation = (col("side") == "validation") & is_boosting
        labelled_df = split_df.withColumns(
            {"label": rint(asinh("price") * _LABEL_SCALE), "validates": is_validation}
        )
        mean_label = rint(avg(when(~is_validation, col("label"))))
        mean_label, min_price, max_price = labelled_df.agg(
            mean_label, F.min("price"), F.max("price")
        ).collect()[0]
        if mean_label is None:
            raise EmptyInput("there are no rows to fit")
        encodings = _fit_target_encodings(labelled_df.where(~is_validation), mean_label)
        encoded_df = _with_target_encodings(labelled_df, encodings)
        examples_df = (
            _aggregate_by_features(encoded_df)
            if is_boosting
            else _expand_to_listing_rows(encoded_df)
        )
        return cls(
            regressor.fit(_with_feature_vector(examples_df)),
            encodings,
            float(min_price),
            float(max_price),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load the latest complete revision."""
        revision = Revisions(SharedPath(spark, path)).latest()
        if revision is None:
            raise NotSaved(f"there is no complete model at {path}")
        trees = _MODEL_CLASSES[revision.facts["kind"]].load(
            (revision.folder / "trees").uri
        )
        encodings = measure(spark.read.parquet((revision.folder / "levels").uri))
        return cls(trees, encodings, revision.facts["low"], revision.facts["high"])

    def save(self, path: str) -> None:
        """Save the ensemble and its target encodings. Any model at ``path`` stays active until the save completes."""

        def write_revision(folder: SharedPath) -> dict:
            self.trees.save((folder / "trees").uri)
            self.levels.frame.write.parquet((folder / "levels").uri)
            return {
                "kind": type(self.trees).__name__,
                "features": TREE_FEATURES,
                "low": self.low,
                "high": self.high,
            }

        Revisions(SharedPath(self.levels.frame.sparkSession, path)).add(write_revision)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to flats with non-null floor and rooms. Unseen categories get the neutral level 0."""
        predictions_df = self.trees.transform(
            _with_feature_vector(_with_target_encodings(df, self.levels))
        )
        price = _clamp(sinh(col("prediction") / _LABEL_SCALE), self.low, self.high)
        return predictions_df.select(*df.columns, price.alias("prediction"))


def train_and_evaluate(
    valid_df: DataFrame,
    regressor: RandomForestRegressor | GBTRegressor,
    model_path: str,
) -> DataFrame:
    """Fit on the training split, save the model, log its test metrics, and return the scored test set."""
    split_df = checkpoint_frame(with_split(valid_df.select(*PRICED_FLAT_SCHEMA)))
    is_test = col("side") == "test"
    model = TreeModel.fit(split_df.where(~is_test), regressor)
    model.save(model_path)
    scored = pin(
        model.score(split_df.where(is_test).select(*PRICED_FLAT_SCHEMA)),
        **regression_metrics(),
    )
    log.info(
        "saved %s; test RMSE %s, MAE %s, R2 %s",
        model_path,
        *(scored.totals[m] for m in ("rmse", "mae", "r2")),
    )
    return scored.frame


def _fit_target_encodings(labelled_df: DataFrame, mean_label: float) -> Measured:
    """Compute quantized target encodings: each city's offset from the mean label, and each street's from its cities.

    Smoothing shrinks rare categories towards level 0, which is not stored.
    """
    residual_sum = F.sum(col("label") - mean_label).alias("excess")
    address_stats = pin(
        labelled_df.groupBy(*NAME_COLUMNS).agg(count("*").alias("n"), residual_sum)
    )
    smoothed_mean = (F.sum("excess") / (F.sum("n") + _PRIOR_WEIGHT)).alias("level")
    city_levels = address_stats.derive(
        address_stats.frame.groupBy("city").agg(smoothed_mean)
    )
    city_effect = when(col("feature") == "street", col("n") * col("level")).otherwise(0)
    residuals_df = unpivot_categories(
        join_lookup(address_stats.frame, city_levels, ["city"])
    ).withColumn("excess", col("excess") - city_effect)
    quantized_df = (
        residuals_df.groupBy(*CATEGORY_KEY)
        .agg(smoothed_mean)
        .withColumn("level", rint(col("level") / _LEVEL_STEP))
    )
    return pin(quantized_df.where(col("level") != 0))


def _with_target_encodings(df: DataFrame, encodings: Measured) -> DataFrame:
    return join_lookups(df, build_category_lookups(encodings, "level", "level")).fillna(
        0.0, [f"{name}_level" for name in NAME_COLUMNS]
    )


def _aggregate_by_features(df: DataFrame) -> DataFrame:
    """Aggregate to one weighted row per feature combination. With squared loss and no sampling, the trees are unchanged."""
    aggregated_df = df.groupBy(*TREE_FEATURES, "validates").agg(
        avg("label").alias("label"), count("*").alias("n_rows")
    )
    materialized = pin(aggregated_df)
    return _repartition_deterministically(materialized.frame, materialized.n_rows)


def _expand_to_listing_rows(df: DataFrame) -> DataFrame:
    """Return one row per listing. Duplicates are shuffled as chunked counts to spread them over tasks, then exploded."""
    row_counts = pin(
        df.groupBy(*TREE_FEATURES, "label").count(), n_listings=F.sum("count")
    )
    chunks_df = row_counts.frame.withColumn(
        "count", explode(sequence("count", lit(1), lit(-_COPIES_PER_CHUNK)))
    )
    copy_no = explode(sequence(lit(1), least("count", lit(_COPIES_PER_CHUNK))))
    return (
        _repartition_deterministically(chunks_df, row_counts.totals["n_listings"])
        .withColumn("count", copy_no)
        .drop("count")
    )


def _repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by all columns, because Spark ML's random sampling depends on partitioning and row order."""
    n_partitions = max(
        min(_FEW_TASKS, math.ceil(n_rows / _LEAST_TASK_ROWS)),
        math.ceil(n_rows / _MOST_TASK_ROWS),
    )
    return df.repartition(n_partitions, *df.columns).sortWithinPartitions(*df.columns)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=TREE_FEATURES, outputCol="features").transform(df)


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
