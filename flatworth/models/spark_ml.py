"""Conversion of linear models to and from Spark ML's ``PipelineModel``."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from flatworth.errors import ConfigurationError, NotSaved
from flatworth.frames import create_small_dataframe
from flatworth.models.linear import Coefficients, LinearModel
from flatworth.operators.dictionary import LABEL_SCHEMA, Dictionary
from flatworth.schemas import FEATURES, NAME_COLUMNS
from flatworth.sources.paths import SharedPath


@dataclass(frozen=True)
class ExportedModel:
    """A Spark ML assembler and regression pipeline, with a lookup table that maps categories to indexes.

    It is saved as a ``PipelineModel`` directory with an additional ``labels`` subdirectory in Parquet. This format
    supports any number of categories, and Spark ML can load the directory directly.
    """

    pipeline: PipelineModel
    dictionary: Dictionary

    @classmethod
    def of(cls, spark: SparkSession, model: LinearModel) -> ExportedModel:
        """Convert a linear model, preserving its predictions."""
        features = list(model.features)
        assembler = VectorAssembler(
            inputCols=features, outputCol="features", handleInvalid="skip"
        )
        # Spark ML does not allow setting coefficients, so recover them by fitting points on the model's hyperplane.
        feature_matrix = np.vstack(
            [np.zeros(len(features)), 1024 * np.eye(len(features))]
        )
        points = np.column_stack(
            [
                feature_matrix,
                model.coefficients.intercept
                + feature_matrix @ model.coefficients.weights,
            ]
        )
        synthetic_df = create_small_dataframe(
            spark, dict.fromkeys([*features, "price"], "double"), points.tolist()
        )
        regression = LinearRegression(labelCol="price", solver="normal").fit(
            assembler.transform(synthetic_df)
        )
        return cls(PipelineModel([assembler, regression]), model.dictionary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ExportedModel:
        """Load a completed export."""
        if not cls.is_at(spark, path):
            raise NotSaved(f"there is no complete exported model at {path}")
        return cls(
            PipelineModel.load(path),
            Dictionary.of(spark.read.parquet(f"{path}/labels")),
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether a completed export exists at ``path``."""
        return (SharedPath(spark, path) / "export.json").exists()

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        labels_df = self.dictionary.labels.frame
        self.pipeline.save(path)
        labels_df.select(*LABEL_SCHEMA).write.parquet(f"{path}/labels")
        (SharedPath(labels_df.sparkSession, path) / "export.json").write_json(
            {"unlisted_index": self.dictionary.sizes}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode the categorical columns and run the Spark ML pipeline to add ``prediction``."""
        return self.pipeline.transform(self.dictionary.encode(df))


def to_spark_ml(spark: SparkSession, model: LinearModel) -> PipelineModel:
    """Convert the model to a self-contained pipeline: two indexers, an assembler and a regression.

    Indexers hold their labels in memory and require contiguous indexes. Raises ``ConfigurationError`` if the
    dictionary does not meet these constraints; :class:`ExportedModel` supports any dictionary.
    """
    return PipelineModel(
        [
            *_build_indexers(model.dictionary),
            *ExportedModel.of(spark, model).pipeline.stages,
        ]
    )


def has_string_indexers(model: PipelineModel) -> bool:
    """Return whether the pipeline has string indexers, and so takes raw city and street names rather than indexes."""
    return any(isinstance(stage, StringIndexerModel) for stage in model.stages)


def from_spark_ml(
    spark: SparkSession, model: PipelineModel, dictionary: Dictionary | None = None
) -> LinearModel:
    """Take over a Spark ML model that ends in a linear regression.

    A model saved without its indexers needs the ``dictionary`` that it was trained with. One saved
    without its assembler is taken to have the features of ``schemas.FEATURES``, in that order.
    """
    *feature_stages, regression = model.stages
    features, labels = FEATURES, []
    for stage in feature_stages:
        if isinstance(stage, VectorAssembler):
            features = tuple(stage.getInputCols())
        elif isinstance(stage, StringIndexerModel):
            input_cols = (
                stage.getInputCols()
                if stage.isSet("inputCols")
                else [stage.getInputCol()]
            )
            for feature, categories in zip(input_cols, stage.labelsArray):
                labels += [
                    (feature, category, index)
                    for index, category in enumerate(categories)
                ]
        else:
            raise ConfigurationError(
                f"the stage {stage.uid} has no counterpart in a linear price model"
            )
    if not isinstance(
        regression, LinearRegressionModel
    ) or regression.numFeatures != len(features):
        raise ConfigurationError(
            f"the model must end in a linear regression on {list(features)}"
        )
    if dictionary is None:
        if {feature for feature, _, _ in labels} != set(NAME_COLUMNS):
            raise ConfigurationError(
                "the model was saved without its indexers; give the dictionary that it was trained with"
            )
        dictionary = Dictionary.of(create_small_dataframe(spark, LABEL_SCHEMA, labels))
    return LinearModel(
        Coefficients.of(regression.intercept, regression.coefficients),
        dictionary,
        features=features,
    )


def _build_indexers(dictionary: Dictionary) -> list[StringIndexerModel]:
    if not dictionary.labels.fits_broadcast:
        raise ConfigurationError(
            f"{dictionary.labels.n_rows} names are too many for Spark ML's indexers"
        )
    categories = {
        (row.feature, row.category_index): row.category
        for row in dictionary.labels.frame.collect()
    }
    labels_by_feature = {
        name: [categories.get((name, index)) for index in range(size)]
        for name, size in dictionary.sizes.items()
    }
    if any(not labels or None in labels for labels in labels_by_feature.values()):
        raise ConfigurationError(
            "Spark ML's indexers need cities and streets that are numbered from 0 without gaps"
        )
    return [
        StringIndexerModel.from_labels(labels, name, f"{name}_index", "keep")
        for name, labels in labels_by_feature.items()
    ]
