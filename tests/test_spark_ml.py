"""Tests that converting models to and from Spark ML format preserves predictions."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression

from flatworth.errors import ConfigurationError, NotSaved
from flatworth.models.linear import Coefficients, LinearModel
from flatworth.models.spark_ml import ExportedModel, from_spark_ml, to_spark_ml
from flatworth.operators.dictionary import LABEL_SCHEMA, Dictionary
from flatworth.schemas import FEATURES, FLAT_SCHEMA, NAME_COLUMNS, PRICED_FLAT_SCHEMA
from tests.by_hand import get_complete_flats
from tests.support import assert_same_rows, frame, collect_rows

REQUESTED_FLATS = [
    ("Oxbury", "Street 7", 3, 2),
    ("", "", 0, -1),
    ("unseen", None, 99, 1),
]


def fit_with_spark_ml(listings_df, feature_cols):
    indexers = [
        StringIndexer(inputCol=name, outputCol=f"{name}_index", handleInvalid="keep")
        for name in NAME_COLUMNS
    ]
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(
        stages=[*indexers, assembler, LinearRegression(labelCol="price")]
    ).fit(listings_df)


def predict_prices(model, flats_df):
    return collect_rows(model.transform(flats_df).select(*FLAT_SCHEMA, "prediction"))


def test_imports_full_pipeline_regardless_of_feature_order(spark):
    pipeline_model = fit_with_spark_ml(
        frame(spark, PRICED_FLAT_SCHEMA, get_complete_flats()), reversed(FEATURES)
    )
    imported_model = from_spark_ml(spark, pipeline_model)
    test_df = frame(spark, FLAT_SCHEMA, REQUESTED_FLATS)
    assert_same_rows(
        imported_model.score(test_df), predict_prices(pipeline_model, test_df)
    )
    assert_same_rows(
        imported_model.score(test_df),
        predict_prices(to_spark_ml(spark, imported_model), test_df),
    )


def test_importing_regression_only_pipeline_requires_dictionary(spark):
    train_df = frame(spark, PRICED_FLAT_SCHEMA, get_complete_flats())
    test_df = frame(spark, FLAT_SCHEMA, REQUESTED_FLATS)
    full_model = fit_with_spark_ml(train_df, FEATURES)
    lr_model = PipelineModel(full_model.stages[-1:])
    assert_same_rows(
        from_spark_ml(spark, lr_model, Dictionary.fit(train_df)).score(test_df),
        predict_prices(full_model, test_df),
    )
    with pytest.raises(ConfigurationError, match="without its indexers"):
        from_spark_ml(spark, lr_model)
    with pytest.raises(ConfigurationError, match="must end in a linear regression"):
        from_spark_ml(spark, PipelineModel(full_model.stages[:-1]))


@pytest.mark.parametrize("gap", [1, 3], ids=["dense", "with gaps"])
def test_export_preserves_predictions_with_large_dictionary(
    spark, tmp_path, tiny_limits, gap
):
    labels = [
        ("city", "Oxbury", 0),
        *(("street", f"Street {n}", n * gap) for n in range(99)),
    ]
    model = LinearModel(
        Coefficients(1e6, -2.5, 3e5, 40, 0.125),
        Dictionary.of(frame(spark, LABEL_SCHEMA, labels)),
    )
    with pytest.raises(NotSaved):
        ExportedModel.load(spark, f"{tmp_path}/export")
    ExportedModel.of(spark, model).save(f"{tmp_path}/export")
    test_df = frame(spark, FLAT_SCHEMA, REQUESTED_FLATS)
    assert_same_rows(
        model.score(test_df),
        predict_prices(ExportedModel.load(spark, f"{tmp_path}/export"), test_df),
    )
    with pytest.raises(ConfigurationError, match="too many"):
        to_spark_ml(spark, model)


def test_to_spark_ml_rejects_dictionary_with_index_gaps(spark):
    dictionary = Dictionary.of(
        frame(spark, LABEL_SCHEMA, [("city", "Oxbury", 5), ("street", "", 0)])
    )
    with pytest.raises(ConfigurationError, match="without gaps"):
        to_spark_ml(spark, LinearModel(Coefficients(1, 2, 3, 4, 5), dictionary))
