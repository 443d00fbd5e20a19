"""Linear price models, with single-model and multi-model scoring."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit

from flatworth.errors import MissingColumnError
from flatworth.frames import union_all
from flatworth.functions.prices import weighted_sum
from flatworth.operators.dictionary import (
    INDEX_COLUMNS,
    LABEL_SCHEMA,
    Dictionary,
    DictionarySet,
)
from flatworth.schemas import FEATURES, NAME_COLUMNS, quoted


class Coefficients(tuple[float, ...]):
    """The intercept followed by one weight per feature."""

    def __new__(cls, *values: float) -> Coefficients:
        return super().__new__(cls, map(float, values))

    def __getnewargs__(self) -> tuple[float, ...]:
        return tuple(self)

    @classmethod
    def of(cls, intercept: float, weights: Sequence[float]) -> Coefficients:
        """Build coefficients from a solver's intercept and weight array."""
        return cls(intercept, *weights)

    @property
    def intercept(self) -> float:
        """The predicted price when all features are 0."""
        return self[0]

    @property
    def weights(self) -> np.ndarray:
        """The feature weights, excluding the intercept."""
        return np.array(self[1:])

    def prediction(self, features: Sequence[str] = FEATURES) -> Column:
        """Return the predicted price as a native column expression, so scoring stays within Spark codegen."""
        return weighted_sum(self.intercept, self[1:], features)


# Table columns that store the coefficients for ``schemas.FEATURES``.
COEFFICIENT_FIELDS = dict.fromkeys(
    ["intercept", "coef_floor", "coef_rooms", "coef_city", "coef_street"], "double"
)


class FitSettings(NamedTuple):
    """Regression hyperparameters, with the same names and semantics as in Spark ML's ``LinearRegression``."""

    reg_param: float = 0.0
    fit_intercept: bool = True
    elastic_net_param: float = 0.0


SETTINGS_FIELDS = {
    "reg_param": "double",
    "fit_intercept": "boolean",
    "elastic_net_param": "double",
}


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: its coefficients, feature names and the category dictionary used in training."""

    coefficients: Coefficients
    dictionary: Dictionary
    notes: Mapping[str, Any] = field(default_factory=dict)
    features: tuple[str, ...] = FEATURES

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null only if a numeric feature is null. Features are matched by name."""
        if missing := [
            name
            for name in (*NAME_COLUMNS, *self.features)
            if name not in (*df.columns, *INDEX_COLUMNS)
        ]:
            raise MissingColumnError(f"the model needs the columns {missing}")
        prediction = self.coefficients.prediction(self.features).alias("prediction")
        return self.dictionary.encode(df).select(*map(quoted, df.columns), prediction)

    def coefficients_for(self, features: Sequence[str]) -> Coefficients:
        """Align the coefficients to a superset of the model's features, using 0 for the additional ones."""
        weights = dict(zip(self.features, self.coefficients.weights))
        return Coefficients.of(
            self.coefficients.intercept, [weights.get(name, 0) for name in features]
        )


@dataclass(frozen=True)
class ModelFamily:
    """A set of linear models scored in a single pass over the data.

    ``coefficients`` is keyed by model id, in the same order as ``dictionaries``. ``None`` marks a failed fit.
    """

    coefficients: Mapping[int, Coefficients | None]
    dictionaries: DictionarySet
    features: tuple[str, ...] = FEATURES

    @classmethod
    def of(cls, models: Mapping[int, LinearModel]) -> ModelFamily:
        """Build a family from one or more models keyed by id."""
        labels_df = union_all(
            model.dictionary.labels.frame.select(
                lit(model_id).alias("model_id"), *LABEL_SCHEMA
            )
            for model_id, model in models.items()
        )
        features = tuple(
            dict.fromkeys(name for model in models.values() for name in model.features)
        )
        coefficients = {
            model_id: model.coefficients_for(features)
            for model_id, model in models.items()
        }
        return cls(
            coefficients, DictionarySet.of(labels_df, "model_id", models), features
        )

    def score(self, df: DataFrame, model_positions: Column | None = None) -> DataFrame:
        """Return one row per input row and model, with ``model_id`` and ``prediction`` added.

        The optional ``model_positions`` array selects the models. A null position yields null in both columns.
        """

        def get_by_position(values: Iterable, dtype: str) -> Column:
            return get(lit(list(values)), "place").cast(dtype)

        if model_positions is None:
            model_positions = lit(list(range(len(self.coefficients)))).cast(
                "array<int>"
            )
        model_coefs = self.coefficients.values()
        term_indices = range(len(self.features) + 1)
        intercept, *weights = (
            get_by_position((coefs and coefs[i] for coefs in model_coefs), "double")
            for i in term_indices
        )
        return self.dictionaries.encode(df, model_positions).select(
            *df.columns,
            get_by_position(self.coefficients, "bigint").alias("model_id"),
            weighted_sum(intercept, weights, self.features).alias("prediction"),
        )
