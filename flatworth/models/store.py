"""Model persistence: single-model directories, a versioned linear model store, and table-backed models."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from flatworth.errors import ConfigurationError, NotSaved
from flatworth.models.linear import (
    COEFFICIENT_FIELDS,
    SETTINGS_FIELDS,
    Coefficients,
    LinearModel,
    ModelFamily,
)
from flatworth.models.trees import TreeModel
from flatworth.operators.dictionary import LABEL_SCHEMA, Dictionary, DictionarySet
from flatworth.schemas import ddl
from flatworth.sources.paths import SharedPath
from flatworth.sources.revisions import Revision, Revisions
from flatworth.sources.tables import write_parquet

_MODEL_CACHE_SIZE = 4


def save_model(model: LinearModel, path: str) -> None:
    """Save coefficients, feature order and dictionary. Any model at ``path`` stays active until the save completes."""
    labels_df = model.dictionary.labels.frame.select(*LABEL_SCHEMA)

    def write_revision(folder: SharedPath) -> dict:
        n_labels = write_parquet(labels_df, folder / "labels")
        return {
            **_serialize_model(model),
            "labels": f"{folder.name}/labels",
            "n_labels": n_labels,
        }

    Revisions(SharedPath(labels_df.sparkSession, path)).add(write_revision)


def save_coefficients(model: LinearModel, path: str) -> None:
    """Update the coefficients and metadata of the model at ``path``, which must use the same dictionary."""
    root = SharedPath(model.dictionary.labels.frame.sparkSession, path)
    revision = _get_saved_revision(root)
    Revisions(root).add(lambda folder: {**revision.facts, **_serialize_model(model)})


def load_model_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return the model's metadata without loading its dictionary, or ``None`` if there is no model at ``path``."""
    revision = Revisions(SharedPath(spark, path)).latest()
    return revision.facts["notes"] if revision else None


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the latest complete revision. Raises ``NotSaved`` for a missing, partial or corrupt model."""
    root = SharedPath(spark, path)
    manifest = _get_saved_revision(root).facts
    labels_path = root / manifest["labels"]
    dictionary = (
        Dictionary.of(spark.read.schema(ddl(LABEL_SCHEMA)).parquet(labels_path.uri))
        if labels_path.exists()
        else None
    )
    if dictionary is None or dictionary.labels.n_rows != manifest["n_labels"]:
        raise NotSaved(
            f"the model at {path} lacks some of its {manifest['n_labels']} labels"
        )
    coefficients = Coefficients(*manifest["coefficients"].values())
    return LinearModel(
        coefficients, dictionary, manifest["notes"], tuple(manifest["features"])
    )


def load_any_model(spark: SparkSession, path: str) -> LinearModel | TreeModel:
    """Load the latest model at ``path``, detecting whether it is a linear or tree model."""
    is_linear = "coefficients" in _get_saved_revision(SharedPath(spark, path)).facts
    return load_model(spark, path) if is_linear else TreeModel.load(spark, path)


def _serialize_model(model: LinearModel) -> dict:
    coefficients = dict(
        zip(
            ["intercept", *(f"coef_{name}" for name in model.features)],
            model.coefficients,
        )
    )
    return {
        "features": model.features,
        "coefficients": coefficients,
        "notes": dict(model.notes),
    }


def _get_saved_revision(root: SharedPath) -> Revision:
    revision = Revisions(root).latest()
    if revision is None:
        raise NotSaved(f"there is no complete model at {root.uri}")
    return revision


class ModelStore:
    """Immutable, numbered model versions with a catalog that tracks the available and current versions.

    The catalog is written after the model, so readers never see a partially written version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = SharedPath(spark, path)
        self._catalogs = Revisions(self._root / "catalog")
        self._load = lru_cache(_MODEL_CACHE_SIZE)(
            lambda model_id: load_model(spark, self._folder(model_id))
        )

    def saved_times(self) -> dict[int, datetime]:
        """Return each version's save timestamp, keyed by model ID."""
        return {
            int(key): datetime.fromisoformat(timestamp)
            for key, timestamp in self._catalog()["saved_at"].items()
        }

    def current_id(self) -> int | None:
        """Return the ID of the serving version, if any."""
        return self._catalog()["current"]

    def load(self, model_id: int | None = None) -> LinearModel:
        """Load a version, defaulting to the current one. Recently used versions are cached."""
        model_id = self.current_id() if model_id is None else model_id
        if model_id is None:
            raise NotSaved(
                f"the model store at {self._root.uri} has no current version"
            )
        return self._load(model_id)

    def notes(self, model_id: int) -> dict | None:
        """Return a version's metadata, such as its hyperparameters and test metrics."""
        return load_model_metadata(self.spark, self._folder(model_id))

    def id_of_run(self, run: str) -> int | None:
        """Return the model ID registered by the named training run, if that run completed."""
        return self._catalog().get("runs", {}).get(run)

    def add(
        self,
        model: LinearModel,
        model_id: int | None = None,
        saved_at: datetime | None = None,
        run: str | None = None,
        promote: bool = False,
    ) -> int:
        """Save a version, by default under the next ID. One catalog write commits it, its ``run`` and any promotion."""
        catalog = self._catalog()
        if model_id is None:
            model_id = max(map(int, catalog["saved_at"]), default=0) + 1
        elif str(model_id) in catalog["saved_at"]:
            raise ConfigurationError(
                f"model {model_id} exists already, and versions never change"
            )
        save_model(
            replace(model, notes={**model.notes, "model_id": model_id}),
            self._folder(model_id),
        )
        catalog["saved_at"][str(model_id)] = (
            saved_at or datetime.now(UTC).replace(tzinfo=None)
        ).isoformat()
        if run is not None:
            catalog.setdefault("runs", {})[run] = model_id
        self._record({**catalog, "current": model_id} if promote else catalog)
        return model_id

    def promote(self, model_id: int) -> None:
        """Make a saved version the serving version. Also used for rollbacks."""
        catalog = self._catalog()
        if str(model_id) not in catalog["saved_at"]:
            raise NotSaved(f"there is no model {model_id} in {self._root.uri}")
        self._record({**catalog, "current": model_id})

    def _catalog(self) -> dict:
        revision = self._catalogs.latest()
        return revision.facts if revision else {"current": None, "saved_at": {}}

    def _record(self, catalog: dict) -> None:
        revision = self._catalogs.add(lambda folder: catalog)
        self._catalogs.trim(in_use=[revision.folder.name])

    def _folder(self, model_id: int) -> str:
        return (self._root / f"model-{model_id}").uri


@dataclass(frozen=True)
class ModelTables:
    """Models stored in two tables: one with a row of coefficients per version, and one with all versions' labels."""

    models: DataFrame
    labels: DataFrame

    def current(self) -> LinearModel:
        """Return the version with the highest model ID."""
        latest_row = self.models.orderBy(desc("model_id")).first()
        if latest_row is None:
            raise NotSaved("the table of saved models is empty")
        return self._model(latest_row)

    def versions(self) -> dict[int, LinearModel]:
        """Return all versions, keyed by model ID."""
        return {row.model_id: self._model(row) for row in self.models.collect()}

    def family(self) -> ModelFamily:
        """Return all versions as a ``ModelFamily`` for side-by-side scoring."""
        coefficients = {
            row.model_id: _coefficients_from_row(row) for row in self.models.collect()
        }
        return ModelFamily(
            coefficients, DictionarySet.of(self.labels, "model_id", coefficients)
        )

    def copy_to(self, store: ModelStore) -> ModelStore:
        """Copy all versions to ``store`` and promote the one with the highest ID."""
        versions = self.versions()
        for model_id, model in versions.items():
            store.add(model, model_id, datetime.fromisoformat(model.notes["saved_at"]))
        if versions:
            store.promote(max(versions))
        return store

    def _model(self, row: Row) -> LinearModel:
        metadata = {
            "model_id": row.model_id,
            "saved_at": row.saved_at.isoformat(),
            **{key: row[key] for key in SETTINGS_FIELDS},
        }
        dictionary = Dictionary.of(self.labels.where(col("model_id") == row.model_id))
        return LinearModel(_coefficients_from_row(row), dictionary, metadata)


def _coefficients_from_row(row: Row) -> Coefficients:
    return Coefficients(*(row[name] for name in COEFFICIENT_FIELDS))
