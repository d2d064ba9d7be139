"""Versioned model registry and training run log."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from forgesight.schemas import DOUBLE, INT, LONG, TEXT, columns, empty_table
from forgesight.sources import Snapshot, TableStore, Transaction

GROWTH_MODEL = "repo-growth-predictor"
RUN_LOG = "training_runs"
# Each row passes through every tree, so a small sample is enough to verify a reloaded model.
SMOKE_TEST_ROWS = 1_000
RUN_LOG_SCHEMA = columns(
    model_name=TEXT,
    version=INT,
    n_estimators=INT,
    max_depth=INT,
    features=TEXT,
    total_rows=LONG,
    test_rows=LONG,
    mae=DOUBLE,
    r2=DOUBLE,
    location=TEXT,
)


class ModelNotFoundError(LookupError):
    """Raised when the requested model or version is not in the registry."""


@dataclass(frozen=True)
class SavedModel:
    """A model reloaded from its `location` in a store."""

    model: PipelineModel
    location: str


def register_model(
    transaction: Transaction,
    name: str,
    saved_model: SavedModel,
    spec: ForestSpec,
    metrics: DataFrame,
) -> None:
    """Register a saved model as the next version of `name` by logging its training run.

    `metrics` is a single row of `total_rows`, `test_rows`, `mae` and `r2`. The version becomes
    visible only when the transaction commits, so a failed run leaves the previous version active.
    """
    latest_version = (
        _read_model_runs(transaction.outcome(), name).agg(F.max("version")).scalar()
    )
    run = metrics.withColumns(
        {
            "model_name": F.lit(name),
            "version": F.coalesce(latest_version, F.lit(0)) + 1,
            "n_estimators": F.lit(spec.trees),
            "max_depth": F.lit(spec.max_depth),
            "features": F.lit(", ".join(spec.features)),
            "location": F.lit(saved_model.location),
        }
    )
    transaction.create(RUN_LOG, RUN_LOG_SCHEMA)
    transaction.append(RUN_LOG, run)


def load_model(
    store: TableStore, name: str = GROWTH_MODEL, version: int | None = None
) -> PipelineModel:
    """Load the given version of a registered model, or the latest if `version` is None."""
    runs = _read_model_runs(store.snapshot(), name)
    if version is not None:
        runs = runs.filter(F.col("version") == version)
    run = runs.orderBy(F.desc("version")).first()
    if run is None:
        requested_model = name if version is None else f"{name} version {version}"
        raise ModelNotFoundError(
            f"{store.folder.uri} has no model {requested_model}; train one first"
        )
    return _read_model(store.folder.locate(run.location))


def training_run_log(store: TableStore) -> DataFrame:
    """Return all completed runs with their parameters, test metrics and an `is_latest` flag."""
    latest_version = F.max("version").over(Window.partitionBy("model_name"))
    return _read_runs(store.snapshot()).withColumn(
        "is_latest", F.col("version") == latest_version
    )


@lru_cache(maxsize=2)
def _read_model(path: str) -> PipelineModel:
    """Load and cache an immutable saved model, so a job that trains and scores reads it once."""
    return PipelineModel.load(path)


def _read_runs(snapshot: Snapshot) -> DataFrame:
    if snapshot.has(RUN_LOG):
        return snapshot.read(RUN_LOG)
    return empty_table(snapshot.spark, RUN_LOG_SCHEMA)


def _read_model_runs(snapshot: Snapshot, name: str) -> DataFrame:
    return _read_runs(snapshot).filter(F.col("model_name") == name)
