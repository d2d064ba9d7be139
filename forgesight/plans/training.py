"""Training jobs: build labelled data, fit, evaluate on held-out rows and publish a model version."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.ml import observed
from forgesight.ml.features import (
    build_repo_features,
    split_train_test,
    build_training_set,
)
from forgesight.ml.forest import GROWTH_FOREST, ForestSpec, fit_forest, predict
from forgesight.ml.metrics import regression_metrics
from forgesight.ml.pruning import forests_by_depth
from forgesight.ml.registry import GROWTH_MODEL, SavedModel, register_model, save_model
from forgesight.ml.tuning import DEPTHS, cross_validate_depths
from forgesight.session import run_concurrently
from forgesight.sources import Scratch, TableSource, TableStore, Transaction

_log = logging.getLogger(__name__)


def read_features(
    source: TableSource, repo_ids: Sequence[int] | None = None
) -> DataFrame:
    """Build repository features from `source`, pushing any `repo_ids` filter down to every scan."""
    snapshot = source.snapshot()

    def read_table(name: str, id_column: str = "repo_id") -> DataFrame:
        df = snapshot.read(name)
        return df if repo_ids is None else df.filter(F.col(id_column).isin(*repo_ids))

    return build_repo_features(
        read_table("repositories", "id"),
        read_table("contributors"),
        read_table("commits"),
    )


def train_growth_model(
    source: TableSource,
    model_store: TableStore,
    scratch: Scratch,
    spec: ForestSpec = GROWTH_FOREST,
) -> DataFrame:
    """Train the star growth random forest and publish it as the next version of `GROWTH_MODEL`.

    Returns the labelled rows, materialized in `scratch`, with the saved model's `predicted` column.
    If there are no training rows, nothing is published and the result is empty.
    """
    labelled = scratch.save(build_training_set(read_features(source)))
    with model_store.transaction() as transaction:
        model = train_within(transaction, labelled, spec)
    if model is None:
        return labelled.withColumn("predicted", F.lit(None).cast("double")).limit(0)
    return predict(model, labelled, "predicted")


def train_within(
    transaction: Transaction, labelled: DataFrame, spec: ForestSpec = GROWTH_FOREST
) -> PipelineModel | None:
    """Train and register the growth model in `transaction`, so it commits with other writes."""
    saved = _fit_and_save(transaction.base.store, GROWTH_MODEL, labelled, spec)
    if saved is None:
        return None
    metrics = _compute_test_metrics(
        predict(saved.model, labelled, "predicted"), spec.target
    )
    register_model(transaction, GROWTH_MODEL, saved, spec, metrics)
    return saved.model


def tune_growth_model(
    source: TableSource, model_store: TableStore, scratch: Scratch
) -> DataFrame:
    """Tune the forest's depth by cross-validation and publish the best model, refit on all rows.

    Returns the trials. The run is logged with the best depth's metrics averaged across folds. To
    avoid waiting for cross-validation, the refit runs concurrently at the maximum depth and is then
    pruned to the best depth.
    """
    labelled = scratch.save(build_training_set(read_features(source)))
    unpruned_model, trials = run_concurrently(
        scratch.spark,
        [
            partial(
                fit_forest, labelled, replace(GROWTH_FOREST, max_depth=max(DEPTHS))
            ),
            partial(cross_validate_depths, labelled, GROWTH_FOREST, scratch),
        ],
    )
    best_trials = trials.filter("is_best")
    best = best_trials.first()
    if best is not None:
        spec = replace(GROWTH_FOREST, max_depth=best.max_depth)
        metrics = best_trials.groupBy("total_rows").agg(
            F.sum("test_rows").alias("test_rows"),
            F.avg("mae").alias("mae"),
            F.avg("r2").alias("r2"),
        )
        pruned_model = forests_by_depth(scratch.spark, unpruned_model, best.max_depth)[
            best.max_depth
        ]
        saved = save_model(model_store, GROWTH_MODEL, pruned_model, labelled)
        with model_store.transaction() as transaction:
            register_model(transaction, GROWTH_MODEL, saved, spec, metrics)
    return trials


def train_observed_growth_model(
    observations: DataFrame,
    source: TableSource,
    model_store: TableStore,
    scratch: Scratch,
) -> DataFrame:
    """Train a model on observed growth, splitting the train and test sets by repository.

    Publishes it as the next version of `OBSERVED_MODEL` and returns the labelled observations with
    `is_test` and `predicted` columns.
    """
    spec = observed.OBSERVED_FOREST
    snapshot = source.snapshot()
    labels = scratch.save(observed.build_observed_growth_labels(observations, scratch))
    features = observed.build_observed_features(
        labels,
        observations,
        snapshot.read("contributors"),
        snapshot.read("commits"),
        scratch,
    )
    labelled = scratch.save(split_train_test(observed.with_growth_target(features)))
    saved = _fit_and_save(model_store, observed.OBSERVED_MODEL, labelled, spec)
    if saved is None:
        return observed.predict_observed(None, labelled)
    predictions = observed.predict_observed(saved.model, labelled)
    with model_store.transaction() as transaction:
        metrics = _compute_test_metrics(predictions, "target_stars")
        register_model(transaction, observed.OBSERVED_MODEL, saved, spec, metrics)
    return predictions


def _fit_and_save(
    model_store: TableStore, name: str, labelled: DataFrame, spec: ForestSpec
) -> SavedModel | None:
    model = fit_forest(labelled.filter(~F.col("is_test")), spec)
    if model is None:
        _log.warning("no rows to train %s on; no version was published", name)
        return None
    return save_model(model_store, name, model, labelled)


def _compute_test_metrics(predictions: DataFrame, target: str) -> DataFrame:
    metrics = regression_metrics(predictions.filter("is_test"), "predicted", target)
    return metrics.withColumnRenamed("n", "test_rows").withColumn(
        "total_rows", predictions.agg(F.count("*")).scalar()
    )
