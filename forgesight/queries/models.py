"""Queries for feature engineering, model training, evaluation and scoring.

Queries that need a saved model train it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgesight.ml import (
    drift,
    features,
    metrics,
    observed,
    registry,
    scoring,
    segments,
)
from forgesight.plans import predictions, training
from forgesight.queries.inputs import empty_store, table, create_trained_store
from forgesight.sources import Scratch, TableFolder


def repo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star, fork, contributor and commit counts for each repository."""
    return training.read_features(TableFolder(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled dataset with a reproducible 80/20 train/test split."""
    return features.build_training_set(repo_features(spark, data_dir))


def train_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the random forest star growth model, and score every labelled row."""
    folder = TableFolder(spark, data_dir)
    scored_df = training.train_growth_model(folder, empty_store(spark), Scratch(spark))
    return scored_df.withColumnRenamed(features.TARGET, "target")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star growth model's regression metrics on the train and test splits."""
    scored_df = train_growth_model(spark, data_dir)
    return metrics.regression_metrics(scored_df, "predicted", "target", "is_test")


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model registry's run log after two training runs."""
    return registry.training_run_log(
        create_trained_store(spark, data_dir, runs=2)
    ).select(
        "model_name",
        "version",
        "is_latest",
        "n_estimators",
        "features",
        "total_rows",
        "test_rows",
        "mae",
        "r2",
    )


def tune_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth by cross-validation, publish the best model and return the trial results."""
    folder = TableFolder(spark, data_dir)
    return training.tune_growth_model(folder, empty_store(spark), Scratch(spark)).drop(
        "r2"
    )


def score_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next month's star count for each repository."""
    store = create_trained_store(spark, data_dir)
    return predictions.score_repositories(TableFolder(spark, data_dir), store)


def growth_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude and direction of each repository's predicted change in stars."""
    model = registry.load_model(create_trained_store(spark, data_dir))
    return scoring.growth_deltas(model, repo_features(spark, data_dir))


def predict_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction response for each repository lookup request."""
    folder = TableFolder(spark, data_dir)
    store = create_trained_store(spark, data_dir)
    return predictions.predict_repositories(folder.read("repo_lookups"), folder, store)


def top_growth_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest predicted star gains among the 50 most starred repositories."""
    store = create_trained_store(spark, data_dir)
    return predictions.repositories_to_watch(TableFolder(spark, data_dir), store)


def score_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request using the four feature values it supplies."""
    requests_df = table(spark, data_dir, "predict_requests")
    store = create_trained_store(spark, data_dir)
    return predictions.score_prediction_requests(requests_df, store).drop(
        "requested_at", "reason"
    )


def prediction_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature drift between prediction requests and the training set."""
    requests_df = table(spark, data_dir, "predict_requests")
    return drift.compute_request_drift(
        requests_df, training_set(spark, data_dir), Scratch(spark)
    )


def observed_growth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each poll with the star count observed 30 days later."""
    polls_df = table(spark, data_dir, "repo_observations")
    return observed.build_observed_growth_labels(polls_df, Scratch(spark)).drop("forks")


def growth_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the heuristic-label and no-change baselines against observed star history."""
    folder = TableFolder(spark, data_dir)
    scratch = Scratch(spark)
    labels_df = observed.build_observed_growth_labels(
        folder.read("repo_observations"), scratch
    )
    return observed.evaluate_growth_baselines(
        labels_df, folder.read("commits"), scratch
    )


def train_observed_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the observed growth model, and score every labelled row."""
    folder = TableFolder(spark, data_dir)
    scored_df = training.train_observed_growth_model(
        folder.read("repo_observations"), folder, empty_store(spark), Scratch(spark)
    )
    return scored_df.select(
        "seq", "repo_id", "stars", "target_stars", "is_test", "predicted"
    )


def forecast_observed_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each polled repository's stars 30 days ahead with the observed growth model."""
    folder = TableFolder(spark, data_dir)
    store = empty_store(spark)
    scratch = Scratch(spark)
    polls_df = folder.read("repo_observations")
    training.train_observed_growth_model(polls_df, folder, store, scratch)
    return predictions.forecast_observed_growth(polls_df, folder, store, scratch)


def repo_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repositories into five segments."""
    return segments.repo_segments(repo_features(spark, data_dir), Scratch(spark))
