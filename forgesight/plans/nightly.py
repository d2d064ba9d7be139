"""Nightly pipeline: load, summarise, retrain and score, in that order."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.functions.times import to_utc
from forgesight.ml.features import build_training_set
from forgesight.ml.registry import ModelNotFoundError, load_model
from forgesight.ml.scoring import PREDICTION_COLUMN, score_repositories
from forgesight.operators.pages import PAGE_LIMITS, PageLimits
from forgesight.plans.base_tables import create_base_tables
from forgesight.plans.ingest import load_responses, unloaded_responses
from forgesight.plans.predictions import PREDICTIONS
from forgesight.plans.refresh import refresh_within
from forgesight.plans.training import read_features, train_within
from forgesight.sources import Scratch, TableFolder, TableStore, Transaction

_log = logging.getLogger(__name__)


def run_nightly_cycle(
    landing: TableFolder,
    store: TableStore,
    as_of: datetime,
    limits: PageLimits = PAGE_LIMITS,
) -> DataFrame:
    """Run the four stages for `as_of` and return the resulting metrics for each repository.

    Each stage commits its output together with a completion marker, so an interrupted cycle resumes
    from the first incomplete stage when rerun. Loading is incremental: only fetches that have
    landed since the last load are parsed.
    """

    def load(transaction: Transaction, scratch: Scratch) -> None:
        responses = unloaded_responses(landing, transaction, scratch)
        load_responses(transaction, responses, scratch, limits=limits)

    def summarise(transaction: Transaction, scratch: Scratch) -> None:
        refresh_within(transaction, as_of, scratch)

    def train(transaction: Transaction, scratch: Scratch) -> None:
        train_within(
            transaction,
            scratch.save(build_training_set(read_features(transaction.base))),
        )

    def score(transaction: Transaction, scratch: Scratch) -> None:
        transaction.replace(
            {PREDICTIONS: _compute_predictions(store, read_features(transaction.base))}
        )

    create_base_tables(store)
    stages = {"load": load, "summarise": summarise, "train": train, "score": score}
    for name, stage in stages.items():
        _run_stage_once(store, f"nightly.{name}", to_utc(as_of).isoformat(), stage)
    return nightly_report(store)


def nightly_report(store: TableStore) -> DataFrame:
    """Return one row per repository with its counts, stored health score and stored prediction."""
    snapshot = store.snapshot()
    predictions = snapshot.read(PREDICTIONS).drop("stars", "forks")
    return (
        snapshot.read("repositories")
        .select(F.col("id").alias("repo_id"), "full_name", "stars", "forks")
        .join(snapshot.read("repo_health_scores"), "repo_id", "left")
        .join(predictions, "repo_id", "left")
        .select(
            "repo_id",
            "full_name",
            "stars",
            "forks",
            "contributors_count",
            "commit_frequency",
            "health_score",
            F.col(PREDICTION_COLUMN).alias("predicted_stars"),
        )
    )


def _run_stage_once(
    store: TableStore,
    name: str,
    cycle_id: str,
    stage: Callable[[Transaction, Scratch], None],
) -> None:
    with Scratch(store.spark) as scratch, store.transaction() as transaction:
        if transaction.base.marks.get(name) == cycle_id:
            _log.info("%s is already done for %s", name, cycle_id)
            return
        _log.info("%s starts for %s", name, cycle_id)
        stage(transaction, scratch)
        transaction.mark(name, cycle_id)


def _compute_predictions(store: TableStore, features: DataFrame) -> DataFrame:
    try:
        return score_repositories(load_model(store), features)
    except ModelNotFoundError:
        _log.warning("there has never been anything to train on; predictions are null")
        return features.fillna(0).withColumn(
            PREDICTION_COLUMN, F.lit(None).cast("double")
        )
