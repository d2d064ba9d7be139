"""Scoring jobs. Each loads the latest saved model or raises `ModelNotFoundError` if none exists."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.functions.times import add_duration
from forgesight.ml import observed, scoring
from forgesight.ml.registry import load_model
from forgesight.operators.joins import deduplicate_batch
from forgesight.plans.training import read_features
from forgesight.sources import Scratch, TableSource, TableStore, Transaction

PREDICTIONS = "repo_predictions"
ANSWERS = "prediction_answers"
MAX_PUSHDOWN_IDS = 200


def score_repositories(source: TableSource, store: TableStore) -> DataFrame:
    """Overwrite `repo_predictions` with next month's predicted stars for every repository."""
    predictions = scoring.score_repositories(load_model(store), read_features(source))
    store.replace({PREDICTIONS: predictions})
    return store.read(PREDICTIONS)


def score_prediction_requests(requests: DataFrame, store: TableStore) -> DataFrame:
    """Score requests that are not yet in `prediction_answers` and append the results."""
    model = load_model(store)
    with store.transaction() as transaction:
        score_requests_in_transaction(transaction, requests, model)
    return store.read(ANSWERS)


def score_requests_in_transaction(
    transaction: Transaction, requests: DataFrame, model: Transformer
) -> None:
    """Deduplicate and score new requests, appending the results within `transaction`.

    Shared by `score_prediction_requests` and the streaming job, which calls it per micro-batch.
    """
    new_requests = deduplicate_batch(
        requests, transaction.base.find(ANSWERS), "request_id"
    )
    transaction.append(ANSWERS, scoring.score_requests(model, new_requests))


def predict_repositories(
    lookups: DataFrame, source: TableSource, store: TableStore
) -> DataFrame:
    """Predict the star count and its change for each lookup by repository id.

    Up to `MAX_PUSHDOWN_IDS` distinct ids are pushed down as a filter. Above that, features are
    computed for all repositories in one pass.
    """
    ids = [
        row.repo_id
        for row in lookups.select("repo_id").distinct().take(MAX_PUSHDOWN_IDS + 1)
    ]
    features = read_features(source, ids if len(ids) <= MAX_PUSHDOWN_IDS else None)
    return scoring.score_lookups(load_model(store), lookups, features)


def repositories_to_watch(source: TableSource, store: TableStore) -> DataFrame:
    """Return the largest predicted star gains among the most starred repositories."""
    tables = map(source.snapshot().read, ("repositories", "contributors", "commits"))
    return scoring.top_growth_predictions(load_model(store), *tables)


def forecast_observed_growth(
    observations: DataFrame, source: TableSource, store: TableStore, scratch: Scratch
) -> DataFrame:
    """Predict each polled repository's stars 30 days after its last poll with `OBSERVED_MODEL`."""
    model = load_model(store, observed.OBSERVED_MODEL)
    snapshot = source.snapshot()
    latest_polls = scratch.save(observed.get_latest_polls(observations))
    features = observed.build_observed_features(
        latest_polls,
        observations,
        snapshot.read("contributors"),
        snapshot.read("commits"),
        scratch,
    )
    return observed.predict_observed(model, features).select(
        "repo_id",
        "collected_at",
        "stars",
        add_duration("collected_at", observed.HORIZON).alias("predicted_for"),
        F.col("predicted").alias("predicted_stars"),
    )
