"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgesight.ml.scoring import PREDICTION_COLUMN
from forgesight.operators.reports import repo_inventory
from forgesight.plans.base_tables import read_base_tables
from forgesight.plans.predictions import ANSWERS
from forgesight.queries.inputs import (
    empty_store,
    create_store_from_folder,
    create_trained_store,
)
from forgesight.sources import Scratch, TableFolder
from forgesight.streaming import commit_trend, ingest, polls, requests, scores


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw API responses as a stream and return record counts per repository."""
    folder = TableFolder(spark, data_dir)
    store = create_store_from_folder(folder)
    ingest.stream_ingest(folder.stream("api_responses"), store).awaitTermination()
    return repo_inventory(**read_base_tables(store))


def stream_commit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per day and language, including new commits from streamed API responses."""
    folder = TableFolder(spark, data_dir)
    store = empty_store(spark)
    responses_df = folder.stream("api_responses")
    commit_trend.stream_commit_trend(responses_df, folder, store).awaitTermination()
    return store.read(commit_trend.LIVE_TREND_TABLE)


def stream_commit_trend_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final commit counts for days closed by the watermark, excluding late commits."""
    folder = TableFolder(spark, data_dir)
    scratch = Scratch(spark)
    output_dir = scratch.new_path()
    commit_trend.stream_final_commit_trend(
        folder.stream("api_responses"),
        folder.read("repositories"),
        output_dir,
        checkpoint=scratch.new_path(),
    ).awaitTermination()
    return spark.read.schema(commit_trend.FINAL_TREND_SCHEMA).parquet(output_dir)


def stream_repo_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's health score after streaming all pull requests and issues."""
    folder = TableFolder(spark, data_dir)
    store = empty_store(spark)
    scores.stream_repo_health(
        folder.stream("pull_requests"),
        folder.stream("issues"),
        folder.read("repositories"),
        store,
    ).awaitTermination()
    health_df = store.read(scores.REPO_HEALTH_TABLE)
    return health_df.select("repo_id", "total_prs", "resolved_issues", "health_score")


def stream_contributor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's productivity score after streaming all commits."""
    folder = TableFolder(spark, data_dir)
    store = empty_store(spark)
    scores.stream_contributor_scores(
        folder.stream("commits"), folder.read("contributors"), store
    ).awaitTermination()
    return store.read(scores.CONTRIBUTOR_SCORES_TABLE)


def stream_freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle polls per repository, keeping those at least six hours after the last accepted."""
    folder = TableFolder(spark, data_dir)
    store = empty_store(spark)
    polls.stream_freshness_gate(
        folder.stream("repo_observations"), store
    ).awaitTermination()
    return store.read(polls.ACCEPTED_POLLS_TABLE)


def stream_daily_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll count and the first, last and peak star counts per repository and day."""
    folder = TableFolder(spark, data_dir)
    store = empty_store(spark)
    polls.stream_daily_stars(
        folder.stream("repo_observations"), store
    ).awaitTermination()
    return store.read(polls.DAILY_STARS_TABLE).select(
        "repo_id", "period", "polls", "first_stars", "last_stars", "peak_stars"
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prediction request stream and return one response per request."""
    folder = TableFolder(spark, data_dir)
    store = create_trained_store(spark, data_dir)
    requests.stream_score_requests(
        folder.stream("predict_requests"), store
    ).awaitTermination()
    return store.read(ANSWERS).select(
        "request_id", "requested_at", "status", PREDICTION_COLUMN
    )
