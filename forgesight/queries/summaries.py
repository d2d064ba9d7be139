"""Queries for the summary and score tables, and the jobs that publish them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgesight.operators import summaries
from forgesight.plans import ingest, nightly, refresh
from forgesight.queries.inputs import (
    AS_OF,
    empty_store,
    create_store_from_folder,
    table,
    tables,
)
from forgesight.sources import TableFolder


def language_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories per language."""
    return summaries.language_stats(table(spark, data_dir, "repositories"))


def contributor_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's contributions across all repositories."""
    return summaries.contributor_rankings(table(spark, data_dir, "contributors"))


def repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repository."""
    return summaries.repo_activity(table(spark, data_dir, "commits"))


def author_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per author name."""
    return summaries.author_commit_counts(table(spark, data_dir, "commits"))


def issue_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resolution time in days for each closed issue."""
    return summaries.issue_resolution_days(table(spark, data_dir, "issues"))


def issue_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum issue resolution time in days per repository."""
    return summaries.issue_resolution_stats(table(spark, data_dir, "issues"))


def pr_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pull request merge rate per repository."""
    return summaries.pr_success_rates(table(spark, data_dir, "pull_requests"))


def contributor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's productivity score."""
    return summaries.contributor_scores(
        *tables(spark, data_dir, "contributors", "commits")
    )


def repo_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's health score."""
    input_dfs = tables(spark, data_dir, "repositories", "pull_requests", "issues")
    return summaries.repo_health_scores(*input_dfs)


def health_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's health score with its gauge value and band."""
    return summaries.health_bands(repo_health_scores(spark, data_dir))


def refresh_summaries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the seven summary tables and return a combined listing of their rows."""
    store = empty_store(spark)
    refresh.refresh_summaries(TableFolder(spark, data_dir), store, as_of)
    return refresh.summary_listing(store)


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the summaries, ingest landed fetches, refresh incrementally and return the changes."""
    folder = TableFolder(spark, data_dir)
    store = create_store_from_folder(folder)
    refresh.refresh_summaries(store, store, as_of)
    ingest.ingest(folder, store)
    return refresh.update_summaries(store, as_of).drop("computed_at")


def nightly_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest, summarise, retrain and score, then return each repository's metrics."""
    folder = TableFolder(spark, data_dir)
    return nightly.run_nightly_cycle(folder, create_store_from_folder(folder), as_of)
