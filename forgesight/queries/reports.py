"""Queries for historical trends, comparisons, approximate aggregates and network analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgesight.operators import (
    history,
    identities,
    network,
    reports,
    sketches,
    technologies,
)
from forgesight.plans.base_tables import ALL_BASE_TABLES
from forgesight.queries.inputs import AS_OF, table, tables
from forgesight.sources import Scratch


def language_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed month-over-month star growth per language."""
    inputs = tables(spark, data_dir, "repo_observations", "repositories")
    return history.language_star_growth(*inputs)


def technology_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return monthly language metrics, flagging the most used, fastest growing and most active."""
    inputs = tables(spark, data_dir, "repositories", "commits")
    return technologies.technology_trends(*inputs, as_of)


def trending_repositories(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten repositories per language by 30-day star gain."""
    inputs = tables(spark, data_dir, "repo_observations", "repositories")
    return history.trending_repositories(*inputs, as_of)


def repo_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end health scores for each repository."""
    inputs = tables(spark, data_dir, "repo_observations", "pull_requests", "issues")
    return history.repo_health_history(*inputs)


def issue_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened issues, closed issues and the remaining backlog per repository and month."""
    return history.issue_backlog_history(table(spark, data_dir, "issues"))


def repo_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's summary metrics and health rank within its language."""
    metrics_df = reports.repo_metrics(*tables(spark, data_dir, *ALL_BASE_TABLES))
    return reports.with_language_rank(Scratch(spark).save(metrics_df))


def language_ecosystem_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each language's size, contributors, activity, merge rate and issue resolution time."""
    return reports.language_ecosystem_report(*tables(spark, data_dir, *ALL_BASE_TABLES))


def top_contributors_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contributors per language by productivity score."""
    inputs = tables(spark, data_dir, "repositories", "contributors", "commits")
    return reports.top_contributors_by_language(*inputs)


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure contributor concentration (bus factor) for each repository."""
    return reports.contributor_concentration(table(spark, data_dir, "contributors"))


def author_login_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each author name's login match as exact, loose or none.

    Only exact matches count towards the productivity score.
    """
    return identities.author_login_matches(
        *tables(spark, data_dir, "commits", "contributors")
    )


def resolve_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author name to an identity and login, with the match evidence."""
    inputs = tables(spark, data_dir, "commits", "contributors")
    return identities.resolve_author_identities(*inputs, Scratch(spark))


def resolved_contributor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute productivity scores that include commits from all of a contributor's aliases."""
    identities_df = resolve_author_identities(spark, data_dir)
    return identities.resolved_contributor_scores(
        identities_df, table(spark, data_dir, "contributors")
    )


def approx_people_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contributor counts, per language and overall."""
    inputs = tables(spark, data_dir, "contributors", "repositories")
    return sketches.approx_people_by_language(*inputs)


def approx_rolling_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active authors over a trailing 28-day window, per language and day."""
    inputs = tables(spark, data_dir, "commits", "repositories")
    return sketches.approx_rolling_active_authors(*inputs)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of days to close issues and merge PRs, per language."""
    inputs = tables(spark, data_dir, "issues", "pull_requests", "repositories")
    return sketches.approx_resolution_percentiles(*inputs)


def approx_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which author names account for at least 0.1% of all commits."""
    return sketches.approx_top_authors(table(spark, data_dir, "commits"))


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related repository pairs by the Jaccard similarity of their contributor sets."""
    return network.related_repositories(
        table(spark, data_dir, "contributors"), Scratch(spark)
    )


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by shared contributors."""
    inputs = tables(spark, data_dir, "repositories", "contributors")
    return network.repo_communities(*inputs, Scratch(spark))


def contributor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contributor's influence score in the contributor-repository graph."""
    return network.contributor_influence(
        table(spark, data_dir, "contributors"), Scratch(spark)
    )
