"""The seven summary and score tables, and their intermediate aggregates.

Child tables are always aggregated to one row per key before a join, so hot keys such as a very
active repository or bot are combined map-side and never skew a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.functions.display import health_gauge
from forgesight.functions.scores import (
    health_score,
    mean_days,
    productivity_score,
    success_rate,
)
from forgesight.functions.times import days_between, seconds_between


def repo_languages(repositories: DataFrame) -> DataFrame:
    """Return the `repo_id` and `language` of every repository."""
    return repositories.select(F.col("id").alias("repo_id"), "language")


def known_languages(repositories: DataFrame) -> DataFrame:
    """Return `repo_languages`, excluding repositories with a null language."""
    return repo_languages(repositories).filter(F.col("language").isNotNull())


def with_row_count(repos: DataFrame, child_df: DataFrame, column: str) -> DataFrame:
    """Add `column` with the number of `child_df` rows per `repo_id`, defaulting to 0."""
    counts = child_df.groupBy("repo_id").agg(F.count("*").alias(column))
    return repos.join(counts, "repo_id", "left").fillna(0, [column])


def language_stats(repositories: DataFrame) -> DataFrame:
    """Count repositories per language, matching names exactly and excluding nulls."""
    return (
        known_languages(repositories)
        .groupBy("language")
        .agg(F.count("*").alias("repo_count"))
    )


def contributor_rankings(contributors: DataFrame) -> DataFrame:
    """Sum each user's contributions across repositories. The total is null if all are null."""
    return contributors.groupBy("username").agg(
        F.sum("contributions").alias("total_contributions")
    )


def repo_activity(commits: DataFrame) -> DataFrame:
    """Count commits per `repo_id`, whether or not that repository is stored."""
    return commits.groupBy("repo_id").agg(F.count("*").alias("commit_count"))


def author_commit_counts(commits: DataFrame) -> DataFrame:
    """Count commits per author name. Null authors form their own group."""
    return commits.groupBy("author").agg(F.count("*").alias("commit_count"))


def issue_resolution_days(issues: DataFrame) -> DataFrame:
    """Return unrounded days to close for every issue with a `closed_at`, regardless of status."""
    return issues.filter(F.col("closed_at").isNotNull()).select(
        "id",
        "repo_id",
        days_between("created_at", "closed_at").alias("resolution_days"),
    )


def resolution_totals(issues: DataFrame) -> DataFrame:
    """Return the count, sum, min and max of resolution times per repository, in whole seconds."""
    duration = seconds_between("created_at", "closed_at")
    return (
        issues.filter(F.col("closed_at").isNotNull())
        .groupBy("repo_id")
        .agg(
            F.count(duration).alias("resolved_issues"),
            F.sum(duration).alias("resolution_seconds"),
            F.min(duration).alias("fastest_seconds"),
            F.max(duration).alias("slowest_seconds"),
        )
    )


def issue_resolution_stats(issues: DataFrame) -> DataFrame:
    """Return the mean, min and max days to close an issue, per repository with closed issues."""
    avg_days = mean_days(F.col("resolution_seconds"), F.col("resolved_issues"))
    return resolution_totals(issues).select(
        "repo_id",
        avg_days.alias("avg_resolution_days"),
        mean_days(F.col("fastest_seconds")).alias("fastest_resolution_days"),
        mean_days(F.col("slowest_seconds")).alias("slowest_resolution_days"),
    )


def pr_success_rates(pull_requests: DataFrame) -> DataFrame:
    """Compute each repository's merge rate over all its pull requests, including open ones."""
    return (
        pull_requests.groupBy("repo_id")
        .agg(F.count("*").alias("total_prs"), F.count("merged_at").alias("merged_prs"))
        .withColumn(
            "success_rate", success_rate(F.col("merged_prs"), F.col("total_prs"))
        )
    )


def contributor_scores(contributors: DataFrame, commits: DataFrame) -> DataFrame:
    """Score each user's productivity. Commits count only if `author` exactly matches `username`."""
    return scores_from_summaries(
        contributor_rankings(contributors), author_commit_counts(commits)
    )


def scores_from_summaries(rankings: DataFrame, author_counts: DataFrame) -> DataFrame:
    """Compute `contributor_scores` from precomputed rankings and author commit counts."""
    score = productivity_score(F.col("total_contributions"), F.col("commit_count"))
    return (
        rankings.join(
            author_counts.withColumnRenamed("author", "username"), "username", "left"
        )
        .fillna(0, ["commit_count"])
        .select("username", "total_contributions", "commit_count", score.alias("score"))
    )


def with_health(
    repos: DataFrame, pr_rates: DataFrame, resolution_stats: DataFrame
) -> DataFrame:
    """Add `success_rate`, `avg_resolution_days` and `health_score` columns to `repos`.

    `repos` must have `repo_id` and `stars`. `pr_rates` and `resolution_stats` are the
    `pr_success_rates` and `issue_resolution_stats` tables.
    """
    score = health_score(
        F.col("stars"), F.col("success_rate"), F.col("avg_resolution_days")
    )
    return (
        repos.join(pr_rates.select("repo_id", "success_rate"), "repo_id", "left")
        .join(
            resolution_stats.select("repo_id", "avg_resolution_days"), "repo_id", "left"
        )
        .withColumn("health_score", score)
    )


def health_from_summaries(
    repositories: DataFrame, pr_rates: DataFrame, resolution_stats: DataFrame
) -> DataFrame:
    """Compute `repo_health_scores` from precomputed merge rates and issue resolution stats."""
    df = with_health(
        repositories.withColumnRenamed("id", "repo_id"), pr_rates, resolution_stats
    )
    return df.select("repo_id", "name", "health_score")


def repo_health_scores(
    repositories: DataFrame, pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Score each repository's health from its stars, merge rate and issue resolution time."""
    return health_from_summaries(
        repositories, pr_success_rates(pull_requests), issue_resolution_stats(issues)
    )


def health_bands(health_scores: DataFrame) -> DataFrame:
    """Add the gauge value, display score and band for each `health_score`."""
    return health_scores.withColumns(health_gauge(F.col("health_score")))
