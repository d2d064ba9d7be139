"""Reports that compare repositories, languages and contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgesight.functions.names import is_bot
from forgesight.functions.rounding import percentage
from forgesight.functions.scores import productivity_score
from forgesight.functions.times import SECONDS_PER_DAY
from forgesight.operators import summaries
from forgesight.operators.joins import salted_join, union_all
from forgesight.operators.ranking import top_k_per_group
from forgesight.operators.running import with_running_aggregate


def human_contributions(contributors: DataFrame) -> DataFrame:
    """Filter to non-bot contributors with a non-null `repo_id` and at least one contribution."""
    return contributors.filter(
        F.col("repo_id").isNotNull()
        & (F.col("contributions") > 0)
        & ~is_bot(F.col("username"))
    ).select("repo_id", "username", "contributions")


def repo_inventory(
    repositories: DataFrame,
    contributors: DataFrame,
    commits: DataFrame,
    pull_requests: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Return each repository's last collection time and its row counts in the child tables."""
    pull_counts = pull_requests.groupBy("repo_id").agg(
        F.count("*").alias("pull_count"), F.count("merged_at").alias("merged_count")
    )
    issue_counts = issues.groupBy("repo_id").agg(
        F.count("*").alias("issue_count"), F.count("closed_at").alias("closed_count")
    )
    repos = repositories.select(
        F.col("id").alias("repo_id"), "full_name", "stars", "collected_at"
    )
    repos = summaries.with_row_count(repos, contributors, "contributor_count")
    repos = summaries.with_row_count(repos, commits, "commit_count")
    return (
        repos.join(pull_counts, "repo_id", "left")
        .join(issue_counts, "repo_id", "left")
        .fillna(0, ["pull_count", "merged_count", "issue_count", "closed_count"])
    )


def repo_metrics(
    repositories: DataFrame,
    contributors: DataFrame,
    commits: DataFrame,
    pull_requests: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Return one row per repository with all its summary metrics."""
    repos = repositories.select(
        F.col("id").alias("repo_id"), "full_name", "language", "stars"
    )
    repos = summaries.with_row_count(repos, contributors, "contributors_count")
    repos = summaries.with_row_count(repos, commits, "commit_count")
    return summaries.with_health(
        repos,
        summaries.pr_success_rates(pull_requests),
        summaries.issue_resolution_stats(issues),
    )


def with_language_rank(metrics: DataFrame) -> DataFrame:
    """Add each repository's rank by `health_score` within its language. Ties share a rank.

    A rank window would sort a whole language in one task. Instead, this counts repositories per
    score, derives ranks from a running total in descending score order, and joins them back.
    """
    score = F.col("health_score")
    join_key = F.struct("language", "health_score").alias("standing")
    score_counts = metrics.groupBy("language", "health_score").agg(
        F.count("*").alias("tied")
    )
    running_counts = with_running_aggregate(
        score_counts,
        "at_least",
        F.sum,
        F.col("tied"),
        group="language",
        block=F.floor(-score / 100),
        order=[score.desc()],
    )
    ranks = running_counts.select(
        join_key, (F.col("at_least") - F.col("tied") + 1).alias("language_rank")
    )
    return salted_join(metrics.select("*", join_key), ranks, "standing").drop(
        "standing"
    )


def language_ecosystem_report(
    repositories: DataFrame,
    contributors: DataFrame,
    commits: DataFrame,
    pull_requests: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Summarize size, contributors, activity, merge rate and issue resolution time per language.

    Merge rate and resolution time are computed over all of a language's pull requests and issues,
    not as an average of per-repository values.
    """
    per_repo = (
        repositories.filter(F.col("language").isNotNull())
        .withColumnRenamed("id", "repo_id")
        .join(summaries.repo_activity(commits), "repo_id", "left")
        .join(summaries.pr_success_rates(pull_requests), "repo_id", "left")
        .join(summaries.resolution_totals(issues), "repo_id", "left")
    )
    total_seconds = F.sum(F.col("resolution_seconds").cast("decimal(20, 0)")).cast(
        "double"
    )
    totals = per_repo.groupBy("language").agg(
        F.count("*").alias("repo_count"),
        F.sum("stars").alias("total_stars"),
        F.sum("commit_count").alias("commit_count"),
        percentage(F.sum("merged_prs"), F.sum("total_prs")).alias("success_rate"),
        F.try_divide(total_seconds, F.sum("resolved_issues") * SECONDS_PER_DAY).alias(
            "avg_resolution_days"
        ),
    )
    members = salted_join(
        contributors.select("repo_id", "username"),
        summaries.known_languages(repositories),
        "repo_id",
    )
    user_counts = members.groupBy("language").agg(
        F.count_distinct("username").alias("people")
    )
    return (
        totals.join(user_counts, "language", "left")
        .fillna(0, ["total_stars", "people", "commit_count"])
        .select(
            "language",
            "repo_count",
            "total_stars",
            "people",
            "commit_count",
            "success_rate",
            "avg_resolution_days",
        )
    )


def top_contributors_by_language(
    repositories: DataFrame, contributors: DataFrame, commits: DataFrame, k: int = 10
) -> DataFrame:
    """Return each language's top `k` contributors by productivity score in its repositories."""
    commit_counts = (
        commits.filter(F.col("author").isNotNull())
        .groupBy("repo_id", F.col("author").alias("username"))
        .agg(F.count("*").alias("commit_count"))
    )
    activity = union_all(
        [contributors.select("repo_id", "username", "contributions"), commit_counts]
    )
    score = productivity_score(F.col("total_contributions"), F.col("commit_count"))
    scores = (
        salted_join(activity, summaries.known_languages(repositories), "repo_id")
        .groupBy("language", "username")
        .agg(
            F.sum("contributions").alias("total_contributions"),
            F.coalesce(F.sum("commit_count"), F.lit(0)).alias("commit_count"),
        )
        .filter(F.col("total_contributions").isNotNull())
        .withColumn("score", score)
    )
    return top_k_per_group(
        scores, ["language"], [F.desc("score"), "username"], k
    ).select(
        "language", "rank", "username", "total_contributions", "commit_count", "score"
    )


def contributor_concentration(contributors: DataFrame) -> DataFrame:
    """Return each repository's top contributor and its number of core contributors.

    Core contributors are the smallest group that accounts for at least half of all contributions.
    Contributors with equal counts are grouped into one tier. A repository with n contributions has
    fewer than sqrt(2n) tiers regardless of team size, which bounds the window partition size.
    """
    contributions = F.col("contributions").cast("long")
    tiers = (
        human_contributions(contributors)
        .groupBy("repo_id", "contributions")
        .agg(F.count("*").alias("people"), F.min("username").alias("username"))
        .withColumn("work", contributions * F.col("people"))
    )
    running_window = Window.partitionBy("repo_id").orderBy(F.desc("contributions"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiers_with_totals = tiers.withColumns(
        {
            "total": F.sum("work").over(full_window),
            "above": F.sum("work").over(running_window) - F.col("work"),
        }
    )
    doubled_shortfall = F.greatest(F.col("total") - 2 * F.col("above"), F.lit(0))
    users_needed = F.call_function(
        "div", doubled_shortfall + 2 * contributions - 1, 2 * contributions
    )
    return tiers_with_totals.groupBy("repo_id").agg(
        F.sum("people").alias("people"),
        F.sum("work").alias("total_contributions"),
        F.max_by("username", "contributions").alias("top_username"),
        percentage(F.max("contributions"), F.sum("work")).alias("top_share_pct"),
        F.sum(F.least(users_needed, F.col("people"))).alias("core_people"),
    )
