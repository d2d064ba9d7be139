"""Commit activity over time.

`commit_trend` scans the commits once and returns one row per day and language, so the size of
everything derived from it is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgesight.functions.rounding import percentage
from forgesight.functions.times import timestamp_literal, utc_day, utc_week
from forgesight.operators.joins import union_all
from forgesight.operators.ranking import top_k
from forgesight.operators.summaries import repo_languages
from forgesight.session import fits_broadcast

# The timestamp column used to bucket each overview table by day.
OVERVIEW_TIME_COLUMNS = {
    "repositories": "created_at",
    "contributors": "collected_at",
    "commits": "commit_date",
    "issues": "created_at",
}
HEAT_LEVELS = 4


def daily_repo_commits(commits: DataFrame) -> DataFrame:
    """Count dated commits per repository and UTC day, reducing hot keys to one row per day."""
    return _sum_commits_by(_dated_commits(commits), "repo_id", "period")


def commit_trend(commits: DataFrame, repositories: DataFrame) -> DataFrame:
    """Count dated commits of stored repositories per day and language, including null languages.

    If the language lookup can be broadcast, only the aggregated result is shuffled. Otherwise
    commits are pre-aggregated with `daily_repo_commits` to avoid join skew.
    """
    languages = repo_languages(repositories)
    if fits_broadcast(languages):
        commits_with_language = _dated_commits(commits).join(
            F.broadcast(languages), "repo_id"
        )
    else:
        commits_with_language = daily_repo_commits(commits).join(languages, "repo_id")
    return _sum_commits_by(commits_with_language, "period", "language")


def daily_commit_totals(trend: DataFrame) -> DataFrame:
    """Sum `commit_trend` across languages for each day."""
    return _sum_commits_by(trend, "period")


def recent_periods(trend: DataFrame, days: int = 30) -> DataFrame:
    """Return daily totals for the latest `days` days that have commits."""
    return daily_commit_totals(trend).orderBy(F.desc("period")).limit(days)


def trend_languages(trend: DataFrame, k: int = 5) -> DataFrame:
    """Return the first `k` non-empty languages to appear in the trend, for use as chart filters."""
    first_seen = (
        trend.filter(F.col("language") != "")
        .groupBy("language")
        .agg(F.min("period").alias("debut"))
    )
    return top_k(first_seen, ["debut", "language"], k, "position").drop("debut")


def commit_series(trend: DataFrame, days: int = 30, k: int = 5) -> DataFrame:
    """Build daily commit series over `recent_periods`.

    Series 0 is the total, followed by one series per language in `trend_languages`. `trend` is read
    three times, so materialize it first.
    """
    recent_totals = recent_periods(trend, days)
    periods = recent_totals.agg(F.collect_list("period")).scalar()
    by_language = (
        trend_languages(trend, k)
        .withColumn("periods", periods)
        .select(
            F.col("position").alias("series_pos"),
            "language",
            F.explode("periods").alias("period"),
        )
        .join(trend, ["language", "period"], "left")
        .fillna(0, ["commit_count"])
    )
    overall = recent_totals.withColumn("series_pos", F.lit(0))
    return union_all([overall, by_language]).select(
        "series_pos", "language", "period", "commit_count"
    )


def commit_heatmap(trend: DataFrame, days: int = 364) -> DataFrame:
    """Bucket the latest active days into four equal-width levels relative to the all-time peak."""
    peak = F.max("commit_count").over(Window.partitionBy())
    level = F.call_function("div", F.col("commit_count") * HEAT_LEVELS, peak) + 1
    return (
        daily_commit_totals(trend)
        .withColumn("level", F.least(level, F.lit(HEAT_LEVELS)).cast("int"))
        .orderBy(F.desc("period"))
        .limit(days)
    )


def overview_sparklines(
    tables: Mapping[str, DataFrame], as_of: datetime, days: int = 7
) -> DataFrame:
    """Count daily rows per table for the `days` days ending on its latest day before `as_of`."""
    dated_rows = union_all(
        df.filter(F.col(OVERVIEW_TIME_COLUMNS[name]) < timestamp_literal(as_of)).select(
            F.lit(name).alias("metric"),
            utc_day(OVERVIEW_TIME_COLUMNS[name]).alias("period"),
        )
        for name, df in tables.items()
    )
    daily_counts = dated_rows.groupBy("metric", "period").agg(F.count("*").alias("n"))
    latest_day = F.max("period").over(Window.partitionBy("metric"))
    recent_counts = (
        daily_counts.withColumn("latest", latest_day)
        .filter(F.datediff("latest", "period") < days)
        .groupBy("metric", "latest")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period", "n"))).alias("counts")
        )
    )
    return recent_counts.withColumn(
        "period", _explode_date_range(F.col("latest"), days, 1)
    ).select(
        "metric",
        "period",
        F.coalesce(F.try_element_at("counts", "period"), F.lit(0)).alias("n"),
    )


def weekly_active_repos(
    commits: DataFrame, repositories: DataFrame, as_of: datetime
) -> DataFrame:
    """Count stored repositories with commits before `as_of`, per week and language.

    Null languages form their own group.
    """
    return (
        commits.filter(F.col("commit_date") < timestamp_literal(as_of))
        .select("repo_id", utc_week("commit_date").alias("week"))
        .distinct()
        .join(repo_languages(repositories), "repo_id")
        .groupBy("week", "language")
        .agg(F.count("*").alias("active_repos"))
    )


def language_share_trend(
    weekly_counts: DataFrame, language_stats: DataFrame, k: int = 4, weeks: int = 6
) -> DataFrame:
    """Return the latest weeks of `weekly_active_repos` for the top `k` in `language_stats`.

    `share_pct` is a language's percentage of that week's active repositories with a non-null
    language. `weekly_counts` is read three times, so materialize it first.
    """
    known_language_counts = weekly_counts.filter(F.col("language").isNotNull())
    totals = known_language_counts.groupBy("week").agg(
        F.sum("active_repos").alias("all_active")
    )
    top_languages = top_k(language_stats, [F.desc("repo_count"), "language"], k)
    grid = top_languages.withColumn(
        "latest", weekly_counts.agg(F.max("week")).scalar()
    ).select(_explode_date_range(F.col("latest"), weeks, 7).alias("week"), "language")
    return (
        grid.join(weekly_counts, ["week", "language"], "left")
        .join(totals, "week", "left")
        .fillna(0, ["active_repos"])
        .withColumn("share_pct", percentage(F.col("active_repos"), F.col("all_active")))
        .drop("all_active")
    )


def _dated_commits(commits: DataFrame) -> DataFrame:
    return commits.filter(
        F.col("commit_date").isNotNull() & F.col("repo_id").isNotNull()
    ).select(
        "repo_id",
        utc_day("commit_date").alias("period"),
        F.lit(1).alias("commit_count"),
    )


def _sum_commits_by(counts: DataFrame, *group_columns: str) -> DataFrame:
    return counts.groupBy(*group_columns).agg(
        F.sum("commit_count").alias("commit_count")
    )


def _explode_date_range(end_date: Column, count: int, step_days: int) -> Column:
    """Generate one row for each of `count` dates, `step_days` apart and ending on `end_date`."""
    start_date = F.date_sub(end_date, (count - 1) * step_days)
    return F.explode(
        F.transform(
            F.sequence(
                F.unix_date(start_date), F.unix_date(end_date), F.lit(step_days)
            ),
            lambda day: F.date_from_unix_date(day),
        )
    )
