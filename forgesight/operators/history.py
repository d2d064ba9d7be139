"""Reconstruct history missing from the current-state tables, using star polls and event times."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forgesight.functions.rounding import percentage
from forgesight.functions.scores import health_score, mean_days, success_rate
from forgesight.functions.times import (
    to_utc,
    timestamp_literal,
    seconds_between,
    utc_day,
    utc_month,
)
from forgesight.operators.joins import union_all
from forgesight.operators.ranking import top_k_per_group
from forgesight.operators.summaries import known_languages


def star_reading() -> Column:
    """Return a poll's stars as a struct that sorts by time, then `seq`; null if `stars` is null."""
    return F.when(F.col("stars").isNotNull(), F.struct("collected_at", "seq", "stars"))


def monthly_stars(observations: DataFrame) -> DataFrame:
    """Return each repository's latest non-null star count for every month that has one."""
    return (
        observations.filter(F.col("stars").isNotNull())
        .groupBy("repo_id", utc_month("collected_at").alias("month"))
        .agg(F.max(star_reading())["stars"].alias("stars"))
    )


def daily_stars(
    observations: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the poll count, first and last reading, and peak stars per repository and day.

    Polls must already be deduplicated. If given, `existing` is this function's output for other
    polls, and the new polls are merged into it.
    """
    daily = observations.select(
        "repo_id",
        utc_day("collected_at").alias("period"),
        F.lit(1).cast("long").alias("polls"),
        star_reading().alias("first_reading"),
        star_reading().alias("last_reading"),
        F.col("stars").alias("peak_stars"),
    )
    if existing is not None:
        daily = daily.unionByName(existing.select(daily.columns))
    return (
        daily.groupBy("repo_id", "period")
        .agg(
            F.sum("polls").alias("polls"),
            F.min("first_reading").alias("first_reading"),
            F.max("last_reading").alias("last_reading"),
            F.max("peak_stars").alias("peak_stars"),
        )
        .withColumns(
            {
                "first_stars": F.col("first_reading.stars"),
                "last_stars": F.col("last_reading.stars"),
            }
        )
    )


def language_star_growth(observations: DataFrame, repositories: DataFrame) -> DataFrame:
    """Return month-over-month star growth per language for repositories polled in both months."""
    previous = F.lag(F.struct("month", "stars")).over(_cumulative_month_window())
    month_pairs = (
        monthly_stars(observations)
        .withColumn("previous", previous)
        .filter(F.add_months("previous.month", 1) == F.col("month"))
        .join(known_languages(repositories), "repo_id")
    )
    before = F.col("stars_before")
    after = F.col("stars_after")
    rank_window = Window.partitionBy("month").orderBy(
        F.desc_nulls_last("growth_pct"), "language"
    )
    return (
        month_pairs.groupBy("month", "language")
        .agg(
            F.count("*").alias("repo_count"),
            F.sum("previous.stars").alias("stars_before"),
            F.sum("stars").alias("stars_after"),
        )
        .withColumn("growth_pct", percentage(after - before, before))
        .withColumn("rank", F.row_number().over(rank_window))
    )


def trending_repositories(
    observations: DataFrame,
    repositories: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=30),
    k: int = 10,
) -> DataFrame:
    """Return the top `k` repositories per language by stars gained in `lookback` before `as_of`."""

    def stars_as_of(cutoff: datetime) -> Column:
        return F.max(
            F.when(F.col("collected_at") <= timestamp_literal(cutoff), star_reading())
        )["stars"]

    gains = (
        observations.filter(
            F.col("stars").isNotNull()
            & (F.col("collected_at") <= timestamp_literal(as_of))
        )
        .groupBy("repo_id")
        .agg(
            stars_as_of(to_utc(as_of) - lookback).alias("stars_before"),
            stars_as_of(as_of).alias("stars_now"),
        )
        .filter(F.col("stars_before").isNotNull())
        .withColumn("gain", F.col("stars_now").cast("long") - F.col("stars_before"))
    )
    repo_info = repositories.filter(F.col("language").isNotNull()).withColumnRenamed(
        "id", "repo_id"
    )
    ranked = top_k_per_group(
        gains.join(repo_info, "repo_id"), ["language"], [F.desc("gain"), "repo_id"], k
    )
    return ranked.select(
        "language", "rank", "repo_id", "full_name", "stars_before", "stars_now", "gain"
    )


def repo_health_history(
    observations: DataFrame, pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Return each repository's month-end health for every month with an observed star count.

    Events are counted in the month they take effect and then accumulated as running totals,
    so no event is joined to more than one month.
    """
    valid_prs = pull_requests.dropna(subset=["repo_id", "created_at"])
    merge_time = F.when(
        F.col("merged_at").isNotNull(), F.greatest("created_at", "merged_at")
    )
    pr_counts = _monthly_event_counts(
        valid_prs, opened=F.col("created_at"), merged=merge_time
    )
    resolution_totals = (
        issues.dropna(subset=["repo_id", "created_at", "closed_at"])
        .groupBy("repo_id", utc_month("closed_at").alias("month"))
        .agg(
            F.count("*").alias("resolved"),
            F.sum(seconds_between("created_at", "closed_at")).alias("seconds"),
        )
    )

    def running_total(name: str) -> Column:
        return F.sum(name).over(_cumulative_month_window())

    score = health_score(
        F.col("stars"), F.col("success_rate"), F.col("avg_resolution_days")
    )
    return (
        union_all([monthly_stars(observations), pr_counts, resolution_totals])
        .withColumns(
            {
                name: running_total(name)
                for name in ("opened", "merged", "resolved", "seconds")
            }
        )
        .filter(F.col("stars").isNotNull())
        .select(
            "repo_id",
            "month",
            "stars",
            success_rate(F.col("merged"), F.col("opened")).alias("success_rate"),
            mean_days(F.col("seconds"), F.col("resolved")).alias("avg_resolution_days"),
        )
        .withColumn("health_score", score)
    )


def issue_backlog_history(issues: DataFrame) -> DataFrame:
    """Return opened, closed and backlog issue counts per repository for each month with activity.

    A `closed_at` earlier than `created_at` is clamped to `created_at`.
    """
    valid_issues = issues.dropna(subset=["repo_id", "created_at"])
    close_time = F.when(
        F.col("closed_at").isNotNull(), F.greatest("created_at", "closed_at")
    )
    backlog = F.sum(F.col("opened") - F.col("closed")).over(_cumulative_month_window())
    events = _monthly_event_counts(
        valid_issues, opened=F.col("created_at"), closed=close_time
    )
    return events.withColumn("backlog", backlog)


def _cumulative_month_window() -> WindowSpec:
    """Return a per-repository window over monthly rows, up to and including the current month.

    Partition size is bounded by the number of calendar months.
    """
    return Window.partitionBy("repo_id").orderBy("month")


def _monthly_event_counts(df: DataFrame, **event_times: Column) -> DataFrame:
    """Count events per repository and month, with one column for each entry in `event_times`."""
    months = [
        utc_month(timestamp).alias(name) for name, timestamp in event_times.items()
    ]
    events = df.select("repo_id", *months).unpivot(
        "repo_id", list(event_times), "event", "month"
    )
    return (
        events.filter(F.col("month").isNotNull())
        .groupBy("repo_id", "month")
        .agg(*[F.count_if(F.col("event") == name).alias(name) for name in event_times])
    )
