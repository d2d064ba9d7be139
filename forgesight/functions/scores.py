"""Scoring formulas shared by the batch, incremental, historical and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgesight.functions.rounding import divide_rounded, from_hundredths, to_hundredths
from forgesight.functions.times import SECONDS_PER_DAY

# Health score: default merge rate when there are no pull requests, default speed points when there
# are no resolved issues, and the mean resolution time at which speed points drop to zero.
NEUTRAL_SUCCESS_RATE = 50
NEUTRAL_SPEED_POINTS = 10
SLOW_RESOLUTION_DAYS = 30

# Productivity score: points per contribution and per commit.
CONTRIBUTION_WEIGHT = 0.5
COMMIT_WEIGHT = 0.5


def success_rate(merged: Column, total: Column) -> Column:
    """Return the percentage of pull requests merged, to two decimals, or null if `total` is 0."""
    return from_hundredths(divide_rounded(merged * 10_000, total))


def mean_days(total_seconds: Column, count: Column | int = 1) -> Column:
    """Return the mean of `count` durations summing to `total_seconds`, in days to two decimals."""
    return from_hundredths(
        divide_rounded(total_seconds, count * (SECONDS_PER_DAY // 100))
    )


def health_score(stars: Column, rate: Column, days: Column) -> Column:
    """Compute the health score: `stars / 100 + rate / 2 + max(SLOW_RESOLUTION_DAYS - days, 0)`.

    `rate` and `days` are the published two-decimal merge rate and mean resolution time. The sum uses
    integer units of 0.005, so 121.585 always rounds to 121.59. The score has no upper bound.
    """
    star_points = F.coalesce(stars.cast("long"), F.lit(0))
    merge_rate = F.coalesce(to_hundredths(rate), F.lit(NEUTRAL_SUCCESS_RATE * 100))
    speed_points = F.when(days.isNull(), NEUTRAL_SPEED_POINTS * 100).otherwise(
        F.greatest(SLOW_RESOLUTION_DAYS * 100 - to_hundredths(days), F.lit(0))
    )
    return from_hundredths(
        divide_rounded(2 * (star_points + speed_points) + merge_rate, 2)
    )


def productivity_score(contributions: Column, commits: Column) -> Column:
    """Return the weighted sum of a login's contributions and commits, or null if either is null."""
    return contributions * CONTRIBUTION_WEIGHT + commits * COMMIT_WEIGHT
