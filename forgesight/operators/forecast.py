"""Linear regression forecasts of commit counts.

A line is fitted to the latest active days, indexed from 1; gaps between days are ignored. The fit
needs only three integer sums, so it is exact and any number of series is fitted in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgesight.functions.rounding import divide_rounded
from forgesight.operators.joins import union_all
from forgesight.operators.ranking import top_k_per_group
from forgesight.operators.trends import daily_repo_commits, recent_periods

HISTORY_PERIODS = 12
FORECAST_STEPS = 4
STEP_LABEL_PREFIX = "Wk+"
DECIMALS = 6


def linear_forecast(
    series: DataFrame,
    by: Sequence[str] = (),
    lookback: int = HISTORY_PERIODS,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Forecast each series of `period` and `commit_count`, returning (by..., step, points, value).

    Values are clipped at 0. A single-point series repeats its value, and an empty one gives zeros.
    """
    return _forecast_from_sums(_regression_sums(series, by, lookback), by, steps)


def forecast_repo_commits(
    commits: DataFrame,
    repositories: DataFrame,
    lookback: int = HISTORY_PERIODS,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Return the `linear_forecast` of daily commits for every repository, even inactive ones."""
    sums = _regression_sums(daily_repo_commits(commits), ["repo_id"], lookback)
    all_repo_sums = repositories.select(F.col("id").alias("repo_id")).join(
        sums, "repo_id", "left"
    )
    return _forecast_from_sums(all_repo_sums, ["repo_id"], steps)


def build_commit_forecast_chart(
    trend: DataFrame, lookback: int = HISTORY_PERIODS, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Build chart data for recent active days and their forecast; the lines share the last day."""
    recent = recent_periods(trend, lookback)
    period_window = Window.orderBy("period")
    is_last = F.lead("period").over(period_window).isNull()
    measured = recent.select(
        F.row_number().over(period_window).alias("position"),
        F.col("period").cast("string").alias("label"),
        F.col("commit_count").alias("measured"),
        F.when(is_last, F.col("commit_count").cast("double")).alias("projected"),
    )
    projected = (
        linear_forecast(recent, (), lookback, steps)
        .filter(F.col("points") > 0)
        .select(
            (F.col("points") + F.col("step")).alias("position"),
            F.concat(F.lit(STEP_LABEL_PREFIX), "step").alias("label"),
            F.col("value").alias("projected"),
        )
    )
    return union_all([measured, projected])


def forecast_backtest(
    series: DataFrame,
    by: Sequence[str],
    lookback: int = HISTORY_PERIODS,
    steps: int = FORECAST_STEPS,
) -> DataFrame:
    """Run a rolling-origin backtest of each series from every day with a full lookback window.

    Returns (by..., step, trials, mae, naive_mae); the naive baseline repeats the last count.
    """
    period_window = Window.partitionBy(*by).orderBy("period")
    lookback_window = period_window.rowsBetween(1 - lookback, Window.currentRow)
    count = F.col("commit_count")
    row_number = F.col("number")
    actuals = [F.lead(count, step).over(period_window) for step in range(1, steps + 1)]
    origins = (
        series.withColumn("number", F.row_number().over(period_window))
        .withColumns(
            {
                "total": F.sum(count).over(lookback_window),
                "aged_total": row_number * F.sum(count).over(lookback_window)
                - F.sum(count * row_number).over(lookback_window),
                "actuals": F.array(*actuals),
                "points": F.lit(lookback).cast("long"),
            }
        )
        .filter(row_number >= lookback)
    )
    trials = (
        origins.select("*", F.posexplode("actuals").alias("index", "actual"))
        .filter(F.col("actual").isNotNull())
        .withColumn("step", F.col("index") + 1)
    )
    numerator, denominator = _forecast_fraction()
    return trials.groupBy(*by, "step").agg(
        F.count("*").alias("trials"),
        _mean_absolute_value(
            numerator - F.col("actual") * denominator, denominator
        ).alias("mae"),
        _mean_absolute_value(count - F.col("actual"), F.lit(1)).alias("naive_mae"),
    )


def _regression_sums(series: DataFrame, by: Sequence[str], lookback: int) -> DataFrame:
    """Return the count, sum and lag-weighted sum of each series' latest `lookback` points."""
    latest = top_k_per_group(series, by, [F.desc("period")], lookback, "recency")
    return latest.groupBy(*by).agg(
        F.count("*").alias("points"),
        F.sum("commit_count").alias("total"),
        F.sum((F.col("recency") - 1) * F.col("commit_count")).alias("aged_total"),
    )


def _forecast_from_sums(sums: DataFrame, by: Sequence[str], steps: int) -> DataFrame:
    numerator, denominator = _forecast_fraction()
    return (
        sums.fillna(0, ["points", "total"])
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .select(
            *by,
            "step",
            F.col("points").cast("int").alias("points"),
            F.round(numerator / denominator, DECIMALS).alias("value"),
        )
    )


def _forecast_fraction() -> tuple[Column, Column]:
    """Return the least-squares forecast `step` periods ahead as a fraction, clipped at 0.

    The line passes through the mean, total / n, with slope 6 * scaled_slope / (n * (n * n - 1)).
    It is evaluated (n - 1) / 2 + step periods after the midpoint of the series.
    """
    n, total = F.col("points"), F.col("total")
    scaled_slope = (n - 1) * total - 2 * F.col("aged_total")
    scaled_forecast = total * (n * n - 1) + 3 * scaled_slope * (
        n - 1 + 2 * F.col("step")
    )
    numerator = F.when(n > 1, F.greatest(scaled_forecast, F.lit(0))).otherwise(total)
    return numerator, F.when(n > 1, n * (n * n - 1)).otherwise(1)


def _mean_absolute_value(numerator: Column, denominator: Column) -> Column:
    """Return the exactly rounded mean absolute value of fractions with a common denominator."""
    scale = 10**DECIMALS
    total = F.sum(F.abs(numerator)).cast("decimal(20, 0)")
    return divide_rounded(total * scale, F.sum(denominator)) / float(scale)
