"""Historical monthly language statistics, with flags for each month's top languages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgesight.functions.rounding import percentage
from forgesight.functions.times import to_utc, timestamp_literal, utc_month

# Division with this type keeps enough precision to distinguish any two ratios of counts.
_EXACT_COUNT = "decimal(18, 0)"


def technology_trends(
    repositories: DataFrame, commits: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute monthly repository counts, growth and commits per language, from its first month.

    Only repositories created before `as_of` are included. Each month's most used, fastest growing
    and most active languages are flagged, including ties.
    """
    eligible_repos = repositories.filter(
        F.col("language").isNotNull() & (F.col("created_at") < timestamp_literal(as_of))
    ).select(
        F.col("id").alias("repo_id"), "language", utc_month("created_at").alias("month")
    )
    monthly_repos = eligible_repos.groupBy("month", "language").agg(
        F.count("*").alias("new_repos")
    )
    monthly_commits = (
        commits.groupBy("repo_id", utc_month("commit_date").alias("month"))
        .count()
        .join(eligible_repos.drop("month"), "repo_id")
        .groupBy("month", "language")
        .agg(F.sum("count").alias("commit_count"))
    )

    last_month = utc_month(timestamp_literal(to_utc(as_of) - timedelta(microseconds=1)))
    month_offsets = F.sequence(
        F.lit(0), F.months_between(last_month, "first").cast("int")
    )
    months = F.transform(month_offsets, lambda offset: F.add_months("first", offset))
    calendar = (
        monthly_repos.groupBy("language")
        .agg(F.min("month").alias("first"))
        .select(F.explode(months).alias("month"), "language")
    )

    new_count = F.col("new_repos")
    previous_count = F.col("repo_count") - F.col("new_repos")
    growth_rate = F.try_divide(
        new_count.cast(_EXACT_COUNT), previous_count.cast(_EXACT_COUNT)
    )
    return (
        calendar.join(monthly_repos, ["month", "language"], "left")
        .join(monthly_commits, ["month", "language"], "left")
        .fillna(0)
        .withColumn(
            "repo_count",
            F.sum(new_count).over(Window.partitionBy("language").orderBy("month")),
        )
        .select(
            "month",
            "language",
            "new_repos",
            "repo_count",
            percentage(new_count, previous_count).alias("growth_pct"),
            "commit_count",
            _is_positive_max(F.col("repo_count")).alias("is_most_used"),
            _is_positive_max(growth_rate).alias("is_fastest_growing"),
            _is_positive_max(F.col("commit_count")).alias("is_most_active"),
        )
    )


def _is_positive_max(value: Column) -> Column:
    is_monthly_max = value == F.max(value).over(Window.partitionBy("month"))
    return F.coalesce((value > 0) & is_monthly_max, F.lit(False))
