"""Sketch-based approximate aggregations that avoid the full shuffle of an exact computation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgesight.functions.times import days_between, utc_day
from forgesight.operators.joins import salted_join, union_all
from forgesight.operators.summaries import known_languages, repo_languages

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14
# Bounds the percentile rank error to 0.1% of the rows.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# A frequent-items sketch of this size overcounts by at most 0.011% of the rows.
TRACKED_AUTHORS = 24_000
SKETCH_MERGE_GROUPS = 256


def approx_people_by_language(
    contributors: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Count contributor rows and estimate distinct usernames, per language and overall."""
    contributor_languages = salted_join(
        contributors.select("repo_id", _hash_name("username").alias("person")),
        repo_languages(repositories),
        "repo_id",
    )
    by_language = contributor_languages.groupBy("language").agg(
        F.lit("language").alias("scope"),
        F.count("*").alias("pair_count"),
        F.hll_sketch_agg("person", HLL_BITS).alias("sketch"),
    )
    overall = by_language.agg(
        F.lit("all").alias("scope"),
        F.coalesce(F.sum("pair_count"), F.lit(0)).alias("pair_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return union_all([by_language, overall]).select(
        "scope",
        "language",
        "pair_count",
        F.hll_sketch_estimate("sketch").alias("people"),
    )


def approx_rolling_active_authors(
    commits: DataFrame, repositories: DataFrame, days: int = 28
) -> DataFrame:
    """Count commits and estimate distinct authors over a trailing window of `days` days.

    Returns one row per language and active day. Commits are pre-aggregated into daily sketches,
    so the window merges sketches instead of scanning individual commits.
    """
    dated_commits = commits.filter(F.col("commit_date").isNotNull()).select(
        "id",
        "repo_id",
        utc_day("commit_date").alias("period"),
        _hash_name("author").alias("who"),
    )
    daily_sketches = (
        salted_join(dated_commits, known_languages(repositories), "repo_id")
        .groupBy("language", "period")
        .agg(
            F.count("*").alias("commits"),
            F.hll_sketch_agg("who", HLL_BITS).alias("sketch"),
        )
    )
    window = (
        Window.partitionBy("language")
        .orderBy("day_number")
        .rangeBetween(1 - days, Window.currentRow)
    )
    return daily_sketches.withColumn("day_number", F.unix_date("period")).select(
        "language",
        "period",
        F.sum("commits").over(window).alias("commit_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "active_authors"
        ),
    )


def approx_resolution_percentiles(
    issues: DataFrame, pull_requests: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Estimate percentiles of days to close an issue or merge a pull request, per language."""
    durations = union_all(
        df.dropna(subset=["created_at", end_column]).select(
            "id",
            "repo_id",
            F.lit(kind).alias("kind"),
            days_between("created_at", end_column).alias("days"),
        )
        for kind, df, end_column in (
            ("issue", issues, "closed_at"),
            ("pull_request", pull_requests, "merged_at"),
        )
    )
    estimates = F.percentile_approx(
        "days", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        salted_join(durations, repo_languages(repositories), "repo_id")
        .groupBy("kind", "language")
        .agg(
            F.count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def approx_top_authors(commits: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Estimate commit counts for authors with at least `1 / share_denominator` of all commits.

    Commits with a null author are ignored. The sketch never undercounts, so there are no false
    negatives. Only sketches are shuffled, and they are merged in two stages so that no single task
    receives one from every input partition.
    """
    partial_sketches = (
        commits.filter(F.col("author").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("commits"),
            F.expr(f"approx_top_k_accumulate(author, {TRACKED_AUTHORS})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketch to read, yields no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.sum("commits").alias("total_commits"),
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_AUTHORS})").alias("sketch"),
    )
    frequent_authors = F.expr(f"approx_top_k_estimate(sketch, {TRACKED_AUTHORS})")
    return merged_sketch.select(
        F.inline(frequent_authors).alias("author", "estimated_commits"), "total_commits"
    ).filter(F.col("estimated_commits") * share_denominator >= F.col("total_commits"))


def _hash_name(column: str) -> Column:
    """Hash non-null names to 64 bits, to cut shuffle size and because HLL skips empty strings."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))
