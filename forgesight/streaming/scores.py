"""Incremental score updates, without waiting for the nightly batch job.

Running totals are kept in Spark's state store, one small row per key. Each batch emits the updated
totals for the keys that it changed, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgesight.functions.scores import (
    health_score,
    mean_days,
    productivity_score,
    success_rate,
)
from forgesight.functions.times import seconds_between
from forgesight.operators.joins import union_all
from forgesight.operators.summaries import contributor_rankings
from forgesight.sources import Scratch, TableStore, Transaction
from forgesight.streaming.batches import initialize_table, start_store_stream

REPO_HEALTH_TABLE = "live_repo_health"
CONTRIBUTOR_SCORES_TABLE = "live_contributor_scores"


def stream_repo_health(
    pull_requests: DataFrame,
    issues: DataFrame,
    repositories: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `live_repo_health` table, one row per repository, from append-only streams."""
    pulls = pull_requests.select("repo_id", F.lit(True).alias("is_pull"), "merged_at")
    resolution_times = issues.select(
        "repo_id", seconds_between("created_at", "closed_at").alias("span")
    )
    totals = (
        union_all([pulls, resolution_times])
        .groupBy("repo_id")
        .agg(
            F.count("is_pull").alias("total_prs"),
            F.count("merged_at").alias("merged_prs"),
            F.count("span").alias("resolved_issues"),
            F.coalesce(F.sum("span"), F.lit(0)).alias("resolution_seconds"),
        )
    )

    def add_health_score(df: DataFrame) -> DataFrame:
        merge_rate = success_rate(F.col("merged_prs"), F.col("total_prs"))
        avg_resolution_days = mean_days(
            F.col("resolution_seconds"), F.col("resolved_issues")
        )
        return df.withColumn(
            "health_score",
            health_score(F.col("stars"), merge_rate, avg_resolution_days),
        )

    repo_stars = repositories.select(F.col("id").alias("repo_id"), "stars")
    return _start_score_stream(
        repo_stars, totals, "repo_id", add_health_score, store, REPO_HEALTH_TABLE, every
    )


def stream_contributor_scores(
    commits: DataFrame,
    contributors: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_contributor_scores`, one row per login, from a stream of new commits."""
    totals = commits.groupBy(F.col("author").alias("username")).agg(
        F.count("*").alias("commit_count")
    )

    def add_productivity_score(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "score",
            productivity_score(F.col("total_contributions"), F.col("commit_count")),
        )

    rankings = contributor_rankings(contributors)
    return _start_score_stream(
        rankings,
        totals,
        "username",
        add_productivity_score,
        store,
        CONTRIBUTOR_SCORES_TABLE,
        every,
    )


def _start_score_stream(
    entities: DataFrame,
    totals: DataFrame,
    join_key: str,
    score_fn: Callable[[DataFrame], DataFrame],
    store: TableStore,
    table: str,
    every: str | None,
) -> StreamingQuery:
    """Score all `entities` with zero totals, then rescore each one when its `totals` change."""

    def process_batch(
        batch: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> None:
        updated_totals = scratch.save(batch)
        joined = (
            transaction.base.read(table)
            .select(entities.columns)
            .join(updated_totals, join_key)
        )
        transaction.replace_keys(
            table, updated_totals.select(join_key), score_fn(joined)
        )

    zero_totals = dict.fromkeys(totals.drop(join_key).columns, F.lit(0).cast("long"))
    initialize_table(store, table, score_fn(entities.withColumns(zero_totals)))
    return start_store_stream(totals, store, table, process_batch, every, "update")
