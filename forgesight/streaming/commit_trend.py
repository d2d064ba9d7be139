"""Commit counts per day and language from overlapping polls, deduplicated by SHA."""

from __future__ import annotations

from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgesight.functions.times import add_duration, utc_day
from forgesight.operators.joins import (
    salted_join,
    union_all,
    filter_new_keys,
    semi_join,
)
from forgesight.operators.merge import fetch_order
from forgesight.operators.normalize import page_records
from forgesight.operators.trends import commit_trend
from forgesight.sources import Scratch, Snapshot, TableSource, TableStore, Transaction
from forgesight.streaming.batches import build_stream_writer, start_store_stream

LIVE_TREND_TABLE = "live_commit_trend"
COMMIT_OBSERVATIONS_TABLE = "commit_sightings"
DROPPED_COMMITS = "dropped_commits"
FINAL_TREND_SCHEMA = "period date, language string, commit_count bigint"
ALLOWED_LATENESS = timedelta(days=7)
CLOCK_SKEW = timedelta(hours=1)
_SOURCE_TABLES = ("commits", "repositories")
_SOURCE_STATE_KEY = f"{LIVE_TREND_TABLE}.counted_state"


def stream_commit_trend(
    responses: DataFrame,
    source: TableSource,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `live_commit_trend` table from the commits in `source` and in the stream.

    A new SHA is attributed to its first observation in fetch order, and is reattributed if an
    earlier observation arrives late. There is no lateness limit. If `source` is a store, newly
    loaded data is picked up at each startup and with each batch. Any other source must not change.
    """

    def process_batch(
        batch: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> None:
        commits, repositories = _sync_with_source(transaction, source.snapshot())
        observations = scratch.save(
            _get_first_seen_per_repo_name(_extract_commit_observations(batch))
        )
        new_commits = scratch.save(filter_new_keys(observations, commits, ["sha"]))
        first_seen = scratch.save(
            _get_first_seen_in_stored_repos(new_commits, repositories)
        )
        transaction.create(COMMIT_OBSERVATIONS_TABLE, first_seen.schema)
        existing = semi_join(
            transaction.outcome().read(COMMIT_OBSERVATIONS_TABLE),
            first_seen.select("sha"),
        )
        upserts = scratch.save(
            first_seen.join(
                existing.select("sha", F.struct("*").alias("old")), "sha", "left"
            ).filter(F.col("old").isNull() | (F.col("turn") < F.col("old.turn")))
        )
        transaction.replace_keys(
            COMMIT_OBSERVATIONS_TABLE, upserts.select("sha"), upserts.drop("old")
        )
        transaction.replace(
            {
                LIVE_TREND_TABLE: _update_trend(
                    transaction.outcome().read(LIVE_TREND_TABLE), upserts
                )
            }
        )

    with store.transaction() as initial_transaction:
        _sync_with_source(initial_transaction, source.snapshot())
    return start_store_stream(responses, store, LIVE_TREND_TABLE, process_batch, every)


def stream_final_commit_trend(
    responses: DataFrame,
    repositories: DataFrame,
    output_dir: str,
    checkpoint: str,
    lateness: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each day's final counts to a Parquet directory once, `lateness` after the day ends.

    Every poll advances the watermark. Commits fetched more than `lateness` after their commit date
    are dropped, so the state only holds SHAs for open windows. Commits dated more than `CLOCK_SKEW`
    after their fetch are also dropped, as they would close those windows early. Each batch reports
    its dropped row counts by reason in the observed metrics `DROPPED_COMMITS`.

    A SHA is attributed to the repository where it was first seen, if that is in `repositories`.
    The join runs only on closed windows, where each repository has one row, so it is not skewed.
    """
    commit_date = F.col("commit_date")
    fetched_at = F.col("turn.fetched_at")
    is_late = commit_date < add_duration(fetched_at, -lateness)
    is_future_dated = commit_date > add_duration(fetched_at, CLOCK_SKEW)
    observations = _extract_commit_observations(responses).observe(
        DROPPED_COMMITS,
        F.count_if(is_late).alias("too_late"),
        F.count_if(is_future_dated).alias("in_the_future"),
        F.count_if(commit_date.isNull()).alias("undated"),
    )
    on_time = observations.filter(~is_late & ~is_future_dated).withColumn(
        "counts_until", commit_date
    )
    heartbeats = responses.select(
        F.col("fetched_at").alias("commit_date"),
        add_duration("fetched_at", -CLOCK_SKEW).alias("counts_until"),
    )
    # The filter must reference the event time, or Spark would push it down below the watermark.
    deduplicated = (
        union_all([on_time, heartbeats])
        .withWatermark(
            "commit_date", f"{int((lateness + CLOCK_SKEW).total_seconds())} seconds"
        )
        .filter(commit_date <= F.col("counts_until"))
        .groupBy(F.window("commit_date", "1 day"), "sha")
        .agg(F.min_by("full_name", "turn").alias("full_name"))
    )
    daily_counts = (
        deduplicated.groupBy("window", "full_name")
        .count()
        .join(_owners(repositories), "full_name")
        .groupBy("window", "language")
        .agg(F.sum("count").alias("commit_count"))
        .select(utc_day("window.start").alias("period"), "language", "commit_count")
    )
    return build_stream_writer(daily_counts, checkpoint, every).start(
        output_dir, "parquet", "append"
    )


def _sync_with_source(transaction: Transaction, source: TableSource) -> list[DataFrame]:
    """Return the source commits and repositories, recomputing the trend if they have changed."""
    commits, repositories = map(source.read, _SOURCE_TABLES)
    is_versioned = isinstance(source, Snapshot)
    folders = [
        sorted(source.table(name).folders) for name in _SOURCE_TABLES if is_versioned
    ]
    fingerprint = sha256(repr(folders).encode()).hexdigest()
    if transaction.base.marks.get(_SOURCE_STATE_KEY) != fingerprint:
        trend = commit_trend(commits, repositories)
        if transaction.base.has(COMMIT_OBSERVATIONS_TABLE):
            new_commits = filter_new_keys(
                transaction.base.read(COMMIT_OBSERVATIONS_TABLE), commits, ["sha"]
            )
            trend = _sum_commit_counts(trend, _to_count_deltas(new_commits, 1))
        transaction.replace({LIVE_TREND_TABLE: trend})
        transaction.mark(_SOURCE_STATE_KEY, fingerprint)
    return [commits, repositories]


def _extract_commit_observations(responses: DataFrame) -> DataFrame:
    return page_records(responses, "commits").select(
        "full_name", "item.sha", "item.commit_date", fetch_order().alias("turn")
    )


def _owners(repositories: DataFrame) -> DataFrame:
    return repositories.select("full_name", F.col("id").alias("repo_id"), "language")


def _get_first_seen_per_repo_name(observations: DataFrame) -> DataFrame:
    return observations.groupBy("full_name", "sha").agg(
        F.min("turn").alias("turn"),
        utc_day(F.min_by("commit_date", "turn")).alias("period"),
    )


def _get_first_seen_in_stored_repos(
    observations: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Return the `turn`, `repo_id`, `period` and `language` of each SHA's earliest matched row."""
    earliest = F.min(F.struct("turn", "repo_id", "period", "language"))
    return (
        salted_join(observations, _owners(repositories), "full_name")
        .groupBy("sha")
        .agg(earliest.alias("first"))
        .select("sha", "first.*")
    )


def _update_trend(trend: DataFrame, upserts: DataFrame) -> DataFrame:
    """Add each new first observation to the trend and subtract any `old` one it replaces."""
    return _sum_commit_counts(
        trend,
        _to_count_deltas(upserts, 1),
        _to_count_deltas(upserts.select("old.*"), -1),
    )


def _to_count_deltas(observations: DataFrame, sign: int) -> DataFrame:
    return observations.select("period", "language", F.lit(sign).alias("commit_count"))


def _sum_commit_counts(*counts: DataFrame) -> DataFrame:
    return (
        union_all(counts)
        .filter(F.col("period").isNotNull())
        .groupBy("period", "language")
        .agg(F.sum("commit_count").alias("commit_count"))
        .filter(F.col("commit_count") > 0)
    )
