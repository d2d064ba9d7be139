"""Throttle each repository's polls to at most one per cooldown period."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.functions.times import add_duration
from forgesight.operators.discovery import FRESHNESS_WINDOW
from forgesight.operators.joins import salted_join
from forgesight.operators.running import aggregate_as_of
from forgesight.sources.scratch import Scratch

MAX_POLLS_PER_ROW = 20_000


def throttle_polls(
    observations: DataFrame,
    scratch: Scratch,
    accepted: DataFrame | None = None,
    cooldown: timedelta = FRESHNESS_WINDOW,
    max_polls_per_row: int = MAX_POLLS_PER_ROW,
) -> DataFrame:
    """Return the newly accepted polls, evaluated in `seq` order after those already `accepted`.

    A repository's first poll is accepted, then each one collected at least `cooldown` after the
    last accepted poll, so late and duplicate polls are rejected. A repository with at most
    `max_polls_per_row` polls is processed in one row; larger ones are distributed over the cluster.
    """
    columns = observations.columns
    # Deduplicate polls with the same timestamp, since only the first to arrive can be accepted.
    polls = (
        observations.groupBy("repo_id", "collected_at")
        .agg(*[F.min_by(name, "seq").alias(name) for name in _payload_columns(columns)])
        .select(columns)
    )
    if accepted is not None:
        polls = _filter_after_cooldown(polls, accepted, cooldown)
    polls = scratch.save(polls)

    hot_repos = (
        polls.groupBy("repo_id").count().filter(F.col("count") > max_polls_per_row)
    )
    if hot_repos.isEmpty():
        return _throttle_by_array_fold(polls, cooldown)
    regular_polls, hot_polls = (
        salted_join(polls, hot_repos, "repo_id", how)
        for how in ("left_anti", "left_semi")
    )
    newly_accepted = _throttle_by_array_fold(regular_polls, cooldown).unionByName(
        _throttle_by_pointer_doubling(hot_polls, cooldown, scratch)
    )
    return newly_accepted.select(columns)


def _payload_columns(columns: list[str]) -> list[str]:
    return [name for name in columns if name not in ("repo_id", "collected_at")]


def _filter_after_cooldown(
    polls: DataFrame, accepted: DataFrame, cooldown: timedelta
) -> DataFrame:
    cutoff = polls.agg(add_duration(F.min("collected_at"), -cooldown)).scalar()
    cooldown_ends = (
        accepted.filter(F.col("collected_at") > cutoff)
        .groupBy("repo_id")
        .agg(add_duration(F.max("collected_at"), cooldown).alias("opens_at"))
    )
    is_eligible = F.col("opens_at").isNull() | (
        F.col("collected_at") >= F.col("opens_at")
    )
    return (
        salted_join(polls, cooldown_ends, "repo_id", "left")
        .filter(is_eligible)
        .select(polls.columns)
    )


def _throttle_by_array_fold(polls: DataFrame, cooldown: timedelta) -> DataFrame:
    """Throttle polls by folding over one sorted array per repository.

    The accumulator holds only the cooldown end time and one character per poll, not the polls.
    """

    def make_state(cooldown_end: Column, flags: Column) -> Column:
        return F.struct(cooldown_end.alias("opens_at"), flags.alias("verdicts"))

    def update_state(acc: Column, timestamp: Column) -> Column:
        accepted = make_state(
            add_duration(timestamp, cooldown), F.concat(acc.verdicts, F.lit("y"))
        )
        rejected = make_state(acc.opens_at, F.concat(acc.verdicts, F.lit("n")))
        return F.when(timestamp >= acc.opens_at, accepted).otherwise(rejected)

    poll = F.struct("seq", *polls.drop("seq").columns)
    poll_arrays = polls.groupBy("repo_id").agg(
        F.sort_array(F.collect_list(poll)).alias("queue")
    )
    timestamps = F.col("queue.collected_at")
    flags = F.aggregate(
        timestamps, make_state(timestamps[0], F.lit("")), update_state
    ).verdicts
    flagged_polls = F.arrays_zip(
        F.col("queue").alias("poll"), F.split(flags, "").alias("verdict")
    )
    accepted = poll_arrays.select(F.inline(flagged_polls)).filter(
        F.col("verdict") == "y"
    )
    return accepted.select("poll.*").select(polls.columns)


def _throttle_by_pointer_doubling(
    polls: DataFrame, cooldown: timedelta, scratch: Scratch
) -> DataFrame:
    """Throttle polls by pointer doubling, in O(log n) passes for a chain of n accepted polls.

    An accepted poll is more recent than every poll that arrived before it. Its successor is thus
    the first arrival collected at least `cooldown` later, which all polls can look up in parallel.
    """
    successors = aggregate_as_of(
        polls,
        polls,
        "next",
        F.min,
        F.col("seq"),
        key="repo_id",
        probe_time=add_duration("collected_at", cooldown),
        event_time=F.col("collected_at"),
        scratch=scratch,
        forward=True,
    )
    successors = scratch.save(successors.select("seq", "next").dropna())
    accepted = scratch.save(
        polls.groupBy("repo_id").agg(F.min("seq").alias("seq")).select("seq")
    )
    while not successors.isEmpty():
        reached = successors.join(accepted, "seq", "left_semi").select(
            F.col("next").alias("seq")
        )
        doubled = salted_join(
            successors.toDF("seq", "via"), successors.toDF("via", "next"), "via"
        )
        accepted, successors = scratch.save_all(
            [accepted.union(reached), doubled.select("seq", "next")]
        )
    return polls.join(accepted, "seq", "left_semi")
