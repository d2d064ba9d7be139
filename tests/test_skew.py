"""Test that skew-handling operators match naive results and spread hot keys across partitions."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forgesight.operators import joins
from forgesight.operators.freshness import MAX_POLLS_PER_ROW, throttle_polls
from forgesight.operators.running import aggregate_as_of, with_running_aggregate
from forgesight.session import repartition_small_input
from tests.support import assert_same_rows, create_df, hours_from_as_of, values


@pytest.fixture
def small_slices(monkeypatch, large_inputs):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 500)
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, small_slices, how):
    facts_df = make_skewed_df(spark, 3_000)
    lookup_df = spark.range(600).select(
        F.nullif(F.col("id") % 300, F.lit(7)).alias("key"), "id"
    )
    lookup_df = lookup_df.withColumnRenamed("id", "label")
    assert_same_rows(
        joins.salted_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_balances_partitions(spark, large_inputs):
    joined_df = joins.salted_join(
        make_skewed_df(spark, 600_000), spark.range(500).toDF("key"), "key", "left"
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 600_000 / 5


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        joins.salted_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id"
        )


def test_repartition_small_input_spreads_duplicates_evenly(spark):
    cores = spark.sparkContext.defaultParallelism
    duplicates_df = spark.range(0, 100 * cores, 1, 1).select(F.lit("same"))
    assert (
        values(
            repartition_small_input(duplicates_df)
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
        == [100] * cores
    )


def test_blockwise_running_sum_matches_single_window(spark):
    facts_df = make_skewed_df(spark, 2_000).withColumn(
        "amount", F.nullif(F.col("id") % 7, F.lit(0))
    )
    block = F.floor(F.col("id") / 90)
    result_df = with_running_aggregate(
        facts_df, "sum", F.sum, F.col("amount"), group="key", block=block, order=["id"]
    )
    window_sum = F.sum("amount").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(result_df, facts_df.withColumn("sum", window_sum))


@pytest.mark.parametrize("forward", [False, True])
def test_aggregate_as_of_matches_brute_force(
    spark, scratch, awkward, small_slices, forward
):
    polls, commits = awkward["repo_observations"], awkward["commits"]
    commits = commits + [
        {"id": 1, **poll, "commit_date": poll["collected_at"]} for poll in polls
    ]

    def compute_expected_total(poll: dict) -> int | None:
        matches = [
            commit["id"]
            for commit in commits
            if commit["repo_id"] == poll["repo_id"] and (date := commit["commit_date"])
            if (
                date >= poll["collected_at"]
                if forward
                else date <= poll["collected_at"]
            )
        ]
        return sum(matches) if matches else None

    aggregated_df = aggregate_as_of(
        create_df(spark, "repo_observations", polls),
        create_df(spark, "commits", commits),
        "total",
        F.sum,
        F.col("id"),
        key="repo_id",
        probe_time=F.col("collected_at"),
        event_time=F.col("commit_date"),
        scratch=scratch,
        forward=forward,
    )
    assert_same_rows(
        aggregated_df,
        [poll | {"total": compute_expected_total(poll)} for poll in polls],
    )


def test_aggregate_as_of_splits_hot_key_with_identical_timestamps(
    spark, scratch, large_inputs
):
    skewed_df = make_skewed_df(spark, 300_000).withColumn(
        "at", F.timestamp_seconds(F.lit(0))
    )
    time_columns = {"probe_time": F.col("at"), "event_time": F.col("at")}
    counts_df = aggregate_as_of(
        skewed_df,
        skewed_df,
        "n",
        F.sum,
        F.lit(1),
        key="key",
        scratch=scratch,
        **time_columns,
    )
    partition_counts_df = (
        counts_df.filter("key = 0").groupBy(F.spark_partition_id(), "n").count()
    )
    hot_row_count = skewed_df.filter("key = 0").count()
    assert set(values(partition_counts_df, "n")) == {hot_row_count}
    assert max(values(partition_counts_df, "count")) < hot_row_count / 2


@pytest.mark.parametrize("max_polls_per_row", [1_000, 60])
def test_throttle_polls_is_independent_of_chunk_size(spark, scratch, max_polls_per_row):
    rng = Random(5)
    polls = [
        {
            "seq": seq,
            "repo_id": rng.choice([1, 1, 1, 2, 3, 4, 5]),
            "collected_at": hours_from_as_of(seq - rng.choice([0, 0, 1, 2, 40])),
        }
        for seq in range(300)
    ]
    expected_seqs, last_accepted_at = [], {}
    for poll in polls:
        if poll["collected_at"] - last_accepted_at.get(
            poll["repo_id"], hours_from_as_of(-999)
        ) >= timedelta(hours=6):
            last_accepted_at[poll["repo_id"]] = poll["collected_at"]
            expected_seqs.append(poll["seq"])

    polls_df = create_df(spark, "repo_observations", polls[::-1] + polls[:50])
    throttled_df = throttle_polls(
        polls_df, scratch, max_polls_per_row=max_polls_per_row
    )
    assert values(throttled_df, "seq") == expected_seqs


def test_throttle_polls_handles_max_polls_per_row(spark, scratch):
    polls_df = spark.range(MAX_POLLS_PER_ROW).select(
        F.col("id").alias("seq"),
        F.lit(1).alias("repo_id"),
        F.timestamp_seconds(F.col("id") * 3 * 3600).alias("collected_at"),
    )
    assert values(throttle_polls(polls_df, scratch), "seq") == list(
        range(0, MAX_POLLS_PER_ROW, 2)
    )
