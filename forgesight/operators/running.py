"""Running aggregates and as-of lookups that split skewed groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgesight.operators.joins import (
    SALT_BUCKETS_COLUMN,
    find_hot_keys,
    union_all,
    with_salt_buckets,
)
from forgesight.sources.scratch import Scratch

AggregateFunction = Callable[[Column | str], Column]

# Up to this many salt buckets, sorting a hot key in one task is faster than range partitioning it.
MAX_UNSPLIT_SALT_BUCKETS = 10
_TIME_ORDER = ("_at", "_is_probe")


def with_running_aggregate(
    df: DataFrame,
    column: str,
    agg_func: AggregateFunction,
    value: Column,
    *,
    group: str,
    block: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add `column` with the running `agg_func` of `value` per group, including the current row.

    Rows are sorted by `block`, then by `order`. Each block is its own window partition, seeded with
    an extra row holding the aggregate of all preceding blocks. `agg_func` must therefore be able to
    merge its own partial results, as `F.sum`, `F.min` and `F.max` can. A small group may have a
    null `block` on every row, and is then processed as a single window partition.
    """
    blocked_df = df.withColumns(
        {"_block": block, "_value": value, "_carried": F.lit(False)}
    )
    preceding_window = (
        Window.partitionBy(group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        blocked_df.filter(F.col("_block").isNotNull())
        .groupBy(group, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(preceding_window),
                "_carried": F.lit(True),
            }
        )
        .filter(F.col("_value").isNotNull())
    )
    running_window = (
        Window.partitionBy(group, "_block")
        .orderBy(F.desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([blocked_df, seed_rows])
        .withColumn(column, agg_func("_value").over(running_window))
        .filter(~F.col("_carried"))
        .select(*df.columns, column)
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    column: str,
    agg_func: AggregateFunction,
    value: Column,
    *,
    key: str,
    probe_time: Column,
    event_time: Column,
    scratch: Scratch,
    forward: bool = False,
) -> DataFrame:
    """Add `column` to each probe, aggregating `value` over its key's events up to `probe_time`.

    With `forward`, events from `probe_time` onward are used instead. The bound is inclusive, and
    the result is null if no events match. `F.max` or `F.min` of a struct that starts with the
    timestamp gives an as-of join, and `F.sum` a running total.

    Probes and events are unioned into one sorted timeline to avoid a range join, and hot keys are
    range partitioned. `probe_time` must not be null. Both inputs are scanned more than once, so
    they should be cheap to read.
    """
    direction = -1 if forward else 1
    probe_rows = probes.withColumns(
        {"_at": F.unix_micros(probe_time) * direction, "_is_probe": F.lit(True)}
    )
    event_rows = events.filter(event_time.isNotNull() & F.col(key).isNotNull()).select(
        key,
        (F.unix_micros(event_time) * direction).alias("_at"),
        F.lit(False).alias("_is_probe"),
        value.alias("_event"),
    )
    aggregated = with_running_aggregate(
        _with_range_partitions(
            union_all([probe_rows, event_rows]), key, agg_func, scratch
        ),
        column,
        agg_func,
        F.col("_event"),
        group=key,
        block=F.col("_range"),
        order=_TIME_ORDER,
    )
    return aggregated.filter("_is_probe").select(*probes.columns, column)


def _with_range_partitions(
    timeline: DataFrame, key: str, agg_func: AggregateFunction, scratch: Scratch
) -> DataFrame:
    """Add `_range`, a range partition id that splits hot keys evenly and is null for other keys.

    Skew on a single timestamp is also handled: its events are pre-aggregated into one row, and its
    probes are distributed by hash. Spark picks range boundaries by sampling, so the result is
    materialized to keep them stable.
    """
    unsplit = timeline.withColumn("_range", F.lit(None).cast("int"))
    hot_keys = scratch.save(
        find_hot_keys(timeline, [key]).filter(
            F.col(SALT_BUCKETS_COLUMN) > MAX_UNSPLIT_SALT_BUCKETS
        )
    )
    if hot_keys.isEmpty():
        return unsplit
    with_buckets = with_salt_buckets(unsplit, [key], hot_keys)
    is_hot = F.col(SALT_BUCKETS_COLUMN) > 1
    aggregated_events = (
        with_buckets.filter(is_hot & ~F.col("_is_probe"))
        .groupBy(key, *_TIME_ORDER)
        .agg(agg_func("_event").alias("_event"))
    )
    partitioned = (
        union_all([with_buckets.filter(is_hot & F.col("_is_probe")), aggregated_events])
        .repartitionByRange(key, *_TIME_ORDER, F.xxhash64(*timeline.columns))
        .withColumn("_range", F.spark_partition_id())
    )
    return (
        with_buckets.filter(~is_hot)
        .unionByName(scratch.save(partitioned))
        .drop(SALT_BUCKETS_COLUMN)
    )
