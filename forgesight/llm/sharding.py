"""Cutting a corpus into shards of equal bytes with a k-d tree, in built-in functions only.

Each shard is a box in the space of the documents' metadata, so a reader who wants one language,
source or range of lengths opens few shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from forgesight.llm.columns import (
    ROW_KEY_COLUMNS,
    add_working_columns,
    restore_columns,
    row_key,
    text_or_empty,
)
from forgesight.llm.kd_tree import COORDINATE_BITS, TIE_BITS, fit_kd_tree
from forgesight.operators.joins import MAX_HOT_KEYS, salted_join
from forgesight.operators.running import with_running_aggregate
from forgesight.sources.scratch import Scratch

# What a record takes besides its text: the length that precedes it.
RECORD_OVERHEAD_BYTES = 8
# This bounds the tree, which is all that is collected and sent to the tasks.
MAX_SHARDS = 2**18
MAX_COLOCATED_DUPLICATES = 100
_ROWS_PER_BLOCK = 100_000
_MIN_BLOCKS_PER_SHARD = 32


def assign_shards(
    docs: DataFrame,
    scratch: Scratch,
    shards: int | None = None,
    target_bytes: int = 2**30,
    metadata: Sequence[str] = ("lang", "source"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `size` (the text's bytes plus eight), `shard`, and `slot` (gapless from 0 in a shard).

    There are as many shards as `target_bytes` needs, unless `shards` gives their number. Their
    sizes are within one document of the mean, and some are empty if documents are too few. The
    dimensions are the logarithm of the size and the `metadata` columns: numbers and times by value,
    anything else as categories. Null is a category, and the least number.

    Equal texts stay together. Only a group that outweighs the largest document may be divided,
    when a cut falls inside it. Repeated rows count as one document and get consecutive slots, but
    for the `HOT_KEYS` most repeated beyond `MAX_REPEATS_TOGETHER`, which count as equal texts.
    """
    key = row_key(id_column, text_column)
    size = (
        F.octet_length(text_or_empty(text_column)).cast("long") + RECORD_OVERHEAD_BYTES
    )
    positions = [*(_metadata_coordinate(docs, name) for name in metadata), F.log(size)]
    axes = {f"axis_{number}": position for number, position in enumerate(positions)}
    keyed = add_working_columns(docs, **key, size=size, **axes)

    with Scratch(docs.sparkSession) as steps:
        units = steps.save(_aggregate_units(keyed, axes))
        crowded = units.filter(F.col("rows") > MAX_COLOCATED_DUPLICATES)
        if not crowded.isEmpty():
            keyed = _salt_skewed_keys(keyed, crowded, scratch)
            units = steps.save(_aggregate_units(keyed, axes))
        ranges = F.array(*(F.array(F.min(axis), F.max(axis)) for axis in axes))
        totals = units.agg(
            F.count("*"), F.sum("weight"), F.max("weight"), ranges
        ).first()
        count, total_bytes, heaviest, ranges = totals
        if shards is None:
            shards = -(-(total_bytes or 1) // target_bytes)
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(
                f"there must be from 1 to {MAX_SHARDS} shards, not {shards}"
            )

        points = steps.save(
            _build_scaled_points(units, dict(zip(axes, ranges)), heaviest or 0)
        )
        placed = with_running_aggregate(
            fit_kd_tree(points, len(axes), shards)
            .with_leaf(points, "shard")
            .drop("keys"),
            "slots_so_far",
            F.sum,
            F.col("rows"),
            group="shard",
            block=F.col("lot")
            % max(count // shards // _ROWS_PER_BLOCK, _MIN_BLOCKS_PER_SHARD),
            order=["lot", *ROW_KEY_COLUMNS],
        )
        placed = scratch.save(placed.select(*ROW_KEY_COLUMNS, "shard", "slots_so_far"))

    turn = F.row_number().over(Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("size"))
    slotted = keyed.join(placed, ROW_KEY_COLUMNS).withColumn(
        "slot", F.col("slots_so_far") - turn
    )
    return restore_columns(slotted, docs, "size", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet folder `shard=N` for each shard, whose files hold ranges of slots."""
    in_order = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)


def _metadata_coordinate(docs: DataFrame, name: str) -> Column:
    """A metadata column as a number, or null where it has no finite one."""
    column = F.col(name)
    kind = docs.select(name).schema[0].dataType
    if isinstance(kind, DateType | TimestampType | TimestampNTZType):
        column = column.cast("timestamp")
    elif not isinstance(kind, NumericType):
        column = F.xxhash64(column.cast("string"))
    number = column.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _min_per_axis(axes: Sequence[str]) -> list[Column]:
    return [F.min(axis).alias(axis) for axis in axes]


def _aggregate_units(keyed: DataFrame, axes: Sequence[str]) -> DataFrame:
    """The `rows`, `weight` and position of each `ROW_KEY`."""
    totals = F.count("*").alias("rows"), F.sum("size").alias("weight")
    return keyed.groupBy(ROW_KEY_COLUMNS).agg(*totals, *_min_per_axis(axes))


def _salt_skewed_keys(
    keyed: DataFrame, crowded: DataFrame, scratch: Scratch
) -> DataFrame:
    """Give each row of the largest `crowded` units a key of its own, without a shuffle.

    Only their places tell these rows apart, so they are saved to hold their new keys still.
    """
    largest = (
        crowded.orderBy(F.desc("rows"), *ROW_KEY_COLUMNS)
        .limit(MAX_HOT_KEYS)
        .select(ROW_KEY_COLUMNS)
    )
    largest = F.broadcast(scratch.save(largest))
    own_id = F.xxhash64("key_id", F.monotonically_increasing_id())
    numbered = keyed.join(largest, ROW_KEY_COLUMNS, "left_semi").withColumn(
        "key_id", own_id
    )
    return keyed.join(largest, ROW_KEY_COLUMNS, "left_anti").unionByName(
        scratch.save(numbered)
    )


def _build_scaled_points(
    units: DataFrame, ranges: dict[str, list[float]], heaviest: int
) -> DataFrame:
    """The units at the position of their group of equal texts, with each axis scaled to its range.

    A light group also shares its `lot`, which breaks ties, so that no cut can pass through it.
    """
    groups = units.groupBy("key_text").agg(
        F.sum("weight").alias("group_weight"), *_min_per_axis(ranges)
    )
    is_light = F.col("group_weight") <= heaviest
    lot = F.when(is_light, F.col("key_text")).otherwise(F.xxhash64(*ROW_KEY_COLUMNS))

    def key(axis: str) -> Column:
        low, high = (F.lit(end).cast("double") / 2 for end in ranges[axis])
        scaled = F.coalesce(F.try_divide(F.col(axis) / 2 - low, high - low), F.lit(0.0))
        return F.shiftleft(
            F.floor(scaled * (2**COORDINATE_BITS - 1)), TIE_BITS
        ) + F.col("lot")

    return (
        salted_join(units.drop(*ranges), groups, "key_text")
        .withColumn("lot", F.pmod(lot, F.lit(2**TIE_BITS)))
        .select(
            *ROW_KEY_COLUMNS,
            "rows",
            "weight",
            "lot",
            F.array(*map(key, ranges)).alias("keys"),
        )
    )
