"""Shuffle many small records by packing them into one binary block per batch and partition.

A Spark row costs far more time and space than a twenty-byte record. Tasks therefore assign each
record to a logical partition (`part`), Spark groups the packed blocks by `part`, and each task
processes one partition at a time. The partition count grows with the input; their size does not.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from forgesight.llm.arrays import to_binary_array, to_list_array, find_run_starts

BLOCK_SCHEMA = "part long, records binary"
RECORDS_PER_PARTITION = 2**18
MIN_RECORDS_PER_PARTITION = 2**14
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def collect_sum(df: DataFrame, column: Column) -> int:
    """Return the sum of a column over all rows, or 0 if there are no values."""
    return df.agg(F.sum(column)).first()[0] or 0


def choose_partition_count(df: DataFrame, record_count: int) -> int:
    """Choose a count that keeps partitions small and uses all shuffle partitions it can fill."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions_for_parallelism = min(
        shuffle_partitions, record_count // MIN_RECORDS_PER_PARTITION
    )
    partitions_for_size = -(-record_count // RECORDS_PER_PARTITION)
    return max(
        partitions_for_size,
        partitions_for_parallelism,
        spark.sparkContext.defaultParallelism,
    )


def hash_partition(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Hash integer keys to partition ids, uniformly and deterministically."""
    hashes = (keys.astype(np.uint64) * _GOLDEN_RATIO) >> np.uint64(32)
    return ((hashes * np.uint64(num_partitions)) >> np.uint64(32)).astype(np.int64)


def build_records(
    dtype: np.dtype, length: int, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the others."""
    records = np.zeros(length, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_blocks(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `BLOCK_SCHEMA` row per destination partition."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts = find_run_starts(partition_ids[order])
    offsets = np.append(starts, len(order)) * records.itemsize
    blocks = to_binary_array(records.take(order).view(np.uint8), offsets)
    return pa.record_batch(
        {"part": partition_ids[order[starts]].astype(np.int64), "records": blocks}
    )


def map_partitions(
    blocks: DataFrame,
    dtype: np.dtype,
    func: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: StructType | str = BLOCK_SCHEMA,
) -> DataFrame:
    """Call `func` with each logical partition's id and records. Record order is not guaranteed."""

    def process_partition(table: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(table["records"].to_pylist()), dtype)
        return pa.Table.from_batches([func(table["part"][0].as_py(), records)])

    return blocks.groupBy("part").applyInArrow(process_partition, schema)


def pack_by_row(records: np.ndarray, num_partitions: int) -> pa.RecordBatch:
    """Hash-partition records by `row` and pack them for `collect_arrays_by_row`."""
    return pack_blocks(records, hash_partition(records["row"], num_partitions))


def collect_arrays_by_row(blocks: DataFrame, dtype: np.dtype) -> DataFrame:
    """Group records by `row`, collecting each other field into an array ordered by `index`."""
    array_fields = [name for name in dtype.names if name != "row"]
    array_types = {
        name: pa.list_(pa.from_numpy_dtype(dtype[name])) for name in array_fields
    }
    schema = pa.schema({"row": pa.int64(), **array_types})

    def collect_arrays(_: int, records: np.ndarray) -> pa.RecordBatch:
        records = records.take(np.lexsort((records["index"], records["row"])))
        starts = find_run_starts(records["row"])
        lengths = np.diff(starts, append=len(records))
        arrays = [
            to_list_array(np.ascontiguousarray(records[name]), lengths)
            for name in array_fields
        ]
        return pa.record_batch([records["row"][starts], *arrays], schema=schema)

    return map_partitions(blocks, dtype, collect_arrays, from_arrow_schema(schema))
