"""Find occurrences in a corpus whose digest appears more than once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.llm import records
from forgesight.llm.arrays import flatten_lists, concat_ranges, find_run_starts
from forgesight.llm.columns import ROW_KEY_COLUMNS, utf8_bytes, project, row_key

# Sentinel index for an occurrence that counts toward duplicate detection but is not itself reported.
DUPLICATE_MARKER = -1
_COMBINE_BATCH_SIZE = 2**18
_OCCURRENCE_DTYPE = np.dtype([("row", "i8"), ("index", "i4")])
_DIGEST_RECORD_DTYPE = np.dtype(
    [("digest", "i8"), ("row", "i8"), ("index", "i4"), ("is_repeated", "?")]
)


class Occurrences(NamedTuple):
    """A batch of (row, index) positions and their digests, a matrix of one or two 64-bit columns."""

    row: np.ndarray
    index: np.ndarray
    digests: np.ndarray


def assign_row_ids(
    docs: DataFrame, id_column: str, text_column: str, **columns: Column
) -> DataFrame:
    """Select the row key and the given columns, and add a unique `row` ID that is stable once saved."""
    keyed = project(docs, **row_key(id_column, text_column), **columns)
    return keyed.withColumn("row", F.monotonically_increasing_id())


def join_texts(
    df: DataFrame, docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Add each document's `text` as UTF-8 bytes, joining on `ROW_KEY_COLUMNS`."""
    texts = project(
        docs, **row_key(id_column, text_column), text=utf8_bytes(text_column)
    )
    matched_texts = texts.join(
        df.select(ROW_KEY_COLUMNS), ROW_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(ROW_KEY_COLUMNS)
    return matched_texts.join(df, ROW_KEY_COLUMNS)


def find_repeated_elements(df: DataFrame, column: str) -> DataFrame:
    """Run `find_repeated_occurrences` on the elements of an array column of 64-bit hashes."""

    def extract_elements(batch: pa.RecordBatch) -> Iterator[Occurrences]:
        hashes, lengths = flatten_lists(batch[column])
        row_ids = np.repeat(batch["row"].to_numpy(), lengths)
        yield Occurrences(row_ids, concat_ranges(0, lengths), hashes[:, None])

    num_elements = records.collect_sum(df, F.size(column))
    return find_repeated_occurrences(
        df.select("row", column), extract_elements, num_elements
    )


def find_repeated_occurrences(
    df: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Iterable[Occurrences]],
    max_occurrences: int,
) -> DataFrame:
    """Return each `row` that has repeated digests, with their positions in a sorted `index` array.

    Equal digests are combined map-side: one representative is shuffled by digest for comparison
    across tasks, and the rest are flagged as repeated and distributed evenly. This avoids partition
    skew even when a single digest makes up a third of the corpus.
    `df` must be a saved table so that a retried task sees the same batches.
    """
    num_partitions = records.choose_partition_count(df, max_occurrences)

    def combine_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in extract_occurrences(batch))
        return (
            _pack_digest_records(chunk, num_partitions)
            for chunk in _batch_occurrences(chunks)
        )

    def filter_repeated(_: int, digest_records: np.ndarray) -> pa.RecordBatch:
        is_repeated = (
            digest_records["is_repeated"]
            | _flag_duplicates(digest_records["digest"])[0]
        )
        matches = digest_records.compress(
            is_repeated & (digest_records["index"] != DUPLICATE_MARKER)
        )
        occurrences = records.build_records(
            _OCCURRENCE_DTYPE, len(matches), row=matches["row"], index=matches["index"]
        )
        return records.pack_by_row(occurrences, num_partitions)

    repeated = records.map_partitions(
        df.mapInArrow(combine_digests, records.BLOCK_SCHEMA),
        _DIGEST_RECORD_DTYPE,
        filter_repeated,
    )
    return records.collect_arrays_by_row(repeated, _OCCURRENCE_DTYPE)


def _batch_occurrences(chunks: Iterable[Occurrences]) -> Iterator[Occurrences]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk.index)
        if count >= _COMBINE_BATCH_SIZE:
            yield Occurrences(*map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield Occurrences(*map(np.concatenate, zip(*buffer)))


def _pack_digest_records(
    occurrences: Occurrences, num_partitions: int
) -> pa.RecordBatch:
    """Pack digests into shuffle blocks, comparing on the first column and partitioning by the last."""
    is_repeated, is_copy = _flag_duplicates(occurrences.digests[:, 0])
    digest_records = records.build_records(
        _DIGEST_RECORD_DTYPE,
        len(is_copy),
        digest=np.where(is_copy, 0, occurrences.digests[:, 0]),
        row=np.where(occurrences.index == DUPLICATE_MARKER, 0, occurrences.row),
        index=occurrences.index,
        is_repeated=is_repeated,
    )
    partition_keys = np.where(is_copy, occurrences.row, occurrences.digests[:, -1])
    return records.pack_blocks(
        digest_records, records.hash_partition(partition_keys, num_partitions)
    )


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur more than once, and occurrences after the first."""
    values = np.ascontiguousarray(values)
    order = np.argsort(values)
    run_starts = find_run_starts(values[order])
    run_lengths = np.diff(run_starts, append=len(values))
    is_repeated = np.empty(len(values), bool)
    is_copy = np.ones(len(values), bool)
    is_repeated[order] = np.repeat(run_lengths > 1, run_lengths)
    is_copy[np.minimum.reduceat(order, run_starts)] = False
    return is_repeated, is_copy
