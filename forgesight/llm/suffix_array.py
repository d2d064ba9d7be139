"""Sort all suffixes of a table of strings with the distributed difference cover algorithm (DC3).

Suffixes at positions 1 and 2 modulo 3 are the *samples*. Their leading triples are sorted and given
lexicographic names. The names form reduced strings of two thirds the length, whose suffixes are
sorted recursively to rank the samples. Any two suffixes reach sample positions after a common shift
of at most two, so they compare in constant time and the non-sample suffixes can be merged in
(Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006; Kulla and
Sanders, "Scalable parallel suffix array construction", 2007).

Each sort is a single shuffle, range-partitioned by sampled splitters. A table of strings has a
unique `row` ID and a `symbols` array of 64-bit integers terminated by `END_SYMBOL`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.llm import records
from forgesight.llm.arrays import to_binary_array, flatten_lists, concat_ranges
from forgesight.sources.scratch import Scratch

END_SYMBOL = 0
# Limits the splitters, the only data collected and broadcast, to about 80 MB.
MAX_RANGES = 2**20
_DRAWS_PER_RANGE = 32
# A name or rank is its range ID followed by this many bits for its offset within the range.
_POSITION_BITS = 40

_TRIPLE_DTYPE = np.dtype([("key", "S32"), ("row", "i8"), ("index", "i4")])
_RANKED_DTYPE = np.dtype([("row", "i8"), ("index", "i4"), ("symbols", "i8")])
_SUFFIX_FIELDS = {
    "rank": ">u8",
    "rank_1": "u8",
    "rank_2": "u8",
    "symbol": "u8",
    "symbol_1": "u8",
    "row": "i8",
    "index": "i4",
}

BatchReader = Callable[[pa.RecordBatch], np.ndarray]
RangeVisitor = Callable[[int, np.ndarray], np.ndarray]


def scan_suffix_array(
    strings: DataFrame,
    depth: int,
    visitor: RangeVisitor,
    result_dtype: np.dtype,
    scratch: Scratch,
    payload_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sort all suffixes and call `visitor` on each contiguous range of the suffix array.

    Symbols compare as unsigned integers. Suffixes that match for `depth` symbols, or up to an
    `END_SYMBOL`, are adjacent in an arbitrary but deterministic order. `visitor` receives a range ID
    and that range's suffixes as records with `row`, `index` and the corresponding element of each
    payload column. `payload_columns` maps those array columns to their NumPy dtypes. The records
    that `visitor` returns are grouped by `records.collect_arrays_by_row`.
    """
    num_suffixes = records.collect_sum(strings, F.size("symbols"))
    return _sort_suffixes(
        strings,
        num_suffixes,
        depth,
        visitor,
        result_dtype,
        scratch,
        payload_columns or {},
    )


def rank_suffixes(strings: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Return a `ranks` array for each `row`, with values that increase in suffix array order."""
    ranked = scan_suffix_array(strings, depth, _ranks, _RANKED_DTYPE, scratch)
    return ranked.select("row", F.col("symbols").alias("ranks"))


def _sort_suffixes(
    strings: DataFrame,
    num_suffixes: int,
    depth: int,
    visitor: RangeVisitor,
    result_dtype: np.dtype,
    scratch: Scratch,
    payload_columns: Mapping[str, str],
) -> DataFrame:
    num_samples = num_suffixes * 2 // 3
    num_partitions = min(
        records.choose_partition_count(strings, num_suffixes), MAX_RANGES
    )

    ranks = scratch.save(
        _name_triples(strings, num_samples, num_partitions, is_last=depth <= 3)
    )
    if depth > 3:
        ranked = _sort_suffixes(
            ranks, num_samples, -(-depth // 3), _ranks, _RANKED_DTYPE, scratch, {}
        )
        ranks = scratch.save(ranked.drop("index"))

    suffix_dtype = np.dtype(list({**_SUFFIX_FIELDS, **payload_columns}.items()))
    ranks = ranks.withColumnRenamed("symbols", "ranks")
    with_ranks = strings.select("row", "symbols", *payload_columns).join(
        ranks, "row", "left"
    )
    read_samples = partial(_build_sample_suffixes, suffix_dtype)
    splitters = _sample_splitters(
        with_ranks.drop(*payload_columns),
        read_samples,
        suffix_dtype,
        num_samples,
        num_partitions,
    )

    def partition_suffixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes = _build_suffixes(suffix_dtype, batch)
            yield records.pack_blocks(
                suffixes, _count_samples_before(suffixes, splitters.value)
            )

    def merge_and_visit(part: int, suffixes: np.ndarray) -> pa.RecordBatch:
        return records.pack_by_row(
            visitor(part, _merge_suffixes(suffixes)), num_partitions
        )

    results = records.map_partitions(
        with_ranks.mapInArrow(partition_suffixes, records.BLOCK_SCHEMA),
        suffix_dtype,
        merge_and_visit,
    )
    return records.collect_arrays_by_row(results, result_dtype)


def _name_triples(
    strings: DataFrame, num_samples: int, num_partitions: int, is_last: bool
) -> DataFrame:
    """Build the reduced strings by replacing each sample triple with an order-preserving name.

    A triple too frequent for one range is almost certain to be sampled as a splitter. Every task
    can compute a splitter's name, so its occurrences are spread over all partitions to avoid skew.
    At the last recursion level the row ID breaks ties, so the merge steps can split any number of
    equal suffixes across partitions.
    """
    read_triples = partial(_build_triples, is_last)
    strings = strings.select("row", "symbols")
    splitters = _sample_splitters(
        strings, read_triples, _TRIPLE_DTYPE, num_samples, num_partitions
    )

    def find_partitions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = splitters.value["key"]
        partition_ids = np.searchsorted(bounds, keys)
        return (
            partition_ids,
            np.searchsorted(bounds, keys, side="right") > partition_ids,
        )

    def partition_triples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for triples in map(read_triples, batches):
            partition_ids, is_splitter = find_partitions(triples["key"])
            hash_partition_ids = records.hash_partition(
                triples["row"] + triples["index"], num_partitions
            )
            yield records.pack_blocks(
                triples, np.where(is_splitter, hash_partition_ids, partition_ids)
            )

    def assign_names(_: int, triples: np.ndarray) -> pa.RecordBatch:
        keys, inverse = np.unique(triples["key"], return_inverse=True)
        partition_ids, is_splitter = find_partitions(keys)
        offsets = np.where(is_splitter, 2**_POSITION_BITS - 1, np.arange(len(keys)) + 1)
        names = (partition_ids << _POSITION_BITS | offsets)[inverse]
        return records.pack_by_row(
            _build_ranked_records(triples, names), num_partitions
        )

    named = records.map_partitions(
        strings.mapInArrow(partition_triples, records.BLOCK_SCHEMA),
        _TRIPLE_DTYPE,
        assign_names,
    )
    return records.collect_arrays_by_row(named, _RANKED_DTYPE).drop("index")


def _sample_splitters(
    df: DataFrame,
    read_batch: BatchReader,
    dtype: np.dtype,
    num_records: int,
    num_partitions: int,
) -> Broadcast:
    """Sample and broadcast the boundary records for about `num_partitions` ranges in bytewise order."""
    stride = max(num_records // (num_partitions * _DRAWS_PER_RANGE), 1)

    def sample_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in filter(len, map(read_batch, batches)):
            draws = np.random.default_rng(abs(candidates["row"][0])).integers(
                stride, size=len(candidates)
            )
            sampled = candidates.compress(draws == 0)
            offsets = np.arange(len(sampled) + 1) * dtype.itemsize
            yield pa.record_batch(
                {"record": to_binary_array(sampled.view(np.uint8), offsets)}
            )

    sorted_sample = (
        df.mapInArrow(sample_records, "record binary")
        .repartition(1)
        .sortWithinPartitions("record")
    )
    is_splitter = (F.monotonically_increasing_id() + 1) % _DRAWS_PER_RANGE == 0
    splitter_rows = (
        sorted_sample.withColumn("is_splitter", is_splitter)
        .filter("is_splitter")
        .take(MAX_RANGES)
    )
    splitters = np.frombuffer(b"".join(row.record for row in splitter_rows), dtype)
    return df.sparkSession.sparkContext.broadcast(splitters)


def _flatten_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Flatten a batch into parallel arrays of symbol, row ID, index and string length."""
    symbols, lengths = flatten_lists(batch["symbols"])
    row_ids = np.repeat(batch["row"].to_numpy(), lengths)
    return (
        symbols.view(np.uint64),
        row_ids,
        concat_ranges(0, lengths),
        np.repeat(lengths, lengths),
    )


def _look_ahead(values: np.ndarray, shift: int, remaining: np.ndarray) -> np.ndarray:
    return np.where(remaining > shift, np.roll(values, -shift), END_SYMBOL)


def _sample_index(index: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Return each sample's index in the reduced string: positions 1 mod 3 first, then 2 mod 3."""
    return index // 3 + np.where(index % 3 == 2, (length + 1) // 3, 0)


def _sort_key(*columns: np.ndarray) -> np.ndarray:
    return np.stack(columns, axis=1).astype(">u8").view(f"S{8 * len(columns)}").ravel()


def _build_triples(is_last: bool, batch: pa.RecordBatch) -> np.ndarray:
    symbols, row_ids, index, length = _flatten_symbols(batch)
    triple = [_look_ahead(symbols, shift, length - index) for shift in range(3)]
    key = _sort_key(
        *triple, row_ids.view(np.uint64) if is_last else np.zeros_like(symbols)
    )
    triples = records.build_records(
        _TRIPLE_DTYPE,
        len(row_ids),
        key=key,
        row=row_ids,
        index=_sample_index(index, length),
    )
    return triples.compress(index % 3 != 0)


def _build_suffixes(dtype: np.dtype, batch: pa.RecordBatch) -> np.ndarray:
    """Build suffix records with the first two symbols and the sample ranks at offsets 0, 1 and 2."""
    symbols, row_ids, index, length = _flatten_symbols(batch)
    sample_ranks, sample_counts = flatten_lists(batch["ranks"])
    string_starts = np.repeat(np.cumsum(sample_counts) - sample_counts, sample_counts)
    is_sample = index % 3 != 0
    ranks = np.zeros(len(row_ids), np.uint64)
    ranks[is_sample] = sample_ranks[
        string_starts + _sample_index(index, length)[is_sample]
    ]
    payload_columns = set(batch.column_names) - {"row", "symbols", "ranks"}
    return records.build_records(
        dtype,
        len(row_ids),
        rank=ranks,
        rank_1=_look_ahead(ranks, 1, length - index),
        rank_2=_look_ahead(ranks, 2, length - index),
        symbol=symbols,
        symbol_1=_look_ahead(symbols, 1, length - index),
        row=row_ids,
        index=index,
        **{name: flatten_lists(batch[name])[0] for name in payload_columns},
    )


def _build_sample_suffixes(dtype: np.dtype, batch: pa.RecordBatch) -> np.ndarray:
    suffixes = _build_suffixes(dtype, batch)
    return suffixes.compress(suffixes["index"] % 3 != 0)


def _count_samples_before(suffixes: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Count the samples that sort before each suffix. `samples` must be sorted by rank."""
    counts = np.searchsorted(samples["rank"], suffixes["rank"])
    is_non_sample = suffixes["index"] % 3 == 0
    non_samples = suffixes.compress(is_non_sample)
    counts[is_non_sample] = 0
    for residue, fields in (
        (1, ("symbol", "rank_1")),
        (2, ("symbol", "symbol_1", "rank_2")),
    ):
        residue_samples = samples.compress(samples["index"] % 3 == residue)
        sample_keys, non_sample_keys = (
            _sort_key(*(side[name] for name in fields))
            for side in (residue_samples, non_samples)
        )
        counts[is_non_sample] += np.searchsorted(sample_keys, non_sample_keys)
    return counts


def _merge_suffixes(suffixes: np.ndarray) -> np.ndarray:
    is_sample = suffixes["index"] % 3 != 0
    samples = suffixes.compress(is_sample)
    rank_order = np.lexsort((samples["index"], samples["rank"]))
    samples_before = _count_samples_before(suffixes, samples.take(rank_order))
    tie_breakers = (suffixes[name] for name in ("symbol", "rank_1", "row", "index"))
    sort_columns = (
        column.astype(np.uint64)
        for column in (2 * samples_before + is_sample, *tie_breakers)
    )
    return suffixes.take(np.argsort(_sort_key(*sort_columns)))


def _ranks(part: int, suffixes: np.ndarray) -> np.ndarray:
    return _build_ranked_records(
        suffixes, (part << _POSITION_BITS) + np.arange(len(suffixes)) + 1
    )


def _build_ranked_records(positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    row_ids = positions["row"]
    index = positions["index"]
    return records.build_records(
        _RANKED_DTYPE, len(positions), row=row_ids, index=index, symbols=symbols
    )
