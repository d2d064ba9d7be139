"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_digest

SPANS_TYPE = "array<struct<start: int, end: int>>"
_SLICES_PER_CHUNK = 2**16


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF. Numeric lists are passed as NumPy arrays."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(cells, columns))), arrow_type)

    return F.arrow_udf(apply, data_type)


def cells(column: pa.Array) -> list:
    """Convert a column to a Python list. Numeric lists become NumPy arrays (empty if null)."""
    if not (
        pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    ):
        return column.to_pylist()
    values, lengths = flatten_lists(column)
    ends = np.cumsum(lengths).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and the length of each list."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted by start."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gap_mask = starts[1:] > max_ends[:-1]
    return starts[np.append(True, gap_mask)], max_ends[np.append(gap_mask, True)]


def iter_chunks(length: int, size: int) -> Iterator[slice]:
    """Yield slices of at most `size` elements that cover `range(length)`."""
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def join_words_with_offsets(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Join words with single spaces and return the result with each word's start and end offset."""
    joined = b" ".join(text.split())
    ends = np.flatnonzero(np.frombuffer(joined and joined + b" ", np.uint8) == ord(" "))
    return joined, np.append(0, ends + 1)[:-1], ends


def hash_slices(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    digest: Callable[[bytes, int], bytes] = xxh3_64_digest,
    seed: int = 0,
) -> np.ndarray:
    """Hash each `data[start:end]` slice and return the concatenated digests as an int64 array."""
    digests = bytearray()
    for chunk in iter_chunks(len(starts), _SLICES_PER_CHUNK):
        bounds = zip(starts[chunk].tolist(), ends[chunk].tolist())
        digests += b"".join([digest(data[start:end], seed) for start, end in bounds])
    return np.frombuffer(digests, np.int64)
