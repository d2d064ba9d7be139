"""Exact substring deduplication using common prefixes of adjacent suffix array entries.

A byte-level suffix array would shuffle about 100 times the corpus size, so the array is built over
a coarser alphabet in a way that still finds every duplicate:

1. Split texts into *phrases* at minimizers. Minimizers depend only on the surrounding bytes, so all
   copies of a duplicate get the same phrase boundaries, except near the two ends.
2. Drop phrases that occur only once. They cannot be part of a common prefix and only terminate the
   preceding phrase string.
3. Sort the suffixes of the remaining phrase strings across the whole corpus with DC3.
4. Compare adjacent suffixes. A long common prefix confirms that every window starting in its first
   phrase is duplicated. Without even a short one, no window anchored there can be a duplicate.
5. Verify the remaining candidates, at the ends of duplicates, window by window. The first copy of
   each confirmed duplicate is included as a reference, since the end of one duplicate may match
   the middle of another.

A *window* is a substring of exactly the minimum length that is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from forgesight.llm import arrays, records, repeats
from forgesight.llm.columns import (
    ROW_KEY_COLUMNS,
    utf8_bytes,
    add_working_columns,
    prevent_recompute,
    restore_columns,
    row_key,
)
from forgesight.llm.runtime import prepare_executors, releasing_shuffles
from forgesight.llm.suffix_array import END_SYMBOL, scan_suffix_array
from forgesight.session import repartition_small_input
from forgesight.sources.scratch import Scratch

# Size in bytes of the n-grams that are hashed to select minimizers.
GRAM_BYTES = 8
# Suffixes are sorted by this many leading phrases, about two windows of typical text.
SORT_DEPTH = 27
_GRAM_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_POSITION_MASK = np.uint64(2**32 - 1)
_BYTES_PER_CHUNK = 2**17
_NO_PREFIX = 0

_PAYLOAD_FIELDS = {
    "start": "i4",
    "end": "i4",
    "short_prefix": "i8",
    "long_prefix": "i8",
}
_PHRASE_STRING_SCHEMA = (
    "symbols array<long>, start array<int>, end array<int>,"
    " short_prefix array<long>, long_prefix array<long>"
)
_MATCH_DTYPE = np.dtype(
    [("row", "i8"), ("index", "i4"), ("end", "i4"), ("match", "i1")]
)


class MatchType(IntEnum):
    """How a suffix matches its neighbours in the suffix array."""

    POSSIBLE = 1
    FIRST_COPY = 2
    LATER_COPY = 3


@dataclass(frozen=True)
class PhraseScheme:
    """Content-defined chunking of texts into phrases, for windows of `window` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 2 * GRAM_BYTES:
            raise ValueError(f"repeats must be at least {2 * GRAM_BYTES} bytes long")

    @property
    def reach(self) -> int:
        """The maximum distance in bytes between consecutive phrase boundaries."""
        return self.window // 6

    @property
    def shared_bytes(self) -> int:
        """The minimum number of bytes that identical windows share as complete phrases."""
        return self.window - GRAM_BYTES - 2 * (self.reach - 1)

    def parse(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase boundaries and hashes. Each hash includes the n-gram after its phrase."""
        if len(text) < self.window:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        ngrams = np.ndarray(len(text) - GRAM_BYTES + 1, "<u8", text, strides=(1,))
        minimizers = [
            chunk.start
            + _find_minimizers(
                ngrams[chunk.start : chunk.stop + self.reach - 1], self.reach
            )
            for chunk in arrays.iter_chunks(
                len(ngrams) - self.reach + 1, _BYTES_PER_CHUNK
            )
        ]
        boundaries = (
            np.unique(np.concatenate(minimizers))
            if len(minimizers) > 1
            else minimizers[0]
        ).astype(np.int32)
        return (
            boundaries,
            arrays.hash_slices(text, boundaries[:-1], boundaries[1:] + GRAM_BYTES) | 1,
        )

    def shared_string(
        self,
        boundaries: np.ndarray,
        phrase_hashes: np.ndarray,
        shared_indices: np.ndarray,
    ) -> tuple:
        """Build a `_PHRASE_STRING_SCHEMA` row from a text's runs of shared phrases.

        Runs shorter than `shared_bytes` are dropped, and the rest are terminated by `END_SYMBOL`.
        Each suffix gets the short and long prefix hashes used to compare it with its neighbours.
        """
        run_starts, run_ends = arrays.union(shared_indices, shared_indices + 1)
        is_long = boundaries[run_ends] - boundaries[run_starts] >= self.shared_bytes
        if not is_long.any():
            return (None,) * 5
        lengths = (run_ends - run_starts + 1)[is_long]
        indices, run_ends = arrays.concat_ranges(
            run_starts[is_long], lengths
        ), np.repeat(run_ends[is_long], lengths)
        start = boundaries[indices]
        end = boundaries[np.minimum(indices + 1, run_ends)]
        hash_bytes = phrase_hashes.tobytes()

        def hash_prefixes(prefix_ends: np.ndarray) -> np.ndarray:
            hashes = np.full(len(indices), _NO_PREFIX, np.int64)
            in_run = prefix_ends <= run_ends
            hashes[in_run] = (
                arrays.hash_slices(
                    hash_bytes, 8 * indices[in_run], 8 * prefix_ends[in_run]
                )
                | 1
            )
            return hashes

        # Suffixes that tie in the sort need the same short prefix, however soon they end after it.
        # Otherwise a suffix with no prefix could sort between two duplicates and hide the match.
        short_ends = np.minimum(
            np.searchsorted(boundaries, start + self.shared_bytes), indices + SORT_DEPTH
        )
        long_ends = np.searchsorted(boundaries, end - 1 + self.window - GRAM_BYTES)
        symbols = np.where(
            indices < run_ends, phrase_hashes.take(indices, mode="clip"), END_SYMBOL
        )
        return symbols, start, end, hash_prefixes(short_ends), hash_prefixes(long_ends)

    def open_windows(self, batch: pa.RecordBatch) -> Iterator[repeats.Occurrences]:
        """Yield unconfirmed candidate windows and the first-copy windows to verify them against."""
        columns = batch.select(["row", "text", "index", "end", "match"])
        for row_id, text, start, end, match in zip(*map(arrays.cells, columns)):
            state = np.zeros(len(text), np.int8)
            range_starts, range_ends = arrays.union(
                np.maximum(start - self.reach + 1, 0), start + 1
            )
            state[arrays.concat_ranges(range_starts, range_ends - range_starts)] = (
                MatchType.POSSIBLE
            )
            lengths = np.where(match > MatchType.POSSIBLE, end - start, 0)
            state[arrays.concat_ranges(start, lengths)] = np.repeat(match, lengths)
            state = state[: len(text) - self.window + 1]
            window_starts = np.flatnonzero(
                (state == MatchType.POSSIBLE) | (state == MatchType.FIRST_COPY)
            )
            for chunk in arrays.iter_chunks(len(window_starts), _BYTES_PER_CHUNK):
                offsets = window_starts[chunk]
                digests = arrays.hash_slices(
                    text, offsets, offsets + self.window, xxh3_128_digest
                )
                index = np.where(
                    state[offsets] == MatchType.POSSIBLE,
                    offsets,
                    repeats.DUPLICATE_MARKER,
                )
                yield repeats.Occurrences(
                    np.full(len(offsets), row_id), index, digests.reshape(-1, 2)
                )

    def most_open_windows(
        self, start: np.ndarray, end: np.ndarray, match: np.ndarray
    ) -> int:
        """Return a close upper bound on a text's `open_windows` count, excluding later copies."""
        leading_bytes = np.minimum(start - np.append(0, end[:-1]), self.reach - 1)
        return int(
            leading_bytes.sum() + (end - start)[match != MatchType.LATER_COPY].sum()
        )

    def covered(
        self,
        start: np.ndarray,
        end: np.ndarray,
        match: np.ndarray,
        verified_starts: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Merge confirmed and individually verified duplicate windows into maximal byte spans."""
        is_confirmed = match > MatchType.POSSIBLE
        first_starts = np.append(start[is_confirmed], verified_starts)
        last_starts = np.append(end[is_confirmed] - 1, verified_starts)
        span_starts, span_ends = arrays.union(first_starts, last_starts + self.window)
        return list(zip(span_starts.tolist(), span_ends.tolist()))


def remove_repeated_bytes(
    docs: DataFrame,
    scratch: Scratch,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all substrings of at least `min_length` UTF-8 bytes that occur more than once.

    Matches never span document boundaries. Every occurrence is removed, including the first, those
    within the same document and those that overlap, so a duplicated row loses all its bytes. Texts
    shorter than `min_length`, including null and empty ones, are unchanged. Adds:

    - `n_bytes` and `n_removed`;
    - `removed_spans`, the maximal removed spans as half-open byte ranges;
    - `kept_bytes`, the remaining bytes, and `kept_text`, the characters that remain intact.
    """
    scheme = PhraseScheme(min_length)
    prepare_executors(docs.sparkSession)
    docs = repartition_small_input(docs)
    input_columns = (id_column, text_column)
    with releasing_shuffles(docs.sparkSession), Scratch(
        docs.sparkSession
    ) as match_scratch:
        matches = _find_matching_suffixes(docs, input_columns, scheme, match_scratch)
        candidates = match_scratch.save(
            repeats.join_texts(matches, docs, *input_columns)
        )
        window_bound = arrays.make_row_udf(scheme.most_open_windows, "long")(
            "index", "end", "match"
        )
        max_windows = records.collect_sum(matches, window_bound)
        verified_windows = repeats.find_repeated_occurrences(
            candidates, scheme.open_windows, max_windows
        )
        merged_spans = arrays.make_row_udf(scheme.covered, arrays.SPANS_TYPE)(
            "index", "end", "match", "checked"
        )
        spans = scratch.save(
            matches.join(
                match_scratch.save(verified_windows.toDF("row", "checked")),
                "row",
                "left",
            )
            .select(*ROW_KEY_COLUMNS, merged_spans.alias("spans"))
            .dropDuplicates(ROW_KEY_COLUMNS)
        )

    keyed_docs = add_working_columns(
        docs, **row_key(*input_columns), text=utf8_bytes(text_column)
    )
    joined = keyed_docs.join(spans, ROW_KEY_COLUMNS, "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(arrays.SPANS_TYPE))
    )
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return restore_columns(
        joined,
        docs,
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.col("spans").alias("removed_spans"),
        arrays.make_row_udf(_remove_spans_as_bytes, "binary")("text", "spans").alias(
            "kept_bytes"
        ),
        arrays.make_row_udf(_remove_spans_as_text, "string")("text", "spans").alias(
            "kept_text"
        ),
    )


def _find_matching_suffixes(
    docs: DataFrame,
    input_columns: tuple[str, str],
    scheme: PhraseScheme,
    scratch: Scratch,
) -> DataFrame:
    """Return each matching suffix's first phrase (`index` to `end`) and `match`, per document."""
    with Scratch(docs.sparkSession) as sort_scratch:
        with Scratch(docs.sparkSession) as parse_scratch:
            parse_udf = arrays.make_row_udf(
                scheme.parse, "cuts array<int>, phrases array<long>"
            )
            parsed = repeats.assign_row_ids(
                docs, *input_columns, parsed=parse_udf(utf8_bytes(input_columns[1]))
            )
            parsed = parse_scratch.save(
                parsed.select("row", *ROW_KEY_COLUMNS, "parsed.*")
            )
            shared_phrases = parse_scratch.save(
                repeats.find_repeated_elements(parsed, "phrases")
            )
            phrase_string_col = arrays.make_row_udf(
                scheme.shared_string, _PHRASE_STRING_SCHEMA
            )("cuts", "phrases", "index")
            phrase_strings = sort_scratch.save(
                parsed.join(shared_phrases, "row")
                .withColumn("string", prevent_recompute(phrase_string_col))
                .select("row", *ROW_KEY_COLUMNS, "string.*")
                .filter(F.col("symbols").isNotNull())
            )
        matches = scan_suffix_array(
            phrase_strings,
            SORT_DEPTH,
            _compare_adjacent,
            _MATCH_DTYPE,
            sort_scratch,
            _PAYLOAD_FIELDS,
        )
        return scratch.save(
            matches.join(phrase_strings.select("row", *ROW_KEY_COLUMNS), "row")
        )


def _compare_adjacent(_: int, suffixes: np.ndarray) -> np.ndarray:
    """Return the `MatchType` of each matching suffix in a sorted range.

    The first and last suffixes remain candidates because they may match in adjacent ranges.
    """

    def equals_next(prefix_hashes: np.ndarray) -> np.ndarray:
        return (prefix_hashes[:-1] == prefix_hashes[1:]) & (
            prefix_hashes[1:] != _NO_PREFIX
        )

    short_matches = equals_next(suffixes["short_prefix"])
    long_matches = equals_next(suffixes["long_prefix"])
    match = np.where(suffixes["short_prefix"] != _NO_PREFIX, MatchType.POSSIBLE, 0)
    match[1:-1] *= short_matches[:-1] | short_matches[1:]
    match[:-1][long_matches] = MatchType.FIRST_COPY
    match[1:][long_matches] = MatchType.LATER_COPY
    row_ids = suffixes["row"]
    start = suffixes["start"]
    end = suffixes["end"]
    match_records = records.build_records(
        _MATCH_DTYPE, len(match), row=row_ids, index=start, end=end, match=match
    )
    return match_records.compress(match > 0)


def _find_minimizers(ngrams: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the leftmost minimum hash in each sliding n-gram window."""
    minima = (ngrams * _GRAM_MULTIPLIER) & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima[arrays.find_run_starts(minima)] & _POSITION_MASK).astype(np.int64)


def _iter_kept_segments(text: bytes, spans: list[dict]) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield text[position : span["start"]]
        position = span["end"]
    yield text[position:]


def _remove_spans_as_bytes(text: bytes, spans: list[dict]) -> bytes:
    return b"".join(_iter_kept_segments(text, spans))


def _remove_spans_as_text(text: bytes, spans: list[dict]) -> str:
    return "".join(
        segment.decode(errors="ignore") for segment in _iter_kept_segments(text, spans)
    )
