"""Remove duplicate word sequences, detected with anchors at difference cover positions.

A difference cover is a set of residues modulo a period such that every residue is the difference of
two of them. For any two copies of a passage, some shift smaller than the period therefore aligns
both with cover positions. Anchors are hashed only at those positions and are short enough to fit in
a window after any such shift, so every repeated window contains a repeated anchor. Only the windows
around repeated anchors are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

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
from forgesight.session import repartition_small_input
from forgesight.sources.scratch import Scratch

# Perfect difference sets keyed by period. Each is the smallest possible cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}
# Shorter anchors often match by chance, which wastes work on extending false positives.
MIN_ANCHOR_WORDS = 10
_WINDOWS_PER_CHUNK = 2**16
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {arrays.SPANS_TYPE}, kept_text binary"
)


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor positions and length for windows of `window` words."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> AnchorScheme:
        """Return the sparsest scheme whose anchors are long enough to be selective."""
        if window < 1:
            raise ValueError("a window needs at least one word")
        max_period = max(window - MIN_ANCHOR_WORDS + 1, 1)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    def positions(self, anchor_indices: np.ndarray) -> np.ndarray:
        """Return the word offset at which each of the given anchors starts."""
        cover = np.array(DIFFERENCE_COVERS[self.period])
        return (
            anchor_indices // len(cover) * self.period
            + cover[anchor_indices % len(cover)]
        )

    def hash_anchors(self, text: bytes) -> np.ndarray:
        """Return the hash of each anchor, or an empty array if the text is shorter than a window."""
        normalized, starts, ends = arrays.join_words_with_offsets(text)
        if len(starts) < self.window:
            return np.empty(0, np.int64)
        num_periods = len(starts) // self.period + 1
        first_words = self.positions(
            np.arange(num_periods * len(DIFFERENCE_COVERS[self.period]))
        )
        last_words = first_words + self.window - self.period
        in_bounds = last_words < len(starts)
        return arrays.hash_slices(
            normalized, starts[first_words[in_bounds]], ends[last_words[in_bounds]]
        )

    def extend(
        self, text: bytes, anchor_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word offsets and 128-bit digests of all windows containing any given anchor."""
        normalized, starts, ends = arrays.join_words_with_offsets(text)
        anchor_starts = self.positions(anchor_indices)
        low, high = arrays.union(
            np.maximum(anchor_starts - self.period + 1, 0),
            np.minimum(anchor_starts, len(starts) - self.window) + 1,
        )
        window_starts = arrays.concat_ranges(low, high - low)
        for chunk in arrays.iter_chunks(len(window_starts), _WINDOWS_PER_CHUNK):
            first_words = window_starts[chunk]
            bounds = starts[first_words], ends[first_words + self.window - 1]
            yield first_words, arrays.hash_slices(
                normalized, *bounds, xxh3_128_digest
            ).reshape(-1, 2)


def remove_repeated_words(
    docs: DataFrame,
    scratch: Scratch,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and those within a single document, so a duplicate row loses all its words. Texts with
    fewer than `window` words, including null and empty ones, are left unchanged. Adds:

    - `n_words` and `n_removed`;
    - `removed_spans`, the maximal removed spans as half-open ranges of word offsets;
    - `kept_text`, the text without the removed words and their trailing whitespace.
    """
    scheme = AnchorScheme.for_window(window)
    prepare_executors(docs.sparkSession)
    docs = repartition_small_input(docs)
    input_columns = (id_column, text_column)
    text = utf8_bytes(text_column)

    with releasing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as staging:
        hashes = arrays.make_row_udf(scheme.hash_anchors, "array<long>")(text)
        anchors = staging.save(
            repeats.assign_row_ids(docs, *input_columns, hashes=hashes)
        )
        row_keys = anchors.select("row", *ROW_KEY_COLUMNS)
        repeated_anchors = staging.save(
            repeats.find_repeated_elements(anchors, "hashes").join(row_keys, "row")
        )

        candidates = staging.save(
            repeats.join_texts(repeated_anchors, docs, *input_columns)
        )
        anchors_per_period = len(DIFFERENCE_COVERS[scheme.period])
        estimated_windows = (
            records.collect_sum(repeated_anchors, F.size("index"))
            * scheme.period
            // anchors_per_period
        )
        repeated_windows = repeats.find_repeated_occurrences(
            candidates, partial(_extend_anchors, scheme), 2 * estimated_windows
        )
        matches = (
            repeated_windows.join(repeated_anchors.drop("index"), "row")
            .drop("row")
            .dropDuplicates(ROW_KEY_COLUMNS)
        )
        matches = scratch.save(matches)

    joined = add_working_columns(docs, **row_key(*input_columns), text=text).join(
        matches, ROW_KEY_COLUMNS, "left"
    )
    dedup_expr = arrays.make_row_udf(
        partial(_remove_repeated_windows, window), _RESULT_SCHEMA
    )("text", "index")
    result = restore_columns(
        joined.withColumn("results", prevent_recompute(dedup_expr)), docs, "results.*"
    )
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def _extend_anchors(
    scheme: AnchorScheme, batch: pa.RecordBatch
) -> Iterator[repeats.Occurrences]:
    for row_id, text, anchor_indices in zip(
        *map(arrays.cells, batch.select(["row", "text", "index"]))
    ):
        for first_words, digests in scheme.extend(text, anchor_indices):
            yield repeats.Occurrences(
                np.full(len(first_words), row_id), first_words, digests
            )


def _remove_repeated_windows(
    window: int, text: bytes, repeated: np.ndarray
) -> tuple[int, int, list, bytes]:
    if not len(repeated):
        return len(text.split()), 0, [], text
    byte_values = np.frombuffer(text, np.uint8)
    is_whitespace = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    word_starts = np.append(
        np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1])), len(text)
    )
    low, high = arrays.union(repeated, repeated + window)
    kept_text = b"".join(
        text[start:end]
        for start, end in zip([0, *word_starts[high]], [*word_starts[low], len(text)])
    )
    return (
        len(word_starts) - 1,
        int((high - low).sum()),
        list(zip(low.tolist(), high.tolist())),
        kept_text,
    )
