"""Byte-pair encoding (BPE) helpers shared by the encoder and the token counter."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa

from forgesight.llm.arrays import to_binary_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Cache limits per Python worker: the number of entries and the size of a cacheable pre-token.
PRE_TOKEN_CACHE_SIZE = 400_000
MAX_CACHED_PRE_TOKEN_BYTES = 48
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


class PreTokenCache:
    """Apply a function to each pre-token in a batch, with an LRU cache for short pre-tokens."""

    def __init__(self, function: Callable[[bytes], object]) -> None:
        self._function = function
        self._recall = lru_cache(PRE_TOKEN_CACHE_SIZE)(function)

    def __call__(self, pre_tokens: pa.Array) -> list:
        compute_cached = self._recall
        compute = self._function
        return [
            (
                compute_cached(piece)
                if len(piece) <= MAX_CACHED_PRE_TOKEN_BYTES
                else compute(piece)
            )
            for piece in pre_tokens.to_numpy(zero_copy_only=False)
        ]

    def __reduce__(self) -> tuple:
        return PreTokenCache, (self._function,)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a file in `folder`, defaulting to the `TOKENIZER_DIR` env variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder) / name)


def merge_pairs(piece: AnyStr, ranks: Mapping[AnyStr, int]) -> list[AnyStr]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

    Uses a linked list of bytes or characters and a min-heap of pairs to run in O(n log n) time for
    a piece of any length. Stale heap entries, which no longer match `current_entries`, are skipped.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    current_entries: list[int | None] = [None] * size
    heap = []
    for pos in range(size - 1):
        if (rank := get_rank(piece[pos : pos + 2])) is not None:
            current_entries[pos] = entry = rank << _POSITION_BITS | pos
            heap.append(entry)
    heapify(heap)

    while heap:
        entry = heappop(heap)
        pos = entry & _POSITION_MASK
        if current_entries[pos] != entry:
            continue
        right = next_pos[pos]
        next_pos[pos] = end = next_pos[right]
        prev_pos[end] = pos
        current_entries[pos] = current_entries[right] = None
        if end < size and (rank := get_rank(piece[pos : next_pos[end]])) is not None:
            current_entries[pos] = entry = rank << _POSITION_BITS | pos
            heappush(heap, entry)
        if pos:
            left = prev_pos[pos]
            current_entries[left] = None
            if (rank := get_rank(piece[left:end])) is not None:
                current_entries[left] = entry = rank << _POSITION_BITS | left
                heappush(heap, entry)

    tokens, pos = [], 0
    while pos < size:
        tokens.append(piece[pos : next_pos[pos]])
        pos = next_pos[pos]
    return tokens


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split a batch of texts at the text `offsets` and before each byte flagged `is_word_start`.

    Returns the dictionary-encoded words and each text's offset into that array.
    """
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )
