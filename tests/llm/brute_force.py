"""Brute-force, single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import re
from base64 import b64decode
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import numpy as np
import tiktoken
from xxhash import xxh64_intdigest

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def sha256_hex(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def removed_spans(
    sequences: Sequence[Sequence], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each sequence's maximal spans covered by windows repeated anywhere in the corpus."""
    window_hashes = [
        [
            hash(items[pos : pos + window_size])
            for pos in range(len(items) - window_size + 1)
        ]
        for items in sequences
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    result = []
    for hashes in window_hashes:
        spans = []
        for pos in (
            pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
            spans.append((start, pos + window_size))
        result.append(spans)
    return result


def remove_spans(items: Sequence, spans: Sequence[tuple[int, int]]) -> Sequence:
    for start, end in reversed(spans):
        items = items[:start] + items[end:]
    return items


def simhash(text: str | None, shingle_words: int = 3) -> int:
    tokens = words(lower_ascii(text))
    starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    shingles = (" ".join(tokens[pos : pos + shingle_words]).encode() for pos in starts)
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def build_hamming_adjacency(fingerprints: Sequence[int], radius: int) -> np.ndarray:
    hashes = np.array(fingerprints, np.uint64)
    return np.bitwise_count(hashes[:, None] ^ hashes) <= radius


def build_cosine_adjacency(
    vectors: Sequence[Sequence[float | None] | None], threshold: float
) -> np.ndarray:
    arrays = [np.array(vector or [], float) for vector in vectors]
    valid_indices = [
        i
        for i, vector in enumerate(arrays)
        if np.isfinite(vector).all() and vector.any()
    ]
    adjacency = np.zeros((len(arrays), len(arrays)), bool)
    for _, group in groupby(
        sorted(valid_indices, key=lambda i: len(arrays[i])), lambda i: len(arrays[i])
    ):
        group = list(group)
        unit_vectors = np.array([arrays[i] / np.linalg.norm(arrays[i]) for i in group])
        adjacency[np.ix_(group, group)] = unit_vectors @ unit_vectors.T >= threshold
    return adjacency & ~np.eye(len(arrays), dtype=bool)


def find_connected_components(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    labels, (src, dst) = np.array(ids), np.nonzero(adjacency)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    return labels.tolist()


def base_counts(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def find_license_matches(
    text: str | None, templates: Iterable
) -> tuple[int, list[tuple]]:
    """Return the word count and each (start, label, is_base) where all template keywords match."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    tokens_by_position = dict(enumerate(tokens))
    matches = []
    for template in templates:
        keywords = [
            (offset, word)
            for offset, (word, is_keyword) in enumerate(template.words)
            if is_keyword
        ]
        if keywords[0][1] in tokens:
            matches += [
                (max(start, 0), template.label, template.is_base)
                for start in range(-len(template.words), len(tokens))
                if all(
                    tokens_by_position.get(start + offset) == word
                    for offset, word in keywords
                )
            ]
    return len(tokens), sorted(matches)


def compute_mixture_targets(
    sizes: Mapping, weights: Mapping, max_copies: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget
            * uncapped_weights[source]
            / (sum(uncapped_weights.values()) or 1)
            for source in uncapped_weights
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in uncapped_weights
            if targets[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
