"""Character, word and line statistics for text batches, and distances between histograms."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgesight.llm.arrays import iter_chunks

CHARACTER_CLASSES = (
    "blank",
    "letter",
    "capital",
    "digit",
    "punctuation",
    "symbol",
    "other",
)
BLANK, LETTER, CAPITAL, DIGIT, PUNCTUATION, SYMBOL, OTHER = range(
    len(CHARACTER_CLASSES)
)
WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3
_CHARACTERS_PER_CHUNK = 2**20
_ALPHANUMERIC_PATTERN = r"[\pL\pN]"


class TextBatch:
    """A batch of UTF-8 encoded texts, split into words on `WHITESPACE`."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        tokens = pc.ascii_split_whitespace(pa.array(self.texts, pa.large_string()))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words = tokens.flatten().filter(is_word).dictionary_encode()
        self._distinct_words = words.dictionary
        self._word_ids = words.indices.to_numpy().astype(np.int64)
        self._owners = (
            tokens.value_parent_indices().to_numpy()[is_word].astype(np.int64)
        )
        self.n_words = self._count(self._owners)

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The batch's distinct words, ASCII-lowercased. Lowercasing may introduce duplicates."""
        return pc.ascii_lower(self._distinct_words).cast(pa.string())

    def class_counts(self) -> np.ndarray:
        """Count each text's code points in each of the `CHARACTER_CLASSES`."""
        counts = np.zeros((len(self.texts), len(CHARACTER_CLASSES)), np.int64)
        for row, text in zip(counts, self.texts):
            for chunk in iter_chunks(len(text), _CHARACTERS_PER_CHUNK):
                code_points = np.frombuffer(text[chunk].encode("utf-32-le"), "<u4")
                row += np.bincount(
                    _build_character_class_table().take(code_points), minlength=len(row)
                )
        return counts

    @cached_property
    def n_separators(self) -> np.ndarray:
        """The number of words per text with no letter or digit, such as list delimiters."""
        has_alphanumeric = pc.match_substring_regex(
            self.vocabulary, _ALPHANUMERIC_PATTERN
        )
        return self._count(
            self._owners[
                ~has_alphanumeric.to_numpy(zero_copy_only=False)[self._word_ids]
            ]
        )

    def word_counts(self, common_words: pa.Array) -> np.ndarray:
        """Return a histogram per text: one bin per common word, then other words, then separators.

        `common_words` is the concatenation of one equal-length word list per text.
        """
        n_texts = len(self.texts)
        encoded = common_words.dictionary_encode()
        n_common = len(encoded) // max(n_texts, 1)
        bin_keys = encoded.indices.to_numpy().astype(np.int64) * n_texts + np.arange(
            n_texts
        ).repeat(n_common)
        word_ids = (
            pc.index_in(self.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
        )
        word_ids = word_ids.astype(np.int64)[self._word_ids]
        bin_indices = pc.index_in(
            word_ids[word_ids >= 0] * n_texts + self._owners[word_ids >= 0],
            pa.array(bin_keys),
        )
        common_counts = np.bincount(
            bin_indices.drop_null(), minlength=len(encoded)
        ).reshape(n_texts, n_common)
        other_counts = self.n_words - self.n_separators - common_counts.sum(axis=1)
        return np.column_stack([common_counts, other_counts, self.n_separators])

    def short_words(self, max_length: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return (text indices, words, counts) for non-separator words of up to `max_length`."""
        words = self.vocabulary.dictionary_encode()
        is_short = pc.less_equal(pc.utf8_length(words.dictionary), max_length)
        is_short = pc.and_(
            is_short, pc.match_substring_regex(words.dictionary, _ALPHANUMERIC_PATTERN)
        )
        word_ids = words.indices.to_numpy()[self._word_ids]
        mask = is_short.to_numpy(zero_copy_only=False)[word_ids]
        pair_keys = self._owners[mask] * len(words) + word_ids[mask]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        text_indices, word_ids = np.divmod(pair_keys, max(len(words), 1))
        return text_indices, words.dictionary.take(word_ids), counts

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line."""
        non_blank_lines = (
            [line for line in text.split("\n") if line.strip(WHITESPACE)]
            for text in self.texts
        )
        return np.array(
            [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
        )

    def repeated_words(self) -> np.ndarray:
        """Count the words in each text covered by `REPEAT_WORDS`-grams that repeat in that text.

        N-grams are extended one word at a time, pruning those that no longer repeat.
        """
        text_indices = np.append(self._owners, -1)
        starts = np.arange(len(self._owners))
        ngram_ids = self._owners
        for offset in range(REPEAT_WORDS):
            in_same_text = text_indices[starts + offset] == text_indices[starts]
            starts = starts[in_same_text]
            keys = (
                ngram_ids[in_same_text] * len(self._distinct_words)
                + self._word_ids[starts + offset]
            )
            ngram_ids = (
                pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(self._owners), bool)
        is_covered[starts[:, None] + np.arange(REPEAT_WORDS)] = True
        return self._count(self._owners[is_covered])

    def _count(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.texts))


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's distance from the `reference` distribution: 0 if equal, 1 if disjoint."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def expected_sampling_divergence(counts: np.ndarray) -> np.ndarray:
    """Return each row's expected squared distance if it were sampled from the reference.

    Uses the chi-squared approximation. The result decreases as the sample size grows.
    """
    return (counts.shape[1] - 1) / (8 * np.log(2) * np.maximum(counts.sum(axis=1), 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


@cache
def _build_character_class_table() -> np.ndarray:
    class_by_major_category = {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = (
        CAPITAL if category == "Lu" else class_by_major_category.get(category[0], OTHER)
        for category in categories
    )
    table = np.fromiter(classes, np.uint8)
    table[list(map(ord, WHITESPACE))] = BLANK
    table[list(map(ord, SYMBOLS))] = SYMBOL
    return table
