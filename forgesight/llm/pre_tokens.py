r"""Pre-tokenize a batch of texts using the split pattern of the byte-level vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on its neighbours, so all match starts are found
at once with vectorized array comparisons.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from forgesight.llm.arrays import flatten_bytes
from forgesight.llm.merging import split_words

OTHER, LETTER, NUMBER, BLANK = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and numbers added after Unicode 16. The standard tokenizers for these vocabularies do
# not recognize them yet and split them as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    all_chars = all_chars.decode("utf-32-le", "surrogatepass")
    classes = np.full(len(all_chars), OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    for bounds in (span.split("-") for span in _AFTER_UNICODE_16.split()):
        classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = OTHER
    return classes


def split(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return pre-tokens in the same format as `split_words`. Invalid UTF-8 becomes U+FFFD."""
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.cumsum([0, *map(len, decoded)])] = True

    data, offsets = flatten_bytes(pa.array(decoded, pa.large_string()))
    is_match_start = np.zeros(len(data), bool)
    is_match_start[data & 0xC0 != 0x80] = _find_match_starts(
        code_points, classes.take(code_points), is_text_start
    )
    return split_words(data, offsets, is_match_start)


def _find_match_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a match.

    A match is a run of one character class, with two exceptions. The last whitespace character
    before a word is split off, and is attached to the word if it is a space. An apostrophe that
    starts a match also consumes a following contraction suffix.
    """
    is_whitespace = char_classes == BLANK
    is_match_start = is_text_start.copy()
    is_match_start[:-1] |= (char_classes != np.roll(char_classes, 1)) & np.roll(
        code_points != ord(" "), 1
    )
    is_match_start[:-1] |= (
        is_whitespace & ~np.roll(is_whitespace, -1) & ~is_text_start[1:]
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_match_start[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_match_start[positions + 1] = False
        is_match_start[positions + 1 + len(suffix)] = True
    return is_match_start[:-1]
