"""Predicates and normalised match keys for logins and author names."""

from __future__ import annotations

from functools import cache
from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hosting platform appends this suffix to bot account logins.
BOT_SUFFIX = "[bot]"


def is_bot(name: Column) -> Column:
    """Check whether a login belongs to a bot account."""
    return name.endswith(BOT_SUFFIX)


def loose_name(name: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving non-ASCII letters unchanged."""
    return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)


def folded_name(name: Column) -> Column:
    """Lowercase a name and strip accents, whitespace and separators, in any Unicode normal form.

    An accent-insensitive collation would match similarly, but makes grouping several times slower.
    """
    unaccented = F.translate(F.lower(name), *_build_accent_translation())
    return F.regexp_replace(
        unaccented, r"[\s\p{Z}\p{InCombiningDiacriticalMarks}._-]+", ""
    )


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the accented lowercase Latin, Greek and Cyrillic letters and their base letters."""
    letters = filter(str.islower, map(chr, range(0x2000)))
    base_letters = {letter: normalize("NFD", letter)[0] for letter in letters}
    accented = [letter for letter, base in base_letters.items() if base != letter]
    return "".join(accented), "".join(base_letters[letter] for letter in accented)
