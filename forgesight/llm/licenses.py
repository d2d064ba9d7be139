"""Finding licence notices with a positional index of rare words, in built-in functions only.

The index holds, for each template, the key words with the highest inverse document frequency (IDF)
in the corpus and their offsets. A text looks up only those words. Each posting votes for the place
where its template would start, and a place that all of a template's postings vote for is verified.
Since the indexed words are mandatory, the index misses no match.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.llm.columns import (
    add_struct_fields,
    nested_literal,
    evaluate_once,
    text_or_empty,
)
from forgesight.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from forgesight.session import repartition_small_input

# Listed one by one, since Java's regex engine looks single characters up in one table. It tests
# ranges through a chain of calls for every character of the text, which costs several times more.
_SEPARATORS = [
    rf"\x{code:02X}" for code in range(128) if chr(code) not in digits + ascii_lowercase
]
LICENSE_WORD_PATTERN = f"[^{''.join(_SEPARATORS)}]+"
POSTINGS_PER_TEMPLATE = 2
# The only capitals outside A-Z whose lower case has a letter of a-z.
_NON_ASCII_CAPITALS = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int, peers: int>>>"
_TEMPLATES_TYPE = (
    "array<struct<label: string, is_base: boolean, weight: double,"
    " words: array<struct<word: string, is_key: boolean, idf: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Find every place where a template's key phrases stand at their offsets in a text.

    Words are runs of digits, a-z (from either case) and non-ASCII characters. The score of a match
    is the IDF-weighted share of the template's words that are in place, and must reach `min_score`.
    Matches may overlap. A null or empty text has no words and no matches. Adds:

    - `n_words`, and `matches` with the `start` word, `label`, `is_base` and `score` of each;
    - `n_base`, `first_word`, `last_word` (null without any) and `base_labels`, of base matches;
    - `labels` (distinct, sorted and comma-joined) and the best `score` (0 without a match).
    """
    docs = repartition_small_input(docs)
    words = tokenize_license_text(text_column)
    idf = inverse_document_frequencies(docs, words, templates)
    return add_struct_fields(
        docs,
        evaluate_once(
            words,
            lambda words: evaluate_once(
                F.filter(
                    _score_candidates(words, templates, idf),
                    lambda match: match.score >= min_score,
                ),
                lambda matches: _summarize_matches(words, matches),
            ),
        ),
    )


def tokenize_license_text(text_column: str) -> Column:
    """A text's words in lower case. Those with other than ASCII characters can match nothing."""
    text = masked = text_or_empty(text_column)
    needs_mask = F.lit(False)
    for capital in _NON_ASCII_CAPITALS:
        masked = F.replace(masked, F.lit(capital), F.lit("�"))
        needs_mask |= text.contains(capital)
    # `contains` gets through a text without these letters much faster than `replace` does.
    text = F.when(needs_mask, masked).otherwise(text)
    return F.regexp_extract_all(F.lower(text), F.lit(LICENSE_WORD_PATTERN), 0)


def inverse_document_frequencies(
    docs: DataFrame, words: Column, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """The smoothed IDF of each word of the templates, counted over all documents."""
    vocabulary = sorted({word for template in templates for word, _ in template.words})
    present = F.array_intersect(words, nested_literal(vocabulary, "array<string>"))
    # The empty word is in every document, and so counts them.
    found = docs.select(F.explode(F.array_append(present, ""))).toDF("word")
    counts = defaultdict(int, found.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """The postings of each indexed word: a template, the offset, and its other postings' number."""
    index = defaultdict(list)
    for number, template in enumerate(templates):
        rarest = _sort_key_words_by_idf(template, idf)[:POSTINGS_PER_TEMPLATE]
        for offset, word in rarest:
            index[word].append(
                {"template": number, "offset": offset, "peers": len(rarest) - 1}
            )
    return dict(index)


def _sort_key_words_by_idf(
    template: LicenseTemplate, idf: Mapping[str, float]
) -> list[tuple[int, str]]:
    """Each (offset, word) of a template's key phrases, the rarest word first."""
    keys = [
        (offset, word) for offset, (word, is_key) in enumerate(template.words) if is_key
    ]
    return sorted(keys, key=lambda key: -idf[key[1]])


def _find_candidates(words: Column, index: Mapping[str, list[dict]]) -> Column:
    """Each (start, template) that all postings of the template vote for, in order."""
    postings = nested_literal(index, _POSTINGS_TYPE)

    def votes_at(at: Column) -> Column:
        return F.transform(
            postings[F.get(words, at)],
            lambda posting: F.struct(
                (at - posting.offset).alias("start"),
                posting.template.alias("template"),
                posting.peers.alias("peers"),
            ),
        )

    hits = F.array_remove(
        F.transform(
            words, lambda word, at: F.when(word.isin(*index), at).otherwise(-1)
        ),
        -1,
    )
    return evaluate_once(
        F.sort_array(F.flatten(F.transform(hits, votes_at))),
        lambda votes: F.filter(
            votes, lambda vote, at: F.get(votes, at + vote.peers) == vote
        ),
    )


def _score_candidates(
    words: Column, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    """The candidates with their scores, which are null where a key phrase is not in place."""
    catalogue = nested_literal(
        [_template_to_dict(template, idf) for template in templates], _TEMPLATES_TYPE
    )

    def verify(candidate: Column) -> Column:
        template = F.get(catalogue, candidate.template)
        missing = F.filter(
            template.words,
            lambda due, at: ~F.get(words, candidate.start + at).eqNullSafe(due.word),
        )
        lost = F.aggregate(missing, F.lit(0.0), lambda sum_, due: sum_ + due.idf)
        score = F.when(
            ~F.exists(missing, lambda due: due.is_key), 1 - lost / template.weight
        )
        return F.struct(
            F.greatest(candidate.start, F.lit(0)).alias("start"),
            template.label.alias("label"),
            template.is_base.alias("is_base"),
            score.alias("score"),
        )

    # Most texts have no template's rarest key word, and need not be looked up word by word.
    rarest = sorted(
        {_sort_key_words_by_idf(template, idf)[0][1] for template in templates}
    )
    may_match = F.arrays_overlap(words, nested_literal(rarest, "array<string>"))
    verified = F.transform(
        _find_candidates(words, build_rare_word_index(templates, idf)), verify
    )
    return F.when(may_match, verified).otherwise(F.array())


def _template_to_dict(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = [
        {"word": word, "is_key": is_key, "idf": idf[word]}
        for word, is_key in template.words
    ]
    weight = sum(word["idf"] for word in words)
    return {
        "label": template.label,
        "is_base": template.is_base,
        "weight": weight,
        "words": words,
    }


def _summarize_matches(words: Column, matches: Column) -> Column:
    def labels(found: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(found.label)), ",")

    base = F.filter(matches, lambda match: match.is_base)
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base.start).cast("long").alias("first_word"),
        F.array_max(base.start).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches.score), F.lit(0.0)).alias("score"),
        matches.alias("matches"),
    )
