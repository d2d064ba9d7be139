"""Tests for quality counts against brute force, and filter decisions on injected junk and held-out labels."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgesight.llm.quality import apply_quality_rules, fit_references
from forgesight.llm.queries import read_table
from forgesight.llm.text_statistics import (
    TextBatch,
    expected_sampling_divergence,
    jensen_shannon_distance,
)
from tests.llm import brute_force, corpora
from tests.support import collect_rows, values

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ADDED_COLUMNS = [
    *COUNT_COLUMNS,
    "kept",
    "reason",
    "character_distance",
    "word_distance",
]


def generate_suffixed_text(rng: Random, suffix: str, n_words: int = 200) -> str:
    """Generate synthetic text with a suffix on every word, so each suffix has its own vocabulary."""
    return " ".join(
        word + suffix for word in corpora.generate_text(rng, n_words).split()
    )


def generate_keyword_spam(rng: Random, separator: str = " ") -> str:
    """Generate synthetic spam from random five-letter keywords."""
    return separator.join("".join(rng.choices("tdlmaeiou", k=5)) for _ in range(200))


def assert_filter_decisions(spark, cases: list[tuple[str | None, str, bool]]) -> None:
    """Fit references on (language, text, expected `kept`) cases and check each filter decision."""
    records = [
        {"doc_id": n, "lang": lang, "text": text}
        for n, (lang, text, _) in enumerate(cases)
    ]
    docs_df = corpora.create_df(spark, records)
    scored_df = apply_quality_rules(docs_df, fit_references(docs_df))
    expected = [(n, kept) for n, (_, _, kept) in enumerate(cases)]
    assert sorted(values(scored_df, "doc_id", "kept")) == expected


@given(st.lists(st.text("aab  \n\r\x1c\xa0é", max_size=60)))
def test_repetition_is_counted_per_text(texts):
    batch = TextBatch(pa.array(texts, pa.binary()))
    actual = zip(batch.n_words, batch.duplicate_lines(), batch.repeated_words())
    expected = map(brute_force.base_counts, texts)
    assert list(actual) == [
        (e["n_words"], e["n_dup_lines"], e["n_repeat_words"]) for e in expected
    ]


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [1, 1], [0, 9]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 0.5579, 1], abs=1e-4)


def test_expected_sampling_divergence_matches_simulation():
    reference = np.array([0.5, 0.2, 0.2, 0.1])
    counts = np.random.default_rng(0).multinomial(200, reference, size=5_000)
    observed = np.mean(jensen_shannon_distance(counts, reference) ** 2)
    assert expected_sampling_divergence(counts)[0] == pytest.approx(observed, rel=0.05)


def test_rejects_each_junk_type_with_expected_reason(spark, large_inputs):
    rng = Random(9)

    def generate_clean_text(n_words: int = 300) -> str:
        return corpora.generate_text(rng, n_words)

    # The junk documents are synthetic.
    keywords = " ".join("".join(rng.choices("tdlmaeiou", k=4)) for _ in range(300))
    distinct_words = generate_clean_text(2_000).split()
    distinct_words = " ".join(list(dict.fromkeys(distinct_words))[:50])
    expected_reasons = {
        generate_clean_text().upper(): "characters",
        generate_clean_text().replace(" ", "$$$ "): "characters",
        keywords: "words",
        generate_clean_text(49): "short",
        generate_clean_text(50): None,
        f"{distinct_words} {'ta ' * 51}": "repetitive",
        f"{generate_clean_text(10)}\n" * 20: "repetitive",
        **{generate_clean_text(rng.randrange(60, 500)): None for _ in range(60)},
    }
    unknown_language = {"doc_id": 500, "text": keywords, "lang": "rare"}
    records = [
        *corpora.make_documents(expected_reasons),
        unknown_language,
        *corpora.make_edge_case_documents(),
    ]
    docs_df = corpora.add_conflicting_columns(corpora.create_df(spark, records))
    references_df = fit_references(docs_df)
    assert [reference.language for reference in references_df.collect()] == ["xx"]

    rows = corpora.verify_and_align_rows(
        apply_quality_rules(docs_df, references_df), records, ADDED_COLUMNS
    )
    assert [row["reason"] for row in rows[: len(expected_reasons) + 1]] == [
        *expected_reasons.values(),
        None,
    ]
    for row in rows:
        assert {name: row[name] for name in COUNT_COLUMNS} == brute_force.base_counts(
            row["text"]
        )
        assert row["kept"] == (row["reason"] is None)
        assert (row["word_distance"] is None) == (row["n_words"] < 50)
    assert all(
        row["kept"] != row["base_failed"] for row in rows[len(expected_reasons) :]
    )


def test_only_base_rules_apply_without_references(spark):
    docs_df = corpora.create_df(
        spark,
        corpora.make_documents([corpora.generate_text(Random(1), 80).upper(), "few"]),
    )
    scored_df = apply_quality_rules(docs_df, fit_references(docs_df))
    assert values(scored_df, "doc_id", "kept", "word_distance") == [
        (0, True, None),
        (1, False, None),
    ]


def test_filter_decisions_agree_with_held_out_labels(spark, sample_dir):
    docs_df = read_table(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    references_df = fit_references(docs_df.join(labels_df, "doc_id", "left_anti"))
    scored_df = apply_quality_rules(docs_df.join(labels_df, "doc_id"), references_df)
    rows = collect_rows(scored_df.filter("NOT base_failed").select("quality", "kept"))
    assert np.mean([row["kept"] for row in rows if row["quality"]]) >= 0.99
    assert np.mean([row["kept"] for row in rows if not row["quality"]]) <= 0.2


def test_rejects_sample_keyword_lists_despite_missing_language_labels(spark, samples):
    docs_df, labels_df = (
        read_table(spark, str(samples / "odd"), t) for t in ("documents", "labels")
    )
    rows = collect_rows(
        apply_quality_rules(docs_df, fit_references(docs_df)).filter("NOT base_failed")
    )
    keyword_lists = [
        row for row in rows if row["text"].count(" | ") > row["n_words"] / 20
    ]
    assert [row["kept"] for row in keyword_lists] == [False] * 27
    quality_by_id = dict(
        values(labels_df.dropna(subset=["doc_id", "quality"]), "doc_id", "quality")
    )
    assert all(
        row["kept"] == quality_by_id[row["doc_id"]]
        for row in rows
        if row["doc_id"] in quality_by_id
    )


def test_spam_is_not_accepted_by_another_language_reference(spark):
    rng = Random(3)
    cases = [
        (lang, generate_suffixed_text(rng, lang), True)
        for lang in "bcdf"
        for _ in range(15)
    ]
    cases += [
        (None, generate_suffixed_text(rng, suffix), True) for suffix in "bcdfbcdfbc"
    ]
    cases += [(lang, generate_keyword_spam(rng), False) for lang in ("b", "c", None)]
    # A label with no frequent words is treated as a language, but only for its own documents.
    cases += [("tags", generate_keyword_spam(rng), True) for _ in range(10)]
    cases += [("menus", generate_keyword_spam(rng, " / "), False) for _ in range(10)]
    cases += [
        ("rare", generate_suffixed_text(rng, "z"), True),
        ("rare", generate_keyword_spam(rng, " - "), False),
    ]
    assert_filter_decisions(spark, cases)


def test_keeps_clean_text_with_wrong_language_label(spark):
    rng = Random(5)
    clean_cases = [
        (lang, generate_suffixed_text(rng, lang), True)
        for lang in "bc"
        for _ in range(15)
    ]
    spam_case = (
        "b",
        f"{generate_keyword_spam(rng)} {generate_suffixed_text(rng, 'c', 5)}",
        False,
    )
    assert_filter_decisions(
        spark, [*clean_cases, ("b", generate_suffixed_text(rng, "c"), True), spam_case]
    )


def test_corpus_without_language_labels_is_used_as_reference(spark):
    rng = Random(4)
    clean_cases = [(None, generate_suffixed_text(rng, ""), True) for _ in range(10)]
    assert_filter_decisions(
        spark, [*clean_cases, ("", generate_keyword_spam(rng), False)]
    )


def test_fits_reference_for_each_of_many_languages(spark, large_inputs):
    rng = Random(6)
    languages = [f"l{i:03d}" for i in range(260)]
    clean_cases = [
        (lang, generate_suffixed_text(rng, ""), True)
        for lang in languages
        for _ in range(10)
    ]
    spam_cases = [
        (lang, generate_keyword_spam(rng), False) for lang in [*languages, None]
    ]
    assert_filter_decisions(
        spark,
        [*clean_cases, *spam_cases, (None, generate_suffixed_text(rng, ""), True)],
    )
