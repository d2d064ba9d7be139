"""Tests for license matching against a brute-force scan. All license notices are synthetic."""

from __future__ import annotations

import math
import re
from random import Random

import pytest

from forgesight.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from forgesight.llm.licenses import (
    inverse_document_frequencies,
    tokenize_license_text,
    build_rare_word_index,
    scan_licenses,
)
from tests.llm import brute_force, corpora
from tests.support import values

SUMMARY_COLUMNS = [
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
]


def test_indexed_scan_matches_brute_force(spark):
    rng = Random(10)
    wordings = [template.wording for template in STANDARD_TEMPLATES]
    fragments = [
        *wordings,
        *(wording[: len(wording) // 2] for wording in wordings),
        "cc",
        "license",
    ]
    texts = [
        *wordings,
        *(" ".join(rng.choices(fragments, k=6)) for _ in range(40)),
        "MIT\n\tLICENSE, (cc)-BY cc cc by; Apache_License",
        "submit license, mit licensed, émit license, mit\xa0license, MİT license, ccby",
    ]
    records = corpora.make_documents(texts) + corpora.make_edge_case_documents()
    scanned_df = scan_licenses(
        corpora.add_conflicting_columns(corpora.create_df(spark, records)), min_score=0
    )
    for row in corpora.verify_and_align_rows(
        scanned_df, records, [*SUMMARY_COLUMNS, "score", "matches"]
    ):
        n_words, matches = brute_force.find_license_matches(
            row["text"], STANDARD_TEMPLATES
        )
        starts = [start for start, _, is_base in matches if is_base]
        assert values(row["matches"], "start", "label", "is_base") == matches
        assert list(map(row.get, SUMMARY_COLUMNS)) == [
            n_words,
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted({label for _, label, is_base in matches if is_base})),
            ",".join(sorted({label for _, label, _ in matches})),
        ]
        assert (0 < row["score"] <= 1) if matches else row["score"] == 0


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    template = LicenseTemplate(
        "own", "you may [keep this work] under the [fair terms] below"
    )
    texts = [
        "You may KEEP this work under the fair terms below.",
        "You can keep this work under the fair terms below.",
        "You may keep this work under the foul terms below.",
        "You may keep this work under the very fair terms below.",
        "You may \N{KELVIN SIGN}eep this work under the fair terms below.",
    ]
    scanned_df = scan_licenses(
        corpora.create_df(spark, corpora.make_documents(texts)), [template]
    )
    exact_score, partial_score, *rejected_scores = [
        score for _, score in values(scanned_df, "doc_id", "score")
    ]
    assert exact_score == 1 and 0.8 < partial_score < 1 and rejected_scores == [0, 0, 0]


def test_indexes_rarest_keywords_in_corpus(spark):
    docs_df = corpora.create_df(
        spark, corpora.make_documents(["general public", "public public", "gnu", None])
    )
    templates = [LicenseTemplate("gpl", "the [GNU General Public License]")]
    idf = inverse_document_frequencies(
        docs_df, tokenize_license_text("text"), templates
    )
    assert idf["public"] < idf["gnu"] == idf["general"] < idf["license"]
    index = build_rare_word_index(templates, idf)
    assert {word: index[word][0]["offset"] for word in index} == {
        "license": 4,
        "gnu": 1,
    }


def test_tokenizer_splits_only_on_non_alphanumeric_ascii(spark):
    characters = [
        *map(chr, range(0x250)),
        "\N{KELVIN SIGN}",
        "\N{IDEOGRAPHIC SPACE}",
        "😀",
    ]
    docs_df = corpora.create_df(
        spark, corpora.make_documents(f"{c}a{c}{c}b{c}" for c in characters)
    )
    tokenized_df = docs_df.select(
        "doc_id", tokenize_license_text("text").alias("words")
    )
    for character, (_, words) in zip(
        characters, values(tokenized_df, "doc_id", "words"), strict=True
    ):
        if character.isascii() and not character.isalnum():
            assert words == ["a", "b"]
        else:
            assert [word.isascii() for word in words] == [character.isascii()]


def test_tokenizer_regex_has_no_character_ranges(spark, capsys):
    scan_licenses(
        corpora.create_df(spark, corpora.make_documents(["MIT License"]))
    ).explain()
    (separators,) = re.findall(
        r"regexp_extract_all\(.*?\[\^(.*?)\]\+", capsys.readouterr().out
    )
    assert "-" not in separators


def test_index_lookup_skips_texts_without_a_rarest_keyword(spark, capsys):
    texts = [
        "fair",
        "fair play",
        "terms fair",
        "fair terms",
        "open use",
        "use",
        "",
        None,
    ]
    templates = [
        LicenseTemplate("a", "[fair terms]"),
        LicenseTemplate("b", "[open use] only"),
    ]
    scanned_df = scan_licenses(
        corpora.create_df(spark, corpora.make_documents(texts)), templates
    )
    scanned_df.explain()
    assert re.search(
        r"WHEN arrays_overlap\([^,]+, \[open,terms\]\)", capsys.readouterr().out
    )
    labels = [label for _, label in values(scanned_df, "doc_id", "labels")]
    assert labels == ["", "", "", "a", "b", "", "", ""]
    assert (
        values(scanned_df.filter("labels = ''").selectExpr("size(matches) n"), "n")
        == [0] * 6
    )


def test_non_ascii_capitals_that_lowercase_to_ascii_are_replaced_only_when_present(
    spark, capsys
):
    texts = ["KIT", "KİT", "\N{KELVIN SIGN}IT", "\N{KELVIN SIGN}İT KIT", "", None]
    docs_df = corpora.create_df(spark, corpora.make_documents(texts)).repartition(2)
    tokenized_df = docs_df.select(
        "doc_id", tokenize_license_text("text").alias("words")
    )
    tokenized_df.explain()
    assert re.search(r"WHEN \(Contains.* THEN replace", capsys.readouterr().out)
    words = [words for _, words in values(tokenized_df, "doc_id", "words")]
    assert words == [["kit"], ["k�t"], ["�it"], ["��t", "kit"], [], []]


def test_idf_counts_null_empty_and_duplicate_rows_as_documents(spark):
    duplicate = {"doc_id": 1, "text": "Fair terms, fair."}
    records = [
        duplicate,
        duplicate,
        {"doc_id": 1, "text": ""},
        {"doc_id": 2},
        {"text": "apply"},
    ]
    docs_df = corpora.create_df(spark, records)
    template = LicenseTemplate("own", "[fair terms] apply")
    keyword_idf = 1 + math.log(6 / 3)
    other_idf = 1 + math.log(6 / 2)
    expected_match = (
        3,
        1,
        "own",
        pytest.approx(2 * keyword_idf / (2 * keyword_idf + other_idf)),
    )
    actual = values(
        scan_licenses(docs_df, [template]), "n_words", "doc_id", "labels", "score"
    )
    assert actual == [
        (0, 1, "", 0),
        (0, 2, "", 0),
        (1, None, "", 0),
        expected_match,
        expected_match,
    ]


@pytest.mark.parametrize("wording", ["no key phrase", "[licence générale]"])
def test_rejects_invalid_templates(wording):
    with pytest.raises(ValueError, match="ASCII and have a key phrase"):
        LicenseTemplate("own", wording)
