"""Tests for substring deduplication against a brute-force count of every word window."""

from __future__ import annotations

from random import Random

import pytest

from forgesight.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    AnchorScheme,
    remove_repeated_words,
)
from tests.llm import brute_force, corpora

ADDED_COLUMNS = ["n_words", "n_removed", "removed_spans", "kept_text"]


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 5, 12, 35, 50, 120])
def test_duplicate_windows_share_anchor_at_any_offset(window):
    scheme = AnchorScheme.for_window(window)
    passage = [f"w{n}" for n in range(window)]

    def get_anchor_hashes(filler: str, offset: int) -> set[int]:
        return set(scheme.hash_anchors(" ".join([filler] * offset + passage).encode()))

    left_anchors, right_anchors = (
        [get_anchor_hashes(filler, n) for n in range(scheme.period)] for filler in "ab"
    )
    assert all(left & right for left in left_anchors for right in right_anchors)


@pytest.mark.parametrize("window", [35, 3])
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, scratch, large_inputs, window
):
    rng = Random(1)

    def pad_with_random_text(passage: str) -> str:
        return " ".join(
            [
                corpora.generate_text(rng, rng.randrange(30)),
                passage,
                f"end{rng.random()}",
            ]
        )

    boundary_passages = [corpora.generate_text(rng, window - n % 2) for n in range(40)]
    frequent_passage = corpora.generate_text(rng, 90)
    texts = [
        *(
            pad_with_random_text(f"start{rng.random()} {passage}")
            for passage in boundary_passages * 2
        ),
        *(
            pad_with_random_text(
                corpora.apply_random_edits(rng, frequent_passage, rng.randrange(3))
            )
            for _ in range(200)
        ),
        frequent_passage.replace(" ", " \n\t"),
        frequent_passage.upper(),
        "again " * (window + 1),
        "once " * window,
    ]
    records = corpora.make_documents(texts) + corpora.make_edge_case_documents()
    docs_df = corpora.add_conflicting_columns(corpora.create_df(spark, records))
    result = corpora.verify_and_align_rows(
        remove_repeated_words(docs_df, scratch, window), records, ADDED_COLUMNS
    )

    tokenized_docs = [
        tuple(brute_force.words(record.get("text"))) for record in records
    ]
    for row, words, spans in zip(
        result, tokenized_docs, brute_force.removed_spans(tokenized_docs, window)
    ):
        remaining_words = brute_force.remove_spans(words, spans)
        assert [tuple(span.values()) for span in row["removed_spans"]] == spans
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(remaining_words),
        )
        assert tuple(brute_force.words(row["kept_text"])) == remaining_words
        assert spans or row["kept_text"] == (row["text"] or "")


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="at least one word"):
        AnchorScheme.for_window(0)
