"""Pipeline tests on a corpus with injected junk, duplicates and repeated passages, and on empty input."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from forgesight.llm.merging import resolve_vocabulary_path
from forgesight.llm.queries import BYTE_RANKS_FILE
from tests.llm import brute_force, corpora
from tests.support import collect_rows, values

PASSAGE = corpora.generate_text(Random(14), 150)
JUNK, COPY, QUOTING = 60, 61, (62, 63)


@pytest.fixture(scope="module")
def records():
    # The junk and duplicate documents are synthetic.
    rng = Random(15)
    texts = [corpora.generate_text(rng, rng.randrange(200, 400)) for _ in range(JUNK)]
    texts += [corpora.generate_text(rng, 200).upper(), texts[0].replace(" ", "\n")]
    texts += [
        f"{corpora.generate_text(rng, 300)} {PASSAGE} {corpora.generate_text(rng, 300)}"
        for _ in QUOTING
    ]
    return corpora.make_documents(texts) + corpora.make_edge_case_documents()


def test_each_stage_transforms_previous_stage_output(
    spark, records, tmp_path, monkeypatch
):
    def capture_input(stage):
        def wrapper(session, docs_df, sf_dir):
            assert docs_df.columns == [
                *corpora.DOCUMENT_SCHEMA.names,
                *corpora.CONFLICTING_COLUMNS,
            ]
            stage_inputs.append(collect_rows(docs_df))
            return stage(session, docs_df, sf_dir)

        return wrapper

    stage_inputs = []
    docs_df = corpora.add_conflicting_columns(corpora.create_df(spark, records))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    _, filtered, deduplicated, trimmed, mixed = stage_inputs
    assert all(
        row[name] == "own" for row in mixed for name in corpora.CONFLICTING_COLUMNS
    )

    assert values(filtered, "doc_id") == [
        None,
        None,
        -7,
        -7,
        -5,
        -5,
        *range(JUNK),
        COPY,
        *QUOTING,
    ]
    assert values(deduplicated, "doc_id") == [
        None,
        None,
        -7,
        -5,
        -5,
        *range(JUNK),
        *QUOTING,
    ]

    changed = set(values(trimmed, "doc_id", "text")) - set(
        values(deduplicated, "doc_id", "text")
    )
    assert len(trimmed) == len(deduplicated) and sorted(dict(changed)) == list(QUOTING)
    assert not any(PASSAGE[:50] in text or len(text) < 1_500 for _, text in changed)
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)

    copy_counts = Counter(values(mixed, "doc_id", "text"))
    assert (
        copy_counts.keys() < set(values(trimmed, "doc_id", "text"))
        and max(copy_counts.values()) == 3
    )

    tokenizer = brute_force.load_tiktoken_encoding(
        resolve_vocabulary_path(BYTE_RANKS_FILE)
    )
    assert (
        Counter((row["doc_id"], tokenizer.decode(row["token_ids"])) for row in encoded)
        == copy_counts
    )
    assert all(row["is_lossless"] for row in encoded)


@pytest.mark.parametrize(
    ("stage", "null_texts"),
    [
        (corpus_pipeline.drop_near_duplicates, 1),
        (corpus_pipeline.cut_repeated_passages, 2),
        (corpus_pipeline.mix_sources, 0),
    ],
)
def test_downstream_stage_handles_unfiltered_rows(spark, stage, null_texts):
    docs_df = corpora.add_conflicting_columns(
        corpora.create_df(spark, corpora.make_edge_case_documents())
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert values(result_df, "text").count(None) == null_texts


def test_removes_repeated_passages_of_at_least_400_bytes_or_51_words(spark):
    # The passages are synthetic.
    long = " ".join(f"a{n}" for n in range(51))
    short = " ".join(f"b{n}" for n in range(50))
    hex_string = Random(16).randbytes(200).hex()
    assert len(long) < 400
    expected = {
        f"one {long} two": "one two",
        f"three {long} four": "three four",
        long.replace(" ", "\n"): "",
        f"five {short} six": f"five {short} six",
        f"seven {short} eight": f"seven {short} eight",
        f"({hex_string})": "()",
        f"[{hex_string}]": "[]",
    }
    docs_df = corpora.create_df(spark, corpora.make_documents(expected))
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert values(trimmed_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected.values())
    ]


def test_token_encoding_is_lossless_for_edge_case_rows(spark):
    docs_df = corpora.add_conflicting_columns(
        corpora.create_df(spark, corpora.make_edge_case_documents())
    )
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, "")
    assert values(encoded_df, "is_lossless") == [True] * len(
        corpora.make_edge_case_documents()
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    corpora.create_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
