"""Tests for token encoding, decoding and counting against tiktoken and SentencePiece."""

from __future__ import annotations

from itertools import chain, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forgesight.llm import pre_tokens
from forgesight.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, load_ranks
from forgesight.llm.merging import merge_pairs, resolve_vocabulary_path
from forgesight.llm.perfect_hash import PerfectHashTable
from forgesight.llm.queries import BYTE_RANKS_FILE, PIECE_MODEL_FILE
from forgesight.llm.token_counts import PieceCounter, count_tokens, load_model
from tests.llm import brute_force, corpora
from tests.support import values

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　'▁.!é1²漢😀",
    " ",
    "'s",
    "'ll",
    "the",
    "<s>",
    "\x00",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
)
EDGE_CASE_TEXTS = [
    "a" * 20_001,
    " " * 999 + "x",
    "ab" * 5_000,
    "<|endoftext|> </s> <0x41>",
    "end  ",
]


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    path = resolve_vocabulary_path(request.param)
    return load_ranks(path), brute_force.load_tiktoken_encoding(path)


@pytest.fixture(scope="module")
def classes():
    return pre_tokens.character_classes()


@pytest.fixture(scope="module")
def counters():
    path = resolve_vocabulary_path(PIECE_MODEL_FILE)
    return load_model(path), SentencePieceProcessor(model_file=path)


@given(st.sets(st.binary(max_size=4), min_size=1), st.binary(max_size=4))
def test_perfect_hash_is_minimal_and_handles_missing_keys(keys, probe_key):
    entries = {key: index for index, key in enumerate(keys)}
    table = PerfectHashTable(entries)
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))
    assert all(table.get(key) == entries.get(key) for key in [*keys, probe_key])


@given(
    st.text("abc"),
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 5)),
)
def test_heap_merge_matches_naive_bpe(piece, ranks):
    parts = list(piece)
    while any(a + b in ranks for a, b in pairwise(parts)):
        _, index = min(
            (ranks[a + b], n)
            for n, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        )
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    assert merge_pairs(piece, ranks) == parts


@settings(max_examples=200)
@given(texts=TEXTS_STRATEGY)
def test_token_ids_match_tiktoken_and_round_trip(encoders, texts):
    tokenizer, reference = encoders
    ids = tokenizer.encode(pa.array(["before", *texts], pa.binary())[1:])
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=500)
@given(st.lists(st.text("'strevmld1!  \n\xa0é", max_size=12)))
def test_pre_tokenization_matches_split_regex(classes, texts):
    pieces, offsets = pre_tokens.split(pa.array(texts, pa.binary()), classes)
    actual = [piece.decode() for piece in pieces.to_pylist()]
    expected = [regex.findall(brute_force.SPLIT_PATTERN, text) for text in texts]
    assert [actual[start:end] for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    ("kind", "pattern"),
    [
        (pre_tokens.LETTER, r"\p{L}"),
        (pre_tokens.NUMBER, r"\p{N}"),
        (pre_tokens.BLANK, r"\s"),
    ],
)
def test_character_classes_match_tiktoken(classes, kind, pattern):
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "x", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = bytes(reference.encode_ordinary(all_chars)).decode()
    assert [c for c in all_chars if classes[ord(c)] == kind] == list(expected)


@settings(max_examples=200)
@given(texts=TEXTS_STRATEGY)
def test_token_counts_match_sentencepiece(counters, texts):
    counter, reference = counters
    expected = [len(reference.encode(text)) for text in texts]
    assert counter.count(pa.array(texts, pa.binary())).tolist() == expected


def test_piece_unreachable_by_merges_is_not_counted_as_one_token():
    counter = PieceCounter(
        {"a": -9, "b": -9, "c": -9, "ab": -1, "cab": -2, "bca": -3}, False
    )
    assert set(counter.whole_tokens.to_pylist()) == {b"a", b"b", b"c", b"ab", b"cab"}
    assert counter.count(pa.array([b"cab", b"bca", "é".encode()])).tolist() == [1, 3, 2]


def test_rejects_invalid_vocabularies_and_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="256 single bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="into the next"):
        PieceCounter({"of the": 0})
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path(BYTE_RANKS_FILE)


def test_edge_case_rows_round_trip(spark, encoders):
    (tokenizer, reference), records = (
        encoders,
        corpora.make_documents(EDGE_CASE_TEXTS) + corpora.make_edge_case_documents(),
    )
    encoded_df = encode_texts(
        corpora.add_conflicting_columns(corpora.create_df(spark, records)), tokenizer
    )
    added_columns = ["token_ids", "n_tokens", "decoded"]
    for row in corpora.verify_and_align_rows(
        decode_ids(encoded_df, tokenizer), records, added_columns
    ):
        ids = reference.encode_ordinary(row["text"] or "")
        assert list(map(row.get, added_columns)) == [
            ids,
            len(ids),
            (row["text"] or "").encode(),
        ]


def test_unknown_ids_and_invalid_utf8_become_replacement_characters(spark, encoders):
    tokenizer, reference = encoders
    ids_df = spark.createDataFrame(
        pa.table({"token_ids": [None, [], [-1, None, 10**12]]})
    )
    assert values(decode_ids(ids_df, tokenizer), "decoded") == [
        b"",
        b"",
        "���".encode(),
    ]
    # The invalid UTF-8 is synthetic test data.
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a \xff").cast("string").alias("text")
    )
    encoded_df = encode_texts(invalid_utf8_df, tokenizer).select("token_ids")
    assert values(encoded_df, "token_ids") == [reference.encode_ordinary("a �")]


def test_count_tokens_handles_edge_cases_and_limit_is_inclusive(spark, counters):
    (counter, reference), records = (
        counters,
        corpora.make_documents(EDGE_CASE_TEXTS) + corpora.make_edge_case_documents(),
    )
    counts_df = count_tokens(
        corpora.add_conflicting_columns(corpora.create_df(spark, records)),
        counter,
        limit=1,
    )
    added_columns = ["n_bytes", "n_tokens", "over_limit"]
    for row in corpora.verify_and_align_rows(counts_df, records, added_columns):
        text = row["text"] or ""
        count = len(reference.encode(text))
        assert list(map(row.get, added_columns)) == [
            len(text.encode()),
            count,
            count > 1,
        ]
