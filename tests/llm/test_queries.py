"""Tests for each query on the sample tables, against brute force or SQL, and on empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from forgesight.llm import __main__ as command
from forgesight.llm import queries
from forgesight.llm.license_templates import STANDARD_TEMPLATES
from forgesight.llm.merging import resolve_vocabulary_path
from forgesight.llm.queries_sql import SUBSTRING_DEDUP_SQL
from tests.llm import brute_force
from tests.llm.test_mixing import assert_valid_mixture
from tests.llm.test_sharding import assert_balanced
from tests.support import assert_same_rows, collect_rows, values

EXPECTED_SCHEMAS = {
    queries.suffix_array_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint,"
    " kept_sha256 string",
    queries.balanced_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int,"
    " slot bigint, grown_shard int",
    queries.simhash_near_dedup: "doc_id bigint, fingerprint string, component_id bigint,"
    " kept boolean",
    queries.embedding_near_dedup: "vec_id bigint, n_links bigint, component_id bigint,"
    " kept boolean",
    queries.substring_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.source_mixture: "doc_id bigint, size bigint, source_size bigint, target double,"
    " taken bigint, copies bigint",
    queries.quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, reason string,"
    " character_distance double, word_distance double",
    queries.license_scan: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint,"
    " last_word bigint, base_labels string, labels string, score double",
    queries.byte_bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string,"
    " decoded_sha256 string",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
}


@pytest.fixture(scope="module")
def tables(samples):
    names = ("documents", "embeddings")
    return {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet") for name in names
    }


@pytest.fixture(scope="module")
def outcomes(spark, samples, tables, tmp_path_factory):
    """Yield futures for each query's DataFrame and collected rows on the sample and empty inputs.

    The calls spend most of their time waiting, so they run concurrently.
    """
    input_dirs = {
        "sample": samples / "sf0.001",
        "empty": tmp_path_factory.mktemp("empty"),
    }
    for name, table in tables.items():
        pq.write_table(table.slice(0, 0), input_dirs["empty"] / f"{name}.parquet")

    def run_query(query, input_dir):
        result_df = query(spark, str(input_dir))
        return result_df, collect_rows(
            result_df.toArrow().sort_by(result_df.columns[0])
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (query, name): pool.submit(run_query, query, input_dir)
            for query in EXPECTED_SCHEMAS
            for name, input_dir in input_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def result(outcomes, tables):
    """Return a function that joins a query's sample output to the input documents."""
    docs = collect_rows(tables["documents"].sort_by("doc_id"))

    def join_with_documents(query) -> list[dict]:
        rows = outcomes[query, "sample"].result()[1]
        assert values(rows, "doc_id") == values(docs, "doc_id")
        return [doc | row for doc, row in zip(docs, rows)]

    return join_with_documents


@pytest.mark.parametrize("folder", ["sample", "empty"])
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_for_sample_and_empty_input(
    outcomes, query, folder
):
    result_df, rows = outcomes[query, folder].result()
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert bool(rows) == (folder == "sample")


@pytest.mark.parametrize(
    "query", [queries.license_scan, queries.source_mixture, queries.balanced_shards]
)
def test_query_plan_has_no_python_udfs_or_cartesian_products(outcomes, query, capsys):
    outcomes[query, "sample"].result()[0].explain()
    assert not re.search("Python|InPandas|InArrow|Cartesian", capsys.readouterr().out)


def test_license_scan(result):
    for row in result(queries.license_scan):
        n_words, matches = brute_force.find_license_matches(
            row["text"], STANDARD_TEMPLATES
        )
        labels = ",".join(sorted({label for _, label, _ in matches}))
        assert (row["n_words"], row["labels"]) == (n_words, labels)


def test_embedding_near_dedup(outcomes, tables):
    vectors = tables["embeddings"].sort_by("vec_id")
    adjacency = brute_force.build_cosine_adjacency(
        vectors["embedding"].to_pylist(), 0.95
    )
    component_ids = brute_force.find_connected_components(
        vectors["vec_id"].to_pylist(), adjacency
    )
    rows = outcomes[queries.embedding_near_dedup, "sample"].result()[1]
    assert [(row["n_links"], row["component_id"]) for row in rows] == list(
        zip(sum(adjacency), component_ids)
    )


def test_substring_dedup(outcomes, tables):
    with duckdb.connect() as conn:
        conn.register("documents", tables["documents"])
        expected = conn.sql(SUBSTRING_DEDUP_SQL).to_arrow_table()
    assert any(values(expected, "n_removed"))
    assert_same_rows(outcomes[queries.substring_dedup, "sample"].result()[1], expected)


def test_simhash_near_dedup(result):
    rows = result(queries.simhash_near_dedup)
    fingerprints = [brute_force.simhash(row["text"]) for row in rows]
    adjacency = brute_force.build_hamming_adjacency(fingerprints, 3)
    assert [int(row["fingerprint"], 16) for row in rows] == fingerprints
    component_ids = brute_force.find_connected_components(
        values(rows, "doc_id"), adjacency
    )
    assert [row["component_id"] for row in rows] == component_ids


def test_quality_rules(result):
    for row in result(queries.quality_rules):
        assert brute_force.base_counts(row["text"]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_suffix_array_dedup(result):
    rows = result(queries.suffix_array_dedup)
    encoded_texts = [row["text"].encode() for row in rows]
    for row, text_bytes, spans in zip(
        rows, encoded_texts, brute_force.removed_spans(encoded_texts, 400)
    ):
        deduplicated = brute_force.remove_spans(text_bytes, spans)
        assert (row["n_spans"], row["kept_sha256"]) == (
            len(spans),
            brute_force.sha256_hex(deduplicated),
        )


def test_byte_bpe_round_trip(result):
    tokenizer = brute_force.load_tiktoken_encoding(
        resolve_vocabulary_path(queries.BYTE_RANKS_FILE)
    )
    for row in result(queries.byte_bpe_round_trip):
        token_ids = " ".join(map(str, tokenizer.encode_ordinary(row["text"])))
        assert row["ids_sha256"] == brute_force.sha256_hex(token_ids)
        assert row["decoded_sha256"] == brute_force.sha256_hex(row["text"])


def test_source_mixture(result):
    assert_valid_mixture(result(queries.source_mixture))


def test_token_counts(result):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_MODEL_FILE)
    )
    for row in result(queries.token_counts):
        n_tokens = len(tokenizer.encode(row["text"]))
        assert (row["n_tokens"], row["over_limit"]) == (n_tokens, n_tokens > 4096)


def test_balanced_shards(result):
    rows = result(queries.balanced_shards)
    assert_balanced(rows, 24)
    assert all(row["text_crc32"] == crc32(row["text"].encode()) for row in rows)


def test_cli_writes_complete_report(spark, samples, outcomes, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "get_session", lambda: spark)
    command.main(["token_counts", str(samples / "sf0.001"), str(tmp_path / "report")])
    expected = outcomes[queries.token_counts, "sample"].result()[1]
    assert_same_rows(pq.read_table(tmp_path / "report"), expected)
