"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_rows, values

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = """
    _input_0 _slice a.b bucket cell copies copy has_text id index kept kept_text key_id key_text
    labels least lot n_bytes N_WORDS n_tokens node results row rows score shard size slot spans
    target weight x`y
""".split()
_VOCABULARY = [
    a + b + c for c in ("", "n", "ré", "st") for b in "aeiou" for a in "tdlmkbsvgp"
]
_CUMULATIVE_WORD_WEIGHTS = list(
    accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1))
)


def generate_text(rng: Random, n_words: int) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    return " ".join(
        rng.choices(_VOCABULARY, cum_weights=_CUMULATIVE_WORD_WEIGHTS, k=n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int = 1) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(texts: Iterable[str | None], start_id: int = 0) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "xx", "source": f"s{doc_id % 3}"}
        for doc_id, text in enumerate(texts, start_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, blank and very long texts, and duplicate IDs and rows."""
    rng = Random(99)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "two\vWORDS",
        "\x00 \x1c\x85\xa0 😀 İK",
        generate_text(rng, 60_000),
    ]
    duplicate = {
        "doc_id": -7,
        "text": generate_text(rng, 150),
        "lang": "xx",
        "source": "",
    }
    return [
        *make_documents(texts, 10**12),
        *({"doc_id": None, "text": generate_text(rng, 150)} for _ in range(2)),
        *(
            {"doc_id": -5, "text": generate_text(rng, 150), "lang": "rare"}
            for _ in range(2)
        ),
        {},
        duplicate,
        duplicate,
    ]


def create_df(
    spark: SparkSession, records: Sequence[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(records), schema))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def verify_and_align_rows(
    result_df: DataFrame, records: Sequence[dict], added_columns: Sequence[str]
) -> list[dict]:
    """Assert that input rows and columns are preserved, then return the result rows in input order.

    The input must have been built with `add_conflicting_columns`.
    """
    rows = collect_rows(result_df)
    key_columns = ("doc_id", "text", "lang", "source")
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert result_df.columns == [
        *DOCUMENT_SCHEMA.names,
        *passthrough_columns,
        *added_columns,
    ]
    assert all(row[name] == "own" for row in rows for name in passthrough_columns)
    expected_rows = [dict.fromkeys(key_columns) | record for record in records]
    assert values(rows, *key_columns) == values(expected_rows, *key_columns)

    rows_by_key = {}
    for row in rows:
        rows_by_key.setdefault(tuple(map(row.get, key_columns)), []).append(row)
    return [
        rows_by_key[tuple(map(record.get, key_columns))].pop() for record in records
    ]
