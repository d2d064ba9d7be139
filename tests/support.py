"""Helpers for building test tables and comparing results. Timestamps are naive UTC."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forgesight.schemas import BASE_TABLES, LANDED_TABLES, SCHEMAS

AS_OF = datetime(2024, 2, 1)
INPUT_TABLES = (*BASE_TABLES, *LANDED_TABLES)
# Disable automatic broadcast joins and partition coalescing so Spark plans as for large inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def hours_from_as_of(offset: float) -> datetime:
    """Return `AS_OF` shifted by `offset` hours."""
    return AS_OF + timedelta(hours=offset)


def days(offset: float) -> datetime:
    return AS_OF + timedelta(days=offset)


def create_df(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    schema = SCHEMAS[name]
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def append_landing_file(
    landing_dir: Path | str, name: str, records: Iterable[dict]
) -> None:
    """Add a Parquet file to a table's directory, with a later mtime than the existing files."""
    table_dir = Path(landing_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{part_number}.parquet"
    schema = to_arrow_schema(SCHEMAS[name], timestamp_utc=False)
    pq.write_table(pa.Table.from_pylist(list(records), schema), file_path)
    landed_at = AS_OF.timestamp() + part_number
    os.utime(file_path, (landed_at, landed_at))


def write_input_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables. Any table missing from `tables` is written empty."""
    for name in INPUT_TABLES:
        append_landing_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Collect a result as a list of dicts, converting timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [
        {name: _to_naive_utc(value) for name, value in row.items()} for row in result
    ]


def values(result, *columns: str) -> list:
    """Return the selected columns as sorted tuples, or as plain values for a single column."""
    sorted_rows = sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_row_sort_key,
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def index_by_key(result, key: str) -> dict:
    """Index rows by a key column, asserting that the key is unique."""
    rows = collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is repeated"
    return rows_by_key


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-11 tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert (
        actual[0].keys() == expected[0].keys()
    ), f"{list(actual[0])} for {list(expected[0])}"
    sort_columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )
    sorted_results = (values(rows, *sort_columns) for rows in (actual, expected))
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{sort_columns}: {actual_row} instead of {expected_row}"


def make_repo_row(repository_id: int, **overrides) -> dict:
    """Build a row for the `repositories` table."""
    return {
        "id": repository_id,
        "name": f"r{repository_id}",
        "full_name": f"o/r{repository_id}",
        **overrides,
    }


def make_repo_payload(repository_id: int, **overrides) -> dict:
    """Build a valid repository API payload."""
    counts = {
        "stargazers_count": 1,
        "forks_count": 2,
        "watchers_count": 3,
        "open_issues_count": 4,
    }
    return {
        **make_repo_row(repository_id),
        **counts,
        "language": "Go",
        "created_at": None,
        **overrides,
    }


def make_commit_item(
    sha: str, date: datetime | None = None, author: str = "ann"
) -> dict:
    return {
        "sha": sha,
        "commit": {"author": {"name": author, "date": format_api_timestamp(date)}},
    }


def make_issue_or_pull_item(item_id: int, state: str = "open", **overrides) -> dict:
    """Build a valid item for a pull request or issue list response."""
    timestamps = dict.fromkeys(["created_at", "closed_at", "merged_at"])
    return {"id": item_id, "state": state, **timestamps, **overrides}


def format_api_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and f"{timestamp.isoformat(timespec='seconds')}Z"


def make_fetch_responses(
    name: str,
    fetched_at: datetime,
    repository: dict | str | None,
    **pages_by_entity: list,
) -> list[dict]:
    """Build the response rows for one fetch. Each page is a JSON value, raw text, or None if missing."""
    return [
        {
            "full_name": name,
            "fetched_at": fetched_at,
            "entity": entity,
            "page": page,
            "body": body if isinstance(body, str) else json.dumps(body),
        }
        for entity, pages in {"repository": [repository], **pages_by_entity}.items()
        for page, body in enumerate(pages, start=1)
        if body is not None
    ]


def _to_naive_utc(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _row_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(found, due) -> bool:
    if isinstance(found, tuple):
        return all(map(_is_close, found, due))
    if isinstance(found, float) and due is not None:
        return math.isclose(found, due, rel_tol=1e-11, abs_tol=1e-11)
    return found == due
