"""Test that estimates stay within their error bounds, even when inputs exceed sketch capacity."""

from __future__ import annotations

import math

import duckdb
import pytest

from forgesight.queries import reports, reports_sql
from forgesight.queries.summaries_sql import AUTHOR_COMMIT_COUNTS
from tests.support import (
    index_by_key,
    make_repo_row,
    collect_rows,
    run_sql,
    values,
    write_input_tables,
)

# Synthetic rows with cardinality far above sketch capacity, and authors near the threshold.
HIGH_CARDINALITY_SQL = """
SELECT n AS id, n % 3 AS repo_id, 'u' || n AS username,
    CASE WHEN n % 3 = 0 THEN 'root' WHEN n % 3 = 1 THEN 'a' || floor(sqrt(n))
        ELSE 'u' || n END AS author,
    TIMESTAMP '2024-01-01' + to_days((hash(n) % 40)::INT) AS commit_date,
    commit_date AS created_at, created_at + to_seconds((hash(n, 1) % 9999)::INT ** 2) AS closed_at,
    closed_at AS merged_at
FROM range(600000) AS numbers(n) ORDER BY hash(n, 2)
"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("crowded")
    write_input_tables(
        folder,
        {
            "repositories": [
                make_repo_row(0, language="Go"),
                make_repo_row(1, language=""),
                make_repo_row(2),
            ]
        },
    )
    for name in ("contributors", "commits", "pull_requests", "issues"):
        duckdb.sql(HIGH_CARDINALITY_SQL).write_parquet(
            str(folder / f"{name}.parquet" / "part-0.parquet")
        )
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_rows(estimates, exact, *join_keys: str) -> list[tuple[dict, dict]]:
    """Pair estimated and exact rows on `join_keys`, asserting that both have the same keys."""
    estimates, exact = collect_rows(estimates), collect_rows(exact)
    assert values(estimates, *join_keys) == values(exact, *join_keys)
    exact_by_key = {tuple(row[name] for name in join_keys): row for row in exact}
    return [
        (row, exact_by_key[tuple(row[name] for name in join_keys)]) for row in estimates
    ]


def test_people_by_language(spark, data_dir):
    exact = run_sql(data_dir, reports_sql.EXACT_PEOPLE_BY_LANGUAGE)
    estimates_df = reports.approx_people_by_language(spark, data_dir)
    for row, expected in pair_rows(
        estimates_df, exact, "scope", "language", "pair_count"
    ):
        assert row["people"] == pytest.approx(expected["people"], rel=0.05, abs=2)


def test_rolling_active_authors(spark, data_dir):
    exact = run_sql(data_dir, reports_sql.EXACT_ROLLING_ACTIVE_AUTHORS)
    estimates_df = reports.approx_rolling_active_authors(spark, data_dir)
    for row, expected in pair_rows(
        estimates_df, exact, "language", "period", "commit_count"
    ):
        assert row["active_authors"] == pytest.approx(
            expected["active_authors"], rel=0.05, abs=2
        )


def test_resolution_percentiles(spark, data_dir):
    exact = run_sql(data_dir, reports_sql.SORTED_RESOLUTION_DAYS)
    estimates_df = reports.approx_resolution_percentiles(spark, data_dir)
    for row, expected in pair_rows(estimates_df, exact, "kind", "language", "n"):
        assert row["p50_days"] <= row["p90_days"] <= row["p99_days"]
        for percentile in (50, 90, 99):
            rank = percentile / 100 * row["n"]
            tolerance = 0.005 * row["n"] + 1
            valid_range = expected["spans"][
                max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
            ]
            assert valid_range[0] <= row[f"p{percentile}_days"] <= valid_range[-1]


def test_top_authors(spark, data_dir):
    exact = dict(
        values(run_sql(data_dir, AUTHOR_COMMIT_COUNTS), "author", "commit_count")
    )
    exact.pop(None, None)
    total = sum(exact.values())
    estimates = index_by_key(reports.approx_top_authors(spark, data_dir), "author")
    assert estimates.keys() >= {
        author for author, n in exact.items() if n >= 0.001 * total
    }
    for author, row in estimates.items():
        assert exact[author] >= 0.0008 * total
        assert abs(row["estimated_commits"] - exact[author]) <= 0.0002 * total
        assert row["total_commits"] == total
