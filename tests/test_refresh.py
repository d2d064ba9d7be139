"""Tests for full and incremental summary refreshes, and serving and exporting dashboard feeds."""

from __future__ import annotations

import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from forgesight.plans import dashboard
from forgesight.plans.base_tables import adopt_base_tables
from forgesight.plans.refresh import refresh_summaries, update_summaries
from forgesight.queries import dashboard_sql
from forgesight.sources import MissingTableError, TableFolder
from tests.support import (
    AS_OF,
    assert_same_rows,
    days,
    append_landing_file,
    make_repo_row,
    collect_rows,
    run_sql,
    values,
    write_input_tables,
)


def test_refresh_writes_nothing_if_base_table_is_missing_or_unreadable(
    spark, store, tmp_path
):
    append_landing_file(tmp_path, "repositories", [make_repo_row(1)])
    with pytest.raises(MissingTableError):
        refresh_summaries(TableFolder(spark, str(tmp_path)), store, AS_OF)

    write_input_tables(tmp_path, {})
    # Simulate a corrupt Parquet file.
    (tmp_path / "commits.parquet" / "part-1.parquet").write_text("not Parquet")
    with pytest.raises((Py4JJavaError, PySparkException)):
        refresh_summaries(TableFolder(spark, str(tmp_path)), store, AS_OF)
    assert not store.snapshot().tables


def test_incremental_update_requires_prior_refresh(store):
    with pytest.raises(MissingTableError, match="refresh them first"):
        update_summaries(store, AS_OF)


def test_feeds_are_served_before_and_after_the_first_refresh(spark, store, awkward_dir):
    def assert_feed_matches_sql(feed, sql: str) -> None:
        assert_same_rows(feed(store), run_sql(awkward_dir, sql))

    adopt_base_tables(store, TableFolder(spark, awkward_dir))
    assert_feed_matches_sql(
        dashboard.serve_top_contributors,
        dashboard_sql.TOP_CONTRIBUTORS_BY_CONTRIBUTIONS,
    )
    assert dashboard.serve_top_health(store).isEmpty()
    assert (
        values(dashboard.serve_top_repositories(store), "health_score") == [None] * 20
    )

    refresh_summaries(store, store, AS_OF)
    assert_feed_matches_sql(
        dashboard.serve_top_contributors, dashboard_sql.TOP_CONTRIBUTORS
    )
    assert_feed_matches_sql(dashboard.serve_top_health, dashboard_sql.TOP_HEALTH)
    assert_feed_matches_sql(
        dashboard.serve_top_repositories, dashboard_sql.TOP_REPOSITORIES
    )


def test_export_writes_json_lines_and_overwrites_previous_export(
    spark, sample_dir, awkward_dir, tmp_path
):
    def serialize_dates(row: dict) -> dict:
        return {
            key: str(value) if isinstance(value, date) else value
            for key, value in row.items()
        }

    source = TableFolder(spark, awkward_dir)
    dashboard.export_dashboard(TableFolder(spark, sample_dir), str(tmp_path))
    dashboard.export_dashboard(source, str(tmp_path))
    for name in dashboard.FEED_LISTING_COLUMNS:
        files = (tmp_path / name).rglob("[!.]*")
        records = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert_same_rows(
            records,
            map(
                serialize_dates,
                collect_rows(getattr(dashboard.LiveFeeds(source), name)()),
            ),
        )
