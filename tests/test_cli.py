"""Tests for the CLI commands, run in the shared test Spark session."""

from __future__ import annotations

import pytest

from forgesight.cli import main
from forgesight.plans.refresh import summary_listing
from forgesight.queries import collection_sql, streams_sql, summaries_sql
from forgesight.session import SQL_DEFAULTS
from tests.support import assert_same_rows, append_landing_file, run_sql


@pytest.fixture
def run(spark, store, awkward_dir):
    unset_keys = SQL_DEFAULTS.keys() - spark.conf.getAll.keys()

    def run_command(command: str, **paths) -> int:
        placeholders = {"data": awkward_dir, "store": store.folder.uri, **paths}
        return main([arg.format(**placeholders) for arg in command.split()])

    yield run_command
    for key in unset_keys:
        spark.conf.unset(key)


def test_init_refresh_and_export_end_to_end(
    spark, run, store, awkward_dir, tmp_path, capsys
):
    assert run("init --store {store} --source {data} --in-place") == 0
    assert run("refresh --store {store} --as-of 2024-02-01T01:00+01:00") == 0
    assert_same_rows(
        summary_listing(store), run_sql(awkward_dir, summaries_sql.SUMMARY_LISTING)
    )

    assert run("export --store {store} --to {feeds}", feeds=tmp_path / "feeds") == 0
    assert spark.read.json(str(tmp_path / "feeds" / "top_health")).count() == 20
    assert run("audit --store {store}") == 0
    assert "foreign_key" in capsys.readouterr().out
    assert run("top health --store {store}") == 0
    assert "Healthy" in capsys.readouterr().out
    assert (
        run("top health --store {other} --source {store}", other=tmp_path / "other")
        == 0
    )
    assert "Healthy" in capsys.readouterr().out


def test_top_reads_summaries_from_refresh_sink(spark, run, tmp_path):
    paths = {"sink": tmp_path / "summaries", "output": tmp_path / "output"}
    assert run("refresh --store {store} --source {data} --sink {sink}", **paths) == 0
    assert (
        run("top health --store {store} --source {sink} --output {output}", **paths)
        == 0
    )
    assert spark.read.parquet(str(paths["output"])).count() == 20


def test_query_writes_full_result(spark, run, awkward_dir, tmp_path):
    command = (
        "query recently_collected --data {data} --as-of 2024-02-01 --output {output}"
    )
    assert run(command, output=tmp_path / "output") == 0
    expected = run_sql(awkward_dir, collection_sql.RECENTLY_COLLECTED)
    assert_same_rows(spark.read.parquet(str(tmp_path / "output")), expected)


def test_stream_processes_all_available_data(run, store, awkward_dir):
    assert run("init --store {store} --source {data}") == 0
    assert run("stream repo-health --landing {data} --store {store}") == 0
    expected = run_sql(awkward_dir, streams_sql.LIVE_REPO_HEALTH)
    assert_same_rows(
        store.read("live_repo_health").select(expected.column_names), expected
    )


def test_backlog_is_processed_in_micro_batches_and_output_is_compacted(
    run, store, awkward, awkward_dir, tmp_path
):
    for part in range(3):
        append_landing_file(
            tmp_path, "repo_observations", awkward["repo_observations"][part::3]
        )
    command = (
        "stream daily-stars --landing {landing} --store {store} --files-per-batch 1"
    )
    assert run(command, landing=tmp_path) == 0
    assert store.snapshot().version == 3

    assert run("cluster --store {store} --tables counted_polls daily_stars") == 0
    assert len(store.read("counted_polls").inputFiles()) == 1
    expected = run_sql(awkward_dir, streams_sql.DAILY_STARS)
    assert_same_rows(store.read("daily_stars").select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "message"), [("refresh", "has no table"), ("score", "no model")]
)
def test_expected_failures_print_error_and_exit_nonzero(run, capsys, job, message):
    assert run(job + " --store {store}") == 1
    assert message in capsys.readouterr().err
