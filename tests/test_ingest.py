"""Tests for pagination, validation and merging against a record-by-record reference loader."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pytest
from forgesight.operators.pages import PageLimits, read_api_pages
from forgesight.plans.base_tables import create_base_tables
from forgesight.plans.collector import CollectorSettings, run_collection
from forgesight.sources import TableFolder, TableStore, partitions
from tests import by_hand
from tests.support import (
    AS_OF,
    assert_same_rows,
    make_commit_item,
    make_fetch_responses,
    create_df,
    hours_from_as_of,
    make_repo_row,
    make_repo_payload,
    collect_rows,
    make_issue_or_pull_item,
    values,
    write_input_tables,
)


def prepare_ingest(
    store: TableStore, landing_dir: Path, **tables: list[dict]
) -> TableFolder:
    landing = TableFolder(store.spark, write_input_tables(landing_dir, tables))
    create_base_tables(store, landing)
    return landing


def inject_write_failure(monkeypatch, failing_table: str) -> None:
    original_write = partitions.write

    def write_or_fail(root, name, *args):
        if name == failing_table:
            raise OSError("disk full")
        return original_write(root, name, *args)

    monkeypatch.setattr(partitions, "write", write_or_fail)


def test_read_api_pages_matches_reference_pagination(spark, awkward):
    def get_item_key(entity: str, item) -> str | None:
        key_field = {"contributors": "login", "commits": "sha"}.get(entity, "id")
        value = item.get(key_field) if isinstance(item, dict) else None
        return str(value) if type(value) in (str, int) else None

    edge_case_items = [
        None,
        1.5,
        "x",
        [],
        {"id": 1.0},
        {"id": 10**30},
        {"id": "7"},
        {"id": True},
    ]
    responses = awkward["api_responses"] + make_fetch_responses(
        "odd/items", AS_OF, None, pulls=[edge_case_items]
    )
    expected = {
        (name, fetched_at, entity, page, pos): (get_item_key(entity, item), item)
        for fetched_at, name, bodies in by_hand.fetches(responses)
        for entity in by_hand.MAX_PAGES
        for page, pos, item in by_hand.read_paginated_list(bodies, entity)[0]
    }
    result = collect_rows(read_api_pages(create_df(spark, "api_responses", responses)))
    assert len(result) == len(expected)
    actual = {
        tuple(row.values())[:5]: (row["item_key"], json.loads(row["item"]))
        for row in result
    }
    assert actual == expected


def test_collection_respects_settings_and_rewrites_only_affected_partitions(
    store, tmp_path, many_buckets
):
    existing_repos = [
        make_repo_row(n, collected_at=hours_from_as_of(-n / 10)) for n in range(1, 101)
    ]
    catalog = [
        {"repo_id": n, "full_name": f"o/r{n}", "language": language, "stars": stars}
        for n, language, stars in [
            (1, "Elm", 9),
            (20, "Elm", 8),
            (30, "Elm", 5),
            (40, "Go", 9999),
        ]
    ]
    pages = [
        [make_issue_or_pull_item(20, "closed")],
        [make_issue_or_pull_item(21, "closed")],
    ]
    landing = prepare_ingest(
        store,
        tmp_path,
        repositories=existing_repos,
        issues=[{"id": n, "repo_id": n, "status": "open"} for n in range(1, 101)],
        repo_catalog=catalog,
        api_responses=make_fetch_responses(
            "o/r20", AS_OF, make_repo_payload(20), issues=pages
        ),
    )
    snapshot_before = store.snapshot()
    settings = CollectorSettings(
        languages=["Elm"],
        min_stars=5,
        fresh_for=timedelta(hours=1),
        pages=PageLimits(issues=1),
    )
    report = run_collection(landing, store, AS_OF, settings)
    assert values(report, "full_name", "item_count") == [("o/r20", 1)]
    assert values(store.read("issues").filter("status = 'closed'"), "id") == [20]
    for name in ("repositories", "issues"):
        assert (
            len(
                snapshot_before.table(name).folders
                - store.snapshot().table(name).folders
            )
            == 1
        )


def test_reads_responses_from_json_lines(spark, tmp_path):
    responses = make_fetch_responses(
        "o/r1",
        hours_from_as_of(0.5),
        make_repo_payload(1),
        commits=[[make_commit_item("é")]],
    )
    lines = [
        json.dumps(row | {"fetched_at": row["fetched_at"].isoformat()})
        for row in responses
    ]
    (tmp_path / "api_responses.json").write_text("\n".join(lines))
    assert_same_rows(
        TableFolder(spark, str(tmp_path), "json").read("api_responses"), responses
    )


def test_collection_loads_only_selected_repos_and_retries_idempotently(
    store, tmp_path, monkeypatch
):
    catalog = [
        {"repo_id": n, "full_name": f"o/r{n}", "language": "Go", "stars": 5006 - n}
        for n in range(1, 7)
    ]
    responses = [
        *make_fetch_responses("o/r1", AS_OF, make_repo_payload(1)),
        *make_fetch_responses(
            "o/r2", hours_from_as_of(-1), make_repo_payload(2, stargazers_count=20)
        ),
        *make_fetch_responses(
            "o/r2",
            AS_OF,
            make_repo_payload(2, stargazers_count=21),
            pulls=[[make_issue_or_pull_item(1)] * 2],
        ),
        *make_fetch_responses(
            "o/r2", hours_from_as_of(1), make_repo_payload(2, stargazers_count=22)
        ),
        *make_fetch_responses("o/r3", AS_OF, {"message": "Not Found"}),
        *make_fetch_responses("o/r5", AS_OF, make_repo_payload(5)),
    ]
    existing_repos = [make_repo_row(1, stars=7, collected_at=hours_from_as_of(-5))]
    tables = {
        "repositories": existing_repos,
        "repo_catalog": catalog,
        "api_responses": responses,
    }
    landing = prepare_ingest(store, tmp_path, **tables)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        inject_write_failure(patch, "collection_runs")
        run_collection(landing, store, AS_OF, CollectorSettings(limit=3))

    for _ in range(2):
        report = run_collection(landing, store, AS_OF, CollectorSettings(limit=3))
        assert values(
            report, "position", "full_name", "outcome", "item_count", "reason"
        ) == [
            (1, "o/r2", "accepted", 2, None),
            (2, "o/r3", "malformed", None, "repository: id is missing"),
            (3, "o/r4", "not_fetched", None, "no fetch has landed"),
        ]
        assert values(store.read("repositories"), "id", "stars") == [(1, 7), (2, 21)]
