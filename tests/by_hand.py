"""Row-by-row reference implementation of the ingestion rules, used to verify the set-based jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from copy import deepcopy
from datetime import datetime

from forgesight.schemas import BASE_TABLES
from tests.support import assert_same_rows, collect_rows

MAX_PAGES = {"contributors": 5, "commits": 3, "pulls": 3, "issues": 3}
INVALID_JSON = object()


class MalformedError(Exception):
    pass


def parse(body: str | None):
    try:
        return json.loads(body, parse_constant=lambda name: require(False))
    except (TypeError, ValueError, MalformedError):
        return INVALID_JSON


def fetches(responses: list[dict]) -> list[tuple[datetime, str, dict]]:
    """Return each fetch's timestamp, name and parsed bodies by entity and page, in fetch order."""
    grouped = defaultdict(dict)
    for row in responses:
        bodies = grouped[row["fetched_at"], row["full_name"]]
        bodies[row["entity"], row["page"]] = parse(row["body"])
    return [(*key, grouped[key]) for key in sorted(grouped)]


def read_paginated_list(
    bodies: dict, entity: str
) -> tuple[list[tuple[int, int, object]], bool]:
    """Return the (page, pos, item) entries and whether pagination stopped at a malformed page."""
    entries = []
    for page in range(1, MAX_PAGES[entity] + 1):
        items = bodies.get((entity, page), [])
        if not isinstance(items, list):
            return entries, True
        if not items:
            break
        entries += [(page, pos, item) for pos, item in enumerate(items)]
    return entries, False


def load(tables: dict, responses: list[dict]) -> tuple[dict, dict]:
    """Return a copy of the base tables with the responses applied, and each fetch's outcome."""
    tables = {name: deepcopy(tables.get(name, [])) for name in BASE_TABLES}
    outcomes = {}
    for fetched_at, name, bodies in fetches(responses):
        try:
            repository, child_records = _parse_fetch(bodies)
        except MalformedError:
            outcomes[name, fetched_at] = "malformed"
            continue
        is_new = not _find_row(tables["repositories"], repository, "id")
        if is_new and _find_row(tables["repositories"], repository, "full_name"):
            outcomes[name, fetched_at] = "name_taken"
            continue
        outcomes[name, fetched_at] = "accepted"
        _apply_fetch(tables, repository, child_records, fetched_at)
    return tables, outcomes


def assert_store_matches(store, tables: dict) -> None:
    """Assert that the store's base tables equal `tables`. Serial IDs only need to be unique."""
    for name, schema in BASE_TABLES.items():
        actual = collect_rows(store.read(name))
        assert len({row["id"] for row in actual} - {None}) == len(actual)
        id_mask = {"id": None} if name in ("contributors", "commits") else {}
        expected = [dict.fromkeys(schema.names) | row | id_mask for row in tables[name]]
        assert_same_rows([row | id_mask for row in actual], expected)


def require(condition: bool) -> None:
    if not condition:
        raise MalformedError


def _apply_fetch(
    tables: dict, repository: dict, child_records: dict, fetched_at: datetime
) -> None:
    audit_fields = {"collected_at": fetched_at}
    child_fields = audit_fields | {"repo_id": repository["id"]}
    count_columns = ["stars", "forks", "watchers", "open_issues"]
    _upsert(tables["repositories"], repository | audit_fields, ["id"], count_columns)
    for row in child_records["contributors"]:
        _upsert(
            tables["contributors"],
            row | child_fields,
            ["repo_id", "username"],
            ["contributions"],
        )
    for row in child_records["commits"]:
        if not _find_row(tables["commits"], row, "sha"):
            tables["commits"].append(row | child_fields)
    for row in child_records["pulls"]:
        _upsert(
            tables["pull_requests"],
            row | child_fields,
            ["id"],
            ["status", "closed_at", "merged_at"],
        )
    for row in child_records["issues"]:
        _upsert(tables["issues"], row | child_fields, ["id"], ["status", "closed_at"])


def _find_row(table: list[dict], row: dict, *key_columns: str) -> dict | None:
    return next(
        (
            existing
            for existing in table
            if all(existing.get(name) == row[name] for name in key_columns)
        ),
        None,
    )


def _upsert(
    table: list[dict], row: dict, key_columns: list[str], update_columns: list[str]
) -> None:
    existing = _find_row(table, row, *key_columns)
    if existing is None:
        table.append(row)
    elif (existing.get("collected_at") or datetime.min) <= row["collected_at"]:
        existing.update({name: row[name] for name in (*update_columns, "collected_at")})


def _parse_fetch(bodies: dict) -> tuple[dict, dict]:
    parsers = {
        "contributors": _parse_contributor,
        "commits": _commit,
        "pulls": _parse_pull_request,
        "issues": _parse_issue,
    }
    child_records = {}
    for entity, parser in parsers.items():
        entries, has_malformed_page = read_paginated_list(bodies, entity)
        require(not has_malformed_page)
        child_records[entity] = [
            parser(item)
            for _, _, item in entries
            if not (
                entity == "issues" and isinstance(item, dict) and "pull_request" in item
            )
        ]
    return _parse_repository(bodies.get(("repository", 1))), child_records


def _parse_field(
    item, key: str, expected_type: type, bits: int = 0, nullable: bool = True
):
    require(isinstance(item, dict) and key in item)
    value = item[key]
    require(nullable if value is None else type(value) is expected_type)
    require(not bits or value is None or -(2 ** (bits - 1)) <= value < 2 ** (bits - 1))
    return value


def _parse_timestamp(item, key: str) -> datetime | None:
    text = _parse_field(item, key, str)
    if not text:
        return None
    parts = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)Z", text, re.ASCII)
    require(parts is not None)
    try:
        return datetime(*map(int, parts.groups()))
    except ValueError:
        raise MalformedError from None


def _parse_repository(item) -> dict:
    return {
        "id": _parse_field(item, "id", int, 64, nullable=False),
        "name": _parse_field(item, "name", str, nullable=False),
        "full_name": _parse_field(item, "full_name", str, nullable=False),
        "stars": _parse_field(item, "stargazers_count", int, 32),
        "forks": _parse_field(item, "forks_count", int, 32),
        "watchers": _parse_field(item, "watchers_count", int, 32),
        "open_issues": _parse_field(item, "open_issues_count", int, 32),
        "language": _parse_field(item, "language", str),
        "created_at": _parse_timestamp(item, "created_at"),
    }


def _parse_contributor(item) -> dict:
    return {
        "username": _parse_field(item, "login", str, nullable=False),
        "contributions": _parse_field(item, "contributions", int, 32),
    }


def _commit(item) -> dict:
    sha = _parse_field(item, "sha", str, nullable=False)
    details = dict.fromkeys(["author", "message"]) | _parse_nested_object(
        item, "commit"
    )
    author = dict.fromkeys(["name", "date"]) | _parse_nested_object(details, "author")
    return {
        "sha": sha,
        "author": _parse_field(author, "name", str),
        "commit_date": _parse_timestamp(author, "date"),
        "message": (_parse_field(details, "message", str) or "")[:500],
    }


def _parse_nested_object(item: dict, key: str) -> dict:
    return _parse_field({key: None} | item, key, dict) or {}


def _parse_issue(item) -> dict:
    return {
        "id": _parse_field(item, "id", int, 64, nullable=False),
        "status": _parse_field(item, "state", str),
        "created_at": _parse_timestamp(item, "created_at"),
        "closed_at": _parse_timestamp(item, "closed_at"),
    }


def _parse_pull_request(item) -> dict:
    return _parse_issue(item) | {"merged_at": _parse_timestamp(item, "merged_at")}
