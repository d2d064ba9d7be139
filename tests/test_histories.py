"""Tests for ticket state history and prediction request drift against row-by-row references."""

from __future__ import annotations

import json
from collections import defaultdict
from random import Random

import pytest

from forgesight.ml.features import FEATURES
from forgesight.ml.scoring import REQUEST_KEYS
from forgesight.queries import collection, models
from forgesight.queries.collection_sql import MERGED_ISSUES, MERGED_PULL_REQUESTS
from forgesight.queries.models_sql import TRAINING_SET
from tests.support import (
    format_api_timestamp,
    assert_same_rows,
    make_fetch_responses,
    hours_from_as_of,
    make_repo_row,
    make_repo_payload,
    collect_rows,
    run_sql,
    make_issue_or_pull_item,
    values,
    write_input_tables,
)


def test_ticket_history_tracks_state_changes_from_accepted_fetches(spark, tmp_path):
    def make_issue_fetch(name: str, hour: int, *items: dict) -> list[dict]:
        return make_fetch_responses(
            name, hours_from_as_of(hour), make_repo_payload(1), issues=[list(items)]
        )

    open_issue = make_issue_or_pull_item(7)
    closed_issue = make_issue_or_pull_item(
        7, "closed", closed_at=format_api_timestamp(hours_from_as_of(1))
    )
    responses = [
        *make_issue_fetch("a", 1, open_issue),
        *make_issue_fetch("a", 2, open_issue, closed_issue),
        *make_issue_fetch("a", 3, open_issue),
        *make_issue_fetch("b", 3, closed_issue),
        *make_issue_fetch("a", 4, open_issue, {"id": None}),
        *make_issue_fetch(
            "a", 5, open_issue, make_issue_or_pull_item(8, pull_request=None)
        ),
    ]
    tables = {
        "repositories": [make_repo_row(1)],
        "issues": [{"id": 7, "status": "open"}],
    }
    data_dir = write_input_tables(tmp_path, tables | {"api_responses": responses})
    history_df = collection.ticket_state_history(spark, data_dir)
    assert values(history_df, *history_df.columns) == [
        ("issue", 7, 1, "open", None, None, None, hours_from_as_of(2), False),
        (
            "issue",
            7,
            2,
            "closed",
            hours_from_as_of(1),
            None,
            hours_from_as_of(2),
            hours_from_as_of(5),
            False,
        ),
        ("issue", 7, 3, "open", None, None, hours_from_as_of(5), None, True),
    ]


def test_current_ticket_states_match_merged_tables(spark, awkward_dir):
    current_rows = collect_rows(
        collection.ticket_state_history(spark, awkward_dir).filter("valid_to IS NULL")
    )
    for kind, sql in (("issue", MERGED_ISSUES), ("pull_request", MERGED_PULL_REQUESTS)):
        actual = [row for row in current_rows if row["kind"] == kind]
        state_columns = ("id", "status", "closed_at")
        assert values(actual, *state_columns) == values(
            run_sql(awkward_dir, sql), *state_columns
        )


def test_drift_matches_brute_force_ks_statistic(spark, awkward, tmp_path):
    rng = Random(1)
    feature_values = [-1e300, -2, -0.0, 0, 0.5, 1, 2, 3, 10, 40, 1e12]
    bodies = [
        dict(zip(REQUEST_KEYS, rng.choices(feature_values, k=4))) for _ in range(90)
    ]
    requests = [
        {"request_id": n, "requested_at": hours_from_as_of(n), "body": json.dumps(body)}
        for n, body in enumerate([*bodies, {"stars": 1}, None])
    ]
    data_dir = write_input_tables(
        tmp_path, awkward | {"predict_requests": requests + requests[:5]}
    )
    baseline = run_sql(data_dir, TRAINING_SET)
    values_by_day_and_feature = defaultdict(list)
    for n, body in enumerate(bodies):
        for key in REQUEST_KEYS:
            values_by_day_and_feature[hours_from_as_of(n).date(), key].append(body[key])

    def compute_expected_drift(period, feature: str) -> dict:
        request_values = values_by_day_and_feature[period, feature]
        baseline_values = values(baseline, FEATURES[REQUEST_KEYS.index(feature)])
        cdf_diffs = [
            sum(v <= x for v in request_values) / len(request_values)
            - sum(v <= x for v in baseline_values) / len(baseline_values)
            for x in request_values + baseline_values
        ]
        return {
            "period": period,
            "feature": feature,
            "request_count": len(request_values),
            "out_of_range": sum(
                not baseline_values[0] <= value <= baseline_values[-1]
                for value in request_values
            ),
            "distance": max(map(abs, cdf_diffs)),
        }

    drift_df = models.prediction_request_drift(spark, data_dir)
    assert_same_rows(
        drift_df,
        [compute_expected_drift(*group_key) for group_key in values_by_day_and_feature],
    )


@pytest.mark.parametrize(
    "query", [collection.ticket_state_history, models.prediction_request_drift]
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
