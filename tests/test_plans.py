"""Tests for physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import re

import pytest

from forgesight.queries.catalog import QUERIES

# These queries are fully lazy, so a single physical plan shows all their work.
SINGLE_PLAN_QUERIES = """
approx_people_by_language approx_resolution_percentiles approx_rolling_active_authors
approx_top_authors author_login_matches collection_coverage commit_forecast
commit_forecast_backtest commit_heatmap compact_numbers constraint_violations
contributor_concentration contributor_leaderboard discover_repositories issue_backlog_history
language_ecosystem_report language_growth_projection language_star_growth normalize_commits
observed_growth_labels overview_counts overview_sparklines parse_timestamps read_api_pages
repo_commit_forecasts repo_health_history sort_leaderboard top_contributors_by_language top_health
training_set trending_repositories
""".split()


@pytest.fixture
def plan(spark, sample_dir, large_inputs, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_avoids_python_udfs_cross_joins_and_commit_message_reads(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan_text
    )
    assert not re.search("ReadSchema: .*message", plan_text)


def test_top_health_shuffles_each_table_once_and_prunes_columns(plan):
    plan_text = plan("top_health")
    assert (
        count_operators(plan_text, "Exchange")
        == count_operators(plan_text, "Scan")
        == 3
    )
    assert count_operators(plan_text, "TakeOrderedAndProject") == 1
    assert "ReadSchema: struct<id:bigint,name:string,stars:int>" in plan_text


@pytest.mark.parametrize(
    "name", ["normalize_commits", "read_api_pages", "collection_coverage"]
)
def test_pagination_uses_one_scan_and_one_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        count_operators(plan_text, "Exchange")
        == count_operators(plan_text, "Scan")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("recently_collected", r"GreaterThan\(collected_at"),
        ("normalize_commits", r"EqualTo\(entity,commits\)"),
        ("issue_resolution_stats", r"IsNotNull\(closed_at\)"),
    ],
)
def test_filters_are_pushed_down(plan, name, condition):
    assert re.search(f"PushedFilters: .*{condition}", plan(name))


@pytest.mark.parametrize(
    "name",
    ["search_repositories", "trending_repositories", "top_contributors_by_language"],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["repo_health_scores", "contributor_scores", "commit_trend"]
)
def test_unbounded_tables_are_not_broadcast_above_threshold(plan, name):
    assert "Broadcast" not in plan(name)
