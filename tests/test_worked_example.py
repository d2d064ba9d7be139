"""Check query results against hand-calculated values for a four-repository dataset."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from forgesight.operators.forecast import linear_forecast
from forgesight.operators.leaderboards import language_growth_projection
from forgesight.queries import collection, dashboard, models, summaries
from tests.support import (
    AS_OF,
    days,
    create_df,
    hours_from_as_of,
    make_repo_row,
    values,
    write_input_tables,
)


def table(columns: str, *records: tuple) -> list[dict]:
    return [
        {"id": row_id, **dict(zip(columns.split(), record, strict=True))}
        for row_id, record in enumerate(records, start=1)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    jan_1, jan_2, jan_5 = (datetime(2024, 1, day) for day in (1, 2, 5))
    tables = {
        "repositories": [
            make_repo_row(
                1,
                stars=6000,
                forks=100,
                language="Python",
                collected_at=hours_from_as_of(-1),
            ),
            make_repo_row(
                2,
                stars=1000,
                forks=40,
                language="Python",
                collected_at=hours_from_as_of(-6),
            ),
            make_repo_row(3, forks=5, language="Go", collected_at=hours_from_as_of(-7)),
            make_repo_row(4, stars=500),
        ],
        "contributors": table(
            "repo_id username contributions",
            *[(1, "ann", 10), (2, "ann", 5), (1, "bob", 7), (3, "cy", None)],
        ),
        "commits": table(
            "repo_id author commit_date",
            *[
                (1, "ann", jan_1),
                (1, "ann", jan_1),
                (1, "Bob", jan_2),
                (2, None, jan_5),
            ],
            *[(4, "ann", jan_5), (4, "Bob", jan_5), (2, "cy", None)],
        ),
        "pull_requests": table(
            "repo_id merged_at", (1, AS_OF), (1, AS_OF), (1, None), (2, None)
        ),
        "issues": table(
            "repo_id created_at closed_at",
            *[(1, AS_OF, days(1)), (1, AS_OF, days(2.5)), (1, AS_OF, None)],
            *[(2, AS_OF, days(45)), (3, AS_OF, None)],
        ),
    }
    return write_input_tables(tmp_path_factory.mktemp("worked"), tables)


EXPECTED = {
    collection.recently_collected: ("full_name", ["o/r1"]),
    summaries.language_stats: ("language repo_count", [("Go", 1), ("Python", 2)]),
    summaries.repo_activity: ("repo_id commit_count", [(1, 3), (2, 2), (4, 2)]),
    summaries.issue_resolution_stats: (
        "repo_id avg_resolution_days fastest_resolution_days slowest_resolution_days",
        [(1, 1.75, 1, 2.5), (2, 45, 45, 45)],
    ),
    summaries.pr_success_rates: (
        "repo_id total_prs success_rate",
        [(1, 3, 66.67), (2, 1, 0)],
    ),
    summaries.contributor_scores: (
        "username score",
        [("ann", 9), ("bob", 3.5), ("cy", None)],
    ),
    summaries.health_bands: (
        "repo_id health_score band",
        [
            (1, 121.59, "Healthy"),
            (2, 10, "Needs Attention"),
            (3, 35, "Needs Attention"),
            (4, 40, "Fair"),
        ],
    ),
    dashboard.overview_counts: (
        "metric display",
        [
            ("commits", "7"),
            ("contributors", "4"),
            ("issues", "5"),
            ("repositories", "4"),
        ],
    ),
    dashboard.contributor_leaderboard: (
        "rank username medal",
        [(1, "cy", "gold"), (2, "ann", "silver"), (3, "bob", "bronze")],
    ),
    dashboard.top_repositories: ("rank id", [(1, 3), (2, 1), (3, 2), (4, 4)]),
    dashboard.commit_heatmap: (
        "period commit_count level",
        [(date(2024, 1, 1), 2, 3), (date(2024, 1, 2), 1, 2), (date(2024, 1, 5), 3, 4)],
    ),
    dashboard.commit_forecast: (
        "position projected",
        [(1, None), (2, None), (3, 3), (4, 3), (5, 3.5), (6, 4), (7, 4.5)],
    ),
    models.training_set: (
        "repo_id target_stars_next_month",
        [(1, 6060.3), (2, 1030.2)],
    ),
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_values(spark, data_dir, query):
    columns, expected = EXPECTED[query]
    assert values(query(spark, data_dir), *columns.split()) == expected


def test_projected_language_growth_increases_with_repo_count(spark):
    stats_df = spark.createDataFrame(
        [("a", 100), ("b", 50), ("c", 25)], ["language", "repo_count"]
    )
    projection = values(
        language_growth_projection(stats_df), "rank", "projected", "growth_pct"
    )
    assert projection == [(1, 112, 12), (2, 54, 8), (3, 26, 4)]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([], [0] * 4),
        ([5], [5] * 4),
        ([9, 6, 3], [0] * 4),
        ([99, *range(1, 13)], [13, 14, 15, 16]),
    ],
)
def test_linear_forecast_handles_short_decreasing_and_long_series(
    spark, counts, expected
):
    series_df = spark.createDataFrame(
        list(enumerate(counts)), "period int, commit_count long"
    )
    assert values(linear_forecast(series_df), "value") == expected
