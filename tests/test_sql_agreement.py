"""Check that every query expressible in SQL matches the rows and types of its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from forgesight.queries import (
    collection,
    collection_sql,
    dashboard,
    dashboard_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
)
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, run_sql

REFERENCE_SQL = {
    collection.create_base_tables: collection_sql.COLUMN_PROFILE,
    collection.constraint_violations: collection_sql.CONSTRAINT_VIOLATIONS,
    collection.search_repositories: collection_sql.SEARCH_HITS,
    collection.recently_collected: collection_sql.RECENTLY_COLLECTED,
    collection.discover_repositories: collection_sql.DISCOVERED_REPOSITORIES,
    collection.collection_coverage: collection_sql.COLLECTION_COVERAGE,
    collection.normalize_repositories: collection_sql.NORMALIZED_REPOSITORIES,
    collection.normalize_contributors: collection_sql.NORMALIZED_CONTRIBUTORS,
    collection.normalize_commits: collection_sql.NORMALIZED_COMMITS,
    collection.normalize_pull_requests: collection_sql.NORMALIZED_PULL_REQUESTS,
    collection.normalize_issues: collection_sql.NORMALIZED_ISSUES,
    collection.parse_timestamps: collection_sql.TIME_FIELD_PROFILE,
    collection.fetch_outcomes: collection_sql.FETCH_OUTCOMES,
    collection.upsert_repositories: collection_sql.MERGED_REPOSITORIES,
    collection.upsert_contributors: collection_sql.MERGED_CONTRIBUTORS,
    collection.insert_new_commits: collection_sql.MERGED_COMMITS,
    collection.upsert_pull_requests: collection_sql.MERGED_PULL_REQUESTS,
    collection.upsert_issues: collection_sql.MERGED_ISSUES,
    collection.ingest_batch: collection_sql.LOAD_REPORT,
    collection.ingest_into_database: collection_sql.DATABASE_LOAD_REPORT,
    collection.collector_run: collection_sql.COLLECTION_REPORT,
    summaries.language_stats: summaries_sql.LANGUAGE_STATS,
    summaries.contributor_rankings: summaries_sql.CONTRIBUTOR_RANKINGS,
    summaries.repo_activity: summaries_sql.REPO_ACTIVITY,
    summaries.author_commit_counts: summaries_sql.AUTHOR_COMMIT_COUNTS,
    summaries.issue_resolution_days: summaries_sql.ISSUE_RESOLUTION_DAYS,
    summaries.issue_resolution_stats: summaries_sql.ISSUE_RESOLUTION_STATS,
    summaries.pr_success_rates: summaries_sql.PR_SUCCESS_RATES,
    summaries.contributor_scores: summaries_sql.CONTRIBUTOR_SCORES,
    summaries.repo_health_scores: summaries_sql.REPO_HEALTH_SCORES,
    summaries.health_bands: summaries_sql.HEALTH_BANDS,
    summaries.refresh_summaries: summaries_sql.SUMMARY_LISTING,
    summaries.incremental_summary_refresh: collection_sql.SUMMARY_CHANGES,
    dashboard.overview_counts: dashboard_sql.OVERVIEW_COUNTS,
    dashboard.overview_sparklines: dashboard_sql.OVERVIEW_SPARKLINES,
    dashboard.compact_numbers: dashboard_sql.COMPACT_NUMBERS,
    dashboard.languages_ranked: dashboard_sql.LANGUAGES_RANKED,
    dashboard.language_share: dashboard_sql.LANGUAGE_SHARE,
    dashboard.language_growth_projection: dashboard_sql.LANGUAGE_GROWTH_PROJECTION,
    dashboard.language_share_trend: dashboard_sql.LANGUAGE_SHARE_TREND,
    dashboard.top_contributors: dashboard_sql.TOP_CONTRIBUTORS,
    dashboard.contributor_leaderboard: dashboard_sql.CONTRIBUTOR_LEADERBOARD,
    dashboard.top_contributors_fallback: dashboard_sql.TOP_CONTRIBUTORS_BY_CONTRIBUTIONS,
    dashboard.top_health: dashboard_sql.TOP_HEALTH,
    dashboard.top_repositories: dashboard_sql.TOP_REPOSITORIES,
    dashboard.sort_leaderboard: dashboard_sql.SORTED_LEADERBOARDS,
    dashboard.commit_trend: dashboard_sql.COMMIT_TREND,
    dashboard.daily_commit_totals: dashboard_sql.DAILY_COMMIT_TOTALS,
    dashboard.recent_periods: dashboard_sql.RECENT_PERIODS,
    dashboard.trend_languages: dashboard_sql.TREND_LANGUAGES,
    dashboard.commit_series: dashboard_sql.COMMIT_SERIES,
    dashboard.commit_heatmap: dashboard_sql.COMMIT_HEATMAP,
    dashboard.commit_forecast: dashboard_sql.COMMIT_FORECAST,
    dashboard.linear_forecast: dashboard_sql.LANGUAGE_COMMIT_FORECASTS,
    dashboard.repo_commit_forecasts: dashboard_sql.REPO_COMMIT_FORECASTS,
    dashboard.commit_forecast_backtest: dashboard_sql.COMMIT_FORECAST_BACKTEST,
    dashboard.export_dashboard: dashboard_sql.EXPORT_LISTING,
    reports.language_star_growth: reports_sql.LANGUAGE_STAR_GROWTH,
    reports.technology_trends: reports_sql.TECHNOLOGY_TRENDS,
    reports.trending_repositories: reports_sql.TRENDING_REPOSITORIES,
    reports.repo_health_history: reports_sql.REPO_HEALTH_HISTORY,
    reports.issue_backlog_history: reports_sql.ISSUE_BACKLOG_HISTORY,
    reports.repo_scorecard: reports_sql.REPO_SCORECARD,
    reports.language_ecosystem_report: reports_sql.LANGUAGE_ECOSYSTEM_REPORT,
    reports.top_contributors_by_language: reports_sql.TOP_CONTRIBUTORS_BY_LANGUAGE,
    reports.contributor_concentration: reports_sql.CONTRIBUTOR_CONCENTRATION,
    reports.author_login_matches: reports_sql.AUTHOR_LOGIN_MATCHES,
    reports.related_repositories: reports_sql.RELATED_REPOSITORIES,
    reports.repo_communities: reports_sql.REPO_COMMUNITIES,
    models.repo_features: models_sql.REPO_FEATURES,
    models.training_set: models_sql.TRAINING_SET,
    models.observed_growth_labels: models_sql.OBSERVED_GROWTH_LABELS,
    models.growth_baseline_metrics: models_sql.GROWTH_BASELINE_METRICS,
    streams.stream_ingest: streams_sql.LOADED_INVENTORY,
    streams.stream_commit_trend: streams_sql.LIVE_COMMIT_TREND,
    streams.stream_commit_trend_with_lateness: streams_sql.FINAL_COMMIT_TREND,
    streams.stream_repo_health: streams_sql.LIVE_REPO_HEALTH,
    streams.stream_contributor_scores: summaries_sql.CONTRIBUTOR_SCORES,
    streams.stream_freshness_gate: streams_sql.ACCEPTED_POLLS,
    streams.stream_daily_stars: streams_sql.DAILY_STARS,
}

DATASET_SETTINGS = {
    "sample_dir": {},
    "awkward_dir": LARGE_INPUT_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Small queries are latency-bound, so run them in parallel."""
    sessions = {name: spark.newSession() for name in DATASET_SETTINGS}
    for name, settings in DATASET_SETTINGS.items():
        for key, value in settings.items():
            sessions[name].conf.set(key, value)

    def run_query(query, session, data_dir: str) -> pa.Table:
        return query(session, data_dir).toArrow()

    cases = [
        (item.callspec.params["query"], item.callspec.params["data_set"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (query, name): pool.submit(
                run_query, query, sessions[name], request.getfixturevalue(name)
            )
            for query, name in cases
        }
        pool.shutdown(cancel_futures=True)


def get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).replace(", tz=UTC", "") for field in table.schema
    }


@pytest.mark.parametrize("data_set", DATASET_SETTINGS)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, request, query, data_set):
    expected = run_sql(request.getfixturevalue(data_set), REFERENCE_SQL[query])
    actual = results[query, data_set].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or data_set != "sample_dir"
