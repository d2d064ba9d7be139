"""Tests that model training and scoring queries return rows with their documented schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgesight.queries.catalog import QUERIES

FEATURE_COLUMNS = (
    "stars int, forks int, contributors_count bigint, commit_frequency bigint"
)
DELTA_COLUMNS = (
    "current_stars int, expected_stars_next_month double, delta double, direction string,"
    " magnitude bigint"
)
EXPECTED_SCHEMAS = {
    "train_growth_model": f"repo_id bigint, {FEATURE_COLUMNS}, target double, is_test boolean,"
    " predicted double",
    "regression_metrics": "is_test boolean, n bigint, mae double, r2 double",
    "training_run_log": "model_name string, version int, is_latest boolean, n_estimators int,"
    " features string, total_rows bigint, test_rows bigint, mae double, r2 double",
    "score_repositories": f"repo_id bigint, {FEATURE_COLUMNS}, predicted_stars_next_month double",
    "growth_deltas": f"repo_id bigint, {DELTA_COLUMNS}",
    "predict_repository": f"request_id bigint, repo_id bigint, found boolean, {DELTA_COLUMNS}",
    "top_growth_predictions": "rank int, repo_id bigint, name string, current_stars int,"
    " predicted_stars double, gain double",
    "score_prediction_requests": "request_id bigint, status string, stars double, forks double,"
    " contributors double, commit_frequency double, predicted_stars_next_month double",
    "stream_score_requests": "request_id bigint, requested_at timestamp, status string,"
    " predicted_stars_next_month double",
    "train_observed_growth_model": "seq bigint, repo_id bigint, stars int, target_stars int,"
    " is_test boolean, predicted double",
    "repo_segments": "repo_id bigint, segment int, distance double",
}


@pytest.fixture(scope="module")
def results(spark, samples):
    def run_query(name: str) -> tuple[str, int]:
        result_df = QUERIES[name](spark, str(samples / "sf0.001"))
        return ", ".join(map(" ".join, result_df.dtypes)), result_df.toArrow().num_rows

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_SCHEMAS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_rows_with_expected_schema(results, name):
    schema, row_count = results[name].result()
    assert schema == EXPECTED_SCHEMAS[name]
    assert row_count > 0
