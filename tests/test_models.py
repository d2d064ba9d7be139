"""Tests for model training, the registry and scoring. Forests are evaluated on held-out rows."""

from __future__ import annotations

import math
import re
from dataclasses import replace
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from forgesight.ml import features, observed, registry, scoring, segments
from forgesight.ml.features import FEATURES, TARGET
from forgesight.plans import predictions, training
from forgesight.queries import models
from forgesight.queries.models_sql import (
    MOST_STARRED_FEATURES,
    OBSERVED_GROWTH_LABELS,
    REPO_FEATURES,
)
from forgesight.sources import Scratch, TableFolder, TableStore
from tests import by_hand
from tests.support import (
    assert_same_rows,
    index_by_key,
    days,
    create_df,
    collect_rows,
    run_sql,
    values,
    write_input_tables,
)


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    """Train the growth model on the sample data and return its store and the scored rows."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("models")))
    return store, training.train_growth_model(
        TableFolder(spark, sample_dir), store, Scratch(spark)
    )


@pytest.fixture(scope="module")
def formula(spark):
    """Return a stub model whose predictions match `predict_by_formula`."""
    prediction_expr = "stars + forks / 4 - contributors_count * 2 + commit_frequency"
    return SQLTransformer(
        statement=f"SELECT *, {prediction_expr} AS prediction FROM __THIS__"
    )


def predict_by_formula(stars, forks, contributors, commits) -> float:
    return (stars or 0) + (forks or 0) / 4 - contributors * 2 + commits


def assert_beats_mean_baseline(scored_rows: list[dict]) -> None:
    train_targets = [row[TARGET] for row in scored_rows if not row["is_test"]]
    test_rows = [row for row in scored_rows if row["is_test"]]
    baseline = mean(train_targets)
    model_error = median(abs(row["predicted"] - row[TARGET]) for row in test_rows)
    assert model_error <= median(abs(baseline - row[TARGET]) for row in test_rows) / 4
    predicted = values(scored_rows, "predicted")
    assert min(train_targets) <= predicted[0] and predicted[-1] <= max(train_targets)


def make_labelled_repos(spark, count: int, stars_expr: str):
    """Build a synthetic training set. `stars_expr` is SQL over `u`, which is uniform in (0, 1]."""
    uniform_df = spark.range(count).selectExpr(
        "id AS repo_id", f"(id + 1) / {count} AS u"
    )
    return features.build_training_set(
        uniform_df.selectExpr(
            "repo_id",
            f"int({stars_expr}) AS stars",
            "int(repo_id % 50) AS forks",
            "repo_id % 7 AS contributors_count",
            "repo_id % 11 AS commit_frequency",
        )
    )


def test_growth_model_beats_baseline_and_logs_training_run(trained):
    store, scored_df = trained
    rows = collect_rows(scored_df)
    assert 0.12 <= mean(row["is_test"] for row in rows) <= 0.28
    assert_beats_mean_baseline(rows)

    (run,) = collect_rows(registry.training_run_log(store))
    assert (run["n_estimators"], run["features"]) == (100, ", ".join(FEATURES))
    assert registry.load_model(store).stages[1].getNumTrees == 100
    assert (run["total_rows"], run["test_rows"]) == (
        len(rows),
        sum(values(rows, "is_test")),
    )
    for metric in ("mae", "r2"):
        evaluator = RegressionEvaluator(
            predictionCol="predicted", labelCol=TARGET, metricName=metric
        )
        assert run[metric] == pytest.approx(
            evaluator.evaluate(scored_df.where("is_test"))
        )


def test_small_id_filter_is_pushed_down_to_every_scan(spark, sample_dir, capsys):
    source = TableFolder(spark, sample_dir)
    expected = collect_rows(run_sql(sample_dir, MOST_STARRED_FEATURES))[:2]
    features_df = training.read_features(source, [None, *values(expected, "repo_id")])
    assert_same_rows(features_df, expected)
    features_df.explain("formatted")
    pushed_filters = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert len(pushed_filters) == 3 and all("In(" in line for line in pushed_filters)


@pytest.mark.parametrize(
    "query",
    [
        models.train_growth_model,
        models.regression_metrics,
        models.training_run_log,
        models.tune_growth_model,
        models.train_observed_growth_model,
        models.repo_segments,
    ],
)
def test_training_on_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


@pytest.mark.parametrize(
    "query",
    [
        models.score_repositories,
        models.growth_deltas,
        models.predict_repository,
        models.top_growth_predictions,
        models.score_prediction_requests,
    ],
)
def test_scoring_without_model_raises(spark, empty_dir, query):
    with pytest.raises(registry.ModelNotFoundError, match="train one first"):
        query(spark, empty_dir)


def test_scoring_jobs_match_saved_model_predictions(spark, trained, sample_dir):
    (store, scored_df), source = trained, TableFolder(spark, sample_dir)
    rows_by_repo = index_by_key(
        predictions.score_repositories(source, store), "repo_id"
    )
    predicted = {
        repo_id: row[scoring.PREDICTION_COLUMN] for repo_id, row in rows_by_repo.items()
    }
    assert len(predicted) == source.read("repositories").count()
    assert all(
        predicted[row["repo_id"]] == row["predicted"] for row in collect_rows(scored_df)
    )

    body_columns = [
        "stars",
        "forks",
        F.col("contributors_count").alias("contributors"),
        "commit_frequency",
    ]
    raw_requests_df = store.read(predictions.PREDICTIONS).select(
        "repo_id", F.current_timestamp(), F.to_json(F.struct(*body_columns))
    )
    for _ in range(2):
        requests_df = raw_requests_df.toDF("request_id", "requested_at", "body")
        responses_df = predictions.score_prediction_requests(requests_df, store)
        assert values(responses_df, "request_id", scoring.PREDICTION_COLUMN) == sorted(
            predicted.items()
        )

    lookups_df = predictions.predict_repositories(
        source.read("repo_lookups"), source, store
    )
    rounded = values(lookups_df.where("found"), "repo_id", "expected_stars_next_month")
    watchlist_df = predictions.repositories_to_watch(source, store)
    rounded += values(watchlist_df, "repo_id", "predicted_stars")
    assert all(
        stars == pytest.approx(predicted[repo_id], abs=0.005)
        for repo_id, stars in rounded
    )


def test_score_lookups_returns_one_row_per_request(
    spark, formula, awkward, awkward_dir, large_inputs
):
    features_by_repo = index_by_key(run_sql(awkward_dir, REPO_FEATURES), "repo_id")

    def build_expected_response(repo_id: int | None) -> tuple:
        if repo_id not in features_by_repo:
            return repo_id, False, *[None] * 5
        stars = features_by_repo[repo_id]["stars"]
        predicted = predict_by_formula(*map(features_by_repo[repo_id].get, FEATURES))
        delta = predicted - (stars or 0)
        direction = "up" if delta >= 0 else "down"
        return (
            repo_id,
            True,
            stars,
            predicted,
            delta,
            direction,
            abs(math.floor(delta + 0.5)),
        )

    source = TableFolder(spark, awkward_dir)
    result_df = scoring.score_lookups(
        formula, source.read("repo_lookups"), training.read_features(source)
    )
    expected = {
        (row["request_id"], *build_expected_response(row["repo_id"]))
        for row in awkward["repo_lookups"]
    }
    assert values(result_df, *result_df.columns) == sorted(expected)


def test_watchlist_ranks_most_starred_repos_by_predicted_gain(
    spark, formula, awkward_dir
):
    candidates = collect_rows(run_sql(awkward_dir, MOST_STARRED_FEATURES))
    gains = {
        r["repo_id"]: predict_by_formula(*map(r.get, FEATURES)) - (r["stars"] or 0)
        for r in candidates
    }
    top_gains = sorted(gains.items(), key=lambda pair: -pair[1])[:10]

    tables = map(
        TableFolder(spark, awkward_dir).read,
        ("repositories", "contributors", "commits"),
    )
    result = values(
        scoring.top_growth_predictions(formula, *tables), "rank", "repo_id", "gain"
    )
    assert result == [(rank, *pair) for rank, pair in enumerate(top_gains, start=1)]


def test_requests_are_validated_individually(spark, formula, awkward, sample_dir):
    def parse_number(value) -> float:
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r"[-+.\deE]+", value
        )
        value = by_hand.parse(value) if is_numeric_string else value
        return float(value) if type(value) in (int, float) else math.nan

    def build_expected_response(request: dict) -> dict:
        body = by_hand.parse(request["body"])
        fields = body if isinstance(body, dict) else {}
        numbers = {key: parse_number(fields.get(key)) for key in scoring.REQUEST_KEYS}
        numbers[scoring.PREDICTION_COLUMN] = predict_by_formula(*numbers.values())
        if all(map(math.isfinite, numbers.values())):
            return {"request_id": request["request_id"], "status": "ok", **numbers}
        return {
            "request_id": request["request_id"],
            "status": "invalid",
            **dict.fromkeys(numbers),
        }

    requests = awkward["predict_requests"] + collect_rows(
        run_sql(sample_dir, "FROM predict_requests")
    )
    result_df = scoring.score_requests(
        formula, create_df(spark, "predict_requests", requests)
    )
    assert_same_rows(
        result_df.drop("requested_at", "reason"), map(build_expected_response, requests)
    )
    assert all(
        (row["reason"] is None) == (row["status"] == "ok")
        for row in collect_rows(result_df)
    )


def test_tuning_publishes_depth_with_lowest_mean_mae(
    spark, store, awkward_dir, monkeypatch
):
    monkeypatch.setattr(models, "empty_store", lambda session: store)
    result_df = models.tune_growth_model(spark, awkward_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == (
        "max_depth int, fold int, total_rows bigint, test_rows bigint, mae double,"
        " mean_mae double, is_best boolean"
    )
    trials = collect_rows(result_df)
    assert values(trials, "max_depth", "fold") == [
        (d, f) for d in (4, 8, 12) for f in (1, 2, 3)
    ]
    assert sum(values(trials, "test_rows")) == 3 * trials[0]["total_rows"]

    mae_by_depth = {
        d: mean(row["mae"] for row in trials if row["max_depth"] == d)
        for d in (4, 8, 12)
    }
    best_depth = min(mae_by_depth, key=mae_by_depth.get)
    for row in trials:
        assert row["mean_mae"] == pytest.approx(mae_by_depth[row["max_depth"]])
        assert row["is_best"] == (row["max_depth"] == best_depth)
    assert registry.load_model(store).stages[1].getMaxDepth() == best_depth


def test_observed_growth_beats_naive_baseline_on_held_out_repos(
    spark, store, scratch, sample_dir
):
    source = TableFolder(spark, sample_dir)
    polls_df = source.read("repo_observations")
    scored_rows = collect_rows(
        training.train_observed_growth_model(polls_df, source, store, scratch)
    )
    split_assignments = set(values(scored_rows, "repo_id", "is_test"))
    assert len(split_assignments) == len(dict(split_assignments))
    assert 0.12 <= mean(dict(split_assignments).values()) <= 0.28

    test_rows = [row for row in scored_rows if row["is_test"]]
    errors = [abs(row["predicted"] - row["target_stars"]) for row in test_rows]
    assert (
        median(errors)
        < median(abs(row["stars"] - row["target_stars"]) for row in test_rows) / 2
    )
    (run,) = collect_rows(registry.training_run_log(store))
    assert (run["model_name"], run["mae"]) == (
        observed.OBSERVED_MODEL,
        pytest.approx(mean(errors)),
    )


def test_backtested_forecasts_beat_naive_baseline(spark, sample_dir, tmp_path):
    history = collect_rows(
        run_sql(
            sample_dir, f"FROM repo_observations WHERE collected_at < '{days(-40)}'"
        )
    )
    history_dir = write_input_tables(tmp_path, {"repo_observations": history})
    forecasts = index_by_key(
        models.forecast_observed_growth(spark, history_dir), "repo_id"
    )
    poll_times = values(
        [row for row in history if row["stars"] is not None], "repo_id", "collected_at"
    )
    assert values(forecasts.values(), "repo_id", "collected_at") == list(
        dict(poll_times).items()
    )

    labelled_forecasts = [
        row | forecasts[row["repo_id"]]
        for row in collect_rows(run_sql(sample_dir, OBSERVED_GROWTH_LABELS))
        if row["collected_at"] == forecasts.get(row["repo_id"], {}).get("collected_at")
    ]
    model_error, baseline_error = (
        median(
            abs(row[prediction_col] - row["target_stars"]) for row in labelled_forecasts
        )
        for prediction_col in ("predicted_stars", "stars")
    )
    assert model_error < baseline_error / 2


def test_observed_growth_predictions_are_finite_on_edge_cases(spark, awkward_dir):
    scored_rows = collect_rows(models.train_observed_growth_model(spark, awkward_dir))
    labels = run_sql(awkward_dir, OBSERVED_GROWTH_LABELS)
    assert values(scored_rows, "seq", "target_stars") == values(
        labels, "seq", "target_stars"
    )
    assert all(math.isfinite(row["predicted"]) for row in scored_rows)


def test_observed_features_do_not_leak_future_data(spark, scratch, awkward):
    def build_features_as_of(as_of) -> list[dict]:
        observations = [
            row for row in awkward["repo_observations"] if row["collected_at"] <= as_of
        ]
        commits = [
            row for row in awkward["commits"] if (row["commit_date"] or cutoff) <= as_of
        ]
        return collect_rows(
            observed.build_observed_features(
                observed.get_star_polls(create_df(spark, "repo_observations", history)),
                create_df(spark, "repo_observations", observations),
                create_df(spark, "contributors", awkward["contributors"]),
                create_df(spark, "commits", commits),
                scratch,
            )
        )

    cutoff = days(-40)
    history = [
        row for row in awkward["repo_observations"] if row["collected_at"] <= cutoff
    ]
    assert_same_rows(build_features_as_of(cutoff), build_features_as_of(days(999)))


def compute_min_kmeans_cost(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(200):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
            labels = squared_distances.argmin(1)
            centroids = np.array(
                [points[labels == n].mean(0) for n in np.unique(labels)]
            )
        costs.append(squared_distances.min(1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segment_cost_is_close_to_kmeans_with_restarts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features_pdf = run_sql(data_dir, f"{REPO_FEATURES} ORDER BY id").to_pandas()[
        list(FEATURES)
    ]
    points = np.log1p(features_pdf.fillna(0).clip(lower=0).to_numpy(float))
    result = values(
        models.repo_segments(spark, data_dir), "repo_id", "segment", "distance"
    )
    _, segment_ids, reported_distances = zip(*result, strict=True)
    assert list(dict.fromkeys(segment_ids)) == [1, 2, 3, 4, 5]

    labels = np.array(segment_ids) - 1
    centroids = np.array([points[labels == n].mean(0) for n in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(distances[np.arange(len(labels)), labels], reported_distances)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert np.square(reported_distances).sum() <= 1.15 * compute_min_kmeans_cost(
        points, 5
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, scratch, different):
    feature_exprs = [f"least(id, {different - 1}) AS {name}" for name in FEATURES]
    result_df = segments.repo_segments(
        spark.range(99).selectExpr("id repo_id", *feature_exprs), scratch
    )
    expected = [
        {"repo_id": n, "segment": min(n + 1, different), "distance": 0}
        for n in range(99)
    ]
    assert_same_rows(result_df, expected)
