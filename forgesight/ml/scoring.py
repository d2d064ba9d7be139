"""Star predictions for repositories and prediction requests.

`model` is any MLlib transformer that reads the four feature columns and adds `prediction`.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.functions.display import growth_delta, star_gain
from forgesight.functions.json_values import (
    JsonField,
    JsonType,
    parse_value,
    parse_record,
)
from forgesight.ml.features import FEATURES, build_repo_features
from forgesight.ml.forest import predict
from forgesight.operators.joins import salted_join
from forgesight.operators.leaderboards import get_most_starred
from forgesight.operators.ranking import top_k

PREDICTION_COLUMN = "predicted_stars_next_month"
# JSON keys of a prediction request, in the same order as `FEATURES`.
REQUEST_KEYS = ("stars", "forks", "contributors", "commit_frequency")


def score_repositories(model: Transformer, features: DataFrame) -> DataFrame:
    """Add next month's predicted stars to `build_repo_features` rows, filling null counts with 0."""
    return predict(model, features.fillna(0, list(FEATURES)), PREDICTION_COLUMN)


def growth_deltas(model: Transformer, features: DataFrame) -> DataFrame:
    """Return each repository's current stars, predicted stars next month, and the delta."""
    scored = score_repositories(
        model, features.withColumn("current_stars", F.col("stars"))
    )
    expected = F.round(PREDICTION_COLUMN, 2).alias("expected_stars_next_month")
    return scored.select("repo_id", "current_stars", expected).withColumns(
        growth_delta(F.col("expected_stars_next_month"), F.col("current_stars"))
    )


def score_lookups(
    model: Transformer, lookups: DataFrame, features: DataFrame
) -> DataFrame:
    """Return `growth_deltas` for each lookup, deduplicated by `request_id`.

    Each requested repository is scored only once. `found` is false for an unknown `repo_id`.
    """
    requests = lookups.select("request_id", "repo_id").dropDuplicates(["request_id"])
    requested_features = features.join(
        lookups.select("repo_id").distinct(), "repo_id", "left_semi"
    )
    deltas = growth_deltas(model, requested_features)
    responses = salted_join(
        requests, deltas.withColumn("found", F.lit(True)), "repo_id", "left"
    )
    return responses.fillna(False, ["found"]).select(
        "request_id", "repo_id", "found", *deltas.drop("repo_id").columns
    )


def top_growth_predictions(
    model: Transformer,
    repositories: DataFrame,
    contributors: DataFrame,
    commits: DataFrame,
    pool_size: int = 50,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` predicted star gains among the `pool_size` most starred repositories."""
    most_starred = get_most_starred(repositories, pool_size)
    features = build_repo_features(
        most_starred.repositories.withColumn("current_stars", F.col("stars")),
        most_starred.rows_of(contributors),
        most_starred.rows_of(commits),
        "rank",
        "full_name",
        "current_stars",
    )
    predicted = F.round(PREDICTION_COLUMN, 2)
    gains = score_repositories(model, features).select(
        F.col("rank").alias("pool_rank"),
        "repo_id",
        F.col("full_name").alias("name"),
        "current_stars",
        predicted.alias("predicted_stars"),
        star_gain(predicted, F.col("current_stars")).alias("gain"),
    )
    return top_k(gains, [F.desc("gain"), "pool_rank"], k).drop("pool_rank")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse `FEATURES` from each JSON `body`, reporting any validation error in `problem`."""
    fields = [
        JsonField(path, JsonType.NUMBER, feature, nullable=False)
        for path, feature in zip(REQUEST_KEYS, FEATURES, strict=True)
    ]
    record = parse_value(F.col("body"), lambda value: parse_record(value, fields))
    return requests.select("request_id", "requested_at", F.inline(F.array(record)))


def score_requests(model: Transformer, requests: DataFrame) -> DataFrame:
    """Validate and score each `body`. Invalid requests get a `reason` and null numeric columns."""

    def if_valid(value: Column | str) -> Column:
        return F.when(F.col("problem").isNull(), value)

    return score_repositories(model, parse_requests(requests)).select(
        "request_id",
        "requested_at",
        if_valid("ok").otherwise("invalid").alias("status"),
        *[
            if_valid(F.col(name)).alias(key)
            for name, key in zip(FEATURES, REQUEST_KEYS)
        ],
        if_valid(F.col(PREDICTION_COLUMN)).alias(PREDICTION_COLUMN),
        F.col("problem").alias("reason"),
    )
