"""Repository segmentation using k-means on log-transformed model features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.ml.features import FEATURES, SEED
from forgesight.operators.ranking import with_row_number
from forgesight.session import run_concurrently
from forgesight.sources import Scratch

NUM_SEGMENTS = 5
# k-means|| initialization finds small, distant clusters. Random initialization avoids wasting a
# cluster on an outlier, and starts with no empty clusters even when there are few distinct points.
INIT_MODES = ("k-means||", "k-means||", "random", "random")
# Every iteration lowers the cost, so a run always converges and needs no iteration limit.
UNLIMITED_ITERATIONS = 2**31 - 1
TOLERANCE = 2e-3


def repo_segments(
    features: DataFrame, scratch: Scratch, k: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Return each repository's `segment` and its `distance` to that segment's centroid.

    Segments are numbered from 1, ordered by their minimum `repo_id`. There are fewer than `k`
    only if there are fewer than `k` distinct points. Null and negative counts are treated as 0.
    """
    point = F.array(*[F.log1p(F.greatest(name, F.lit(0))) for name in FEATURES])
    points = scratch.save(features.select("repo_id", point.alias("point")))
    weighted_points = scratch.save(
        points.groupBy("point").agg(F.count("*").alias("weight"))
    )
    if weighted_points.count() <= k:
        assigned = points.withColumn("prediction", F.col("point"))
    else:
        assigned = _fit_best_clustering(weighted_points, k, seed).transform(
            _with_feature_vector(points)
        )

    dims = range(len(FEATURES))
    centroids = assigned.groupBy("prediction").agg(
        F.min("repo_id").alias("least_id"),
        F.array(*[F.avg(F.col("point")[dim]) for dim in dims]).alias("mean"),
    )
    distance = F.sqrt(
        sum((F.col("point")[dim] - F.col("mean")[dim]) ** 2 for dim in dims)
    )
    segments = F.broadcast(with_row_number(centroids, ["least_id"], "segment"))
    return assigned.join(segments, "prediction").select(
        "repo_id", "segment", distance.alias("distance")
    )


def _fit_best_clustering(weighted_points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit several models and return the one with the fewest empty clusters, then lowest cost."""
    vectors = _with_feature_vector(weighted_points)
    kmeans = KMeans(
        k=k, weightCol="weight", maxIter=UNLIMITED_ITERATIONS, tol=TOLERANCE
    )
    models = run_concurrently(
        weighted_points.sparkSession,
        [
            partial(
                kmeans.fit, vectors, {kmeans.initMode: mode, kmeans.seed: seed + offset}
            )
            for offset, mode in enumerate(INIT_MODES)
        ],
    )

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            k - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    return min(models, key=selection_key)


def _with_feature_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector("point"))
