"""Feature drift between prediction requests and the training baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.functions.times import utc_day
from forgesight.ml.features import FEATURES, signed_log_scale
from forgesight.ml.scoring import REQUEST_KEYS, parse_requests
from forgesight.operators.running import with_running_aggregate
from forgesight.sources import Scratch

# Cumulative counts are partitioned into blocks of values that differ by about 0.1%.
BLOCKS_PER_LOG_UNIT = 1_000


def compute_request_drift(
    requests: DataFrame, baseline: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the valid request count, out-of-range count and drift distance per day and feature.

    The distance is the Kolmogorov-Smirnov statistic: the maximum difference between the request and
    baseline empirical CDFs. The maximum occurs at or just below a value seen that day, so only
    those values are evaluated.
    """
    valid_requests = (
        parse_requests(requests)
        .filter(F.col("problem").isNull())
        .dropDuplicates(["request_id"])
    )
    daily_requests = valid_requests.withColumn("period", utc_day("requested_at"))
    request_hist, baseline_hist = scratch.save_all(
        [_build_histogram(daily_requests, "period"), _build_histogram(baseline)]
    )
    baseline_stats = baseline_hist.groupBy("feature").agg(
        F.sum("count").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    padded_baseline_hist = (
        baseline_hist.unionByName(
            request_hist.drop("period").withColumn("count", F.lit(0))
        )
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("count"))
    )
    baseline_cdf = (
        _with_cumulative_counts(padded_baseline_hist, "feature")
        .join(F.broadcast(baseline_stats), "feature")
        .select(
            "feature",
            "value",
            (F.col("so_far") / F.col("total")).alias("share_at"),
            ((F.col("so_far") - F.col("count")) / F.col("total")).alias("share_below"),
            F.col("value").between(F.col("least"), F.col("most")).alias("in_range"),
        )
    )

    daily_totals = request_hist.groupBy("period", "feature").agg(
        F.sum("count").alias("request_count")
    )
    cumulative_count = F.col("so_far")
    request_count = F.col("request_count")
    cdf_diff = F.greatest(
        F.abs(cumulative_count / request_count - F.col("share_at")),
        F.abs(
            (cumulative_count - F.col("count")) / request_count - F.col("share_below")
        ),
    )
    out_of_range_count = F.when(F.col("in_range"), 0).otherwise(F.col("count"))
    return (
        _with_cumulative_counts(
            request_hist.withColumn("series", F.struct("period", "feature")), "series"
        )
        .join(baseline_cdf, ["feature", "value"])
        .join(F.broadcast(daily_totals), ["period", "feature"])
        .groupBy("period", "feature", "request_count")
        .agg(
            F.sum(out_of_range_count).alias("out_of_range"),
            F.max(cdf_diff).alias("distance"),
        )
    )


def _build_histogram(df: DataFrame, *group_columns: str) -> DataFrame:
    feature_columns = [
        F.col(name).cast("double").alias(key)
        for name, key in zip(FEATURES, REQUEST_KEYS)
    ]
    long_form = df.select(*group_columns, *feature_columns).unpivot(
        list(group_columns), list(REQUEST_KEYS), "feature", "value"
    )
    return long_form.groupBy(*group_columns, "feature", "value").count()


def _with_cumulative_counts(histogram: DataFrame, group_column: str) -> DataFrame:
    block = F.floor(signed_log_scale(F.col("value")) * BLOCKS_PER_LOG_UNIT)
    return with_running_aggregate(
        histogram,
        "so_far",
        F.sum,
        F.col("count"),
        group=group_column,
        block=block,
        order=["value"],
    )
