"""Labels, features and baselines built from observed star counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.functions.times import days_between, add_duration
from forgesight.ml.features import heuristic_target, signed_log_scale
from forgesight.ml.forest import ForestSpec, predict
from forgesight.ml.metrics import error_measures
from forgesight.operators.history import star_reading
from forgesight.operators.joins import salted_join
from forgesight.operators.running import aggregate_as_of
from forgesight.operators.summaries import with_row_count
from forgesight.sources import Scratch

HORIZON = timedelta(days=30)
OBSERVED_MODEL = "observed-growth-predictor"
OBSERVED_FOREST = ForestSpec(
    features=(
        "stars",
        "known_forks",
        "contributors_count",
        "commits_to_date",
        "days_watched",
        "past_growth",
    ),
    target="growth",
    row_key="seq",
    trees=40,
    max_depth=6,
    min_leaf_rows=10,
)
# The target is scaled as asinh(gain / (stars * GROWTH_UNIT)): linear below one unit and logarithmic
# above it, so that neither very large repositories nor rare spikes dominate the squared error.
GROWTH_UNIT = 0.01


def get_star_polls(observations: DataFrame) -> DataFrame:
    """Return the distinct polls with a non-null star count."""
    return observations.filter(F.col("stars").isNotNull()).distinct()


def get_latest_polls(observations: DataFrame) -> DataFrame:
    """Return each repository's latest poll with a non-null star count."""
    latest_poll = F.max_by(F.struct(*observations.columns), star_reading()).alias(
        "poll"
    )
    star_polls = observations.filter(F.col("stars").isNotNull())
    return star_polls.groupBy("repo_id").agg(latest_poll).select("poll.*")


def build_observed_growth_labels(
    observations: DataFrame, scratch: Scratch, horizon: timedelta = HORIZON
) -> DataFrame:
    """Label each poll from `get_star_polls` with `target_at` and `target_stars`.

    A forward as-of join selects the repository's earliest poll at least `horizon` later, breaking
    ties by lowest `seq`. Unmatched polls are dropped.
    """
    polls = scratch.save(get_star_polls(observations))
    matched = aggregate_as_of(
        polls,
        polls,
        "target",
        F.min,
        star_reading(),
        key="repo_id",
        probe_time=add_duration("collected_at", horizon),
        event_time=F.col("collected_at"),
        scratch=scratch,
        forward=True,
    )
    return matched.filter(F.col("target").isNotNull()).select(
        *polls.columns,
        F.col("target.collected_at").alias("target_at"),
        F.col("target.stars").alias("target_stars"),
    )


def with_commits_to_date(
    polls: DataFrame, commits: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add `commits_to_date`, the number of the repository's commits at or before each poll."""
    polls_with_commits = aggregate_as_of(
        polls,
        commits,
        "commits_to_date",
        F.sum,
        F.lit(1).cast("long"),
        key="repo_id",
        probe_time=F.col("collected_at"),
        event_time=F.col("commit_date"),
        scratch=scratch,
    )
    return polls_with_commits.fillna(0, ["commits_to_date"])


def evaluate_growth_baselines(
    labels: DataFrame, commits: DataFrame, scratch: Scratch
) -> DataFrame:
    """Evaluate the no-change and heuristic baselines on `build_observed_growth_labels` output."""
    labels_with_forks = scratch.save(labels.filter(F.col("forks").isNotNull()))
    evaluation_set = with_commits_to_date(labels_with_forks, commits, scratch)
    baselines = {
        "no_change": F.col("stars"),
        "label_formula": heuristic_target(
            F.col("stars"), F.col("forks"), F.col("commits_to_date")
        ),
    }
    metrics = [
        F.struct(
            F.lit(name).alias("predictor"),
            *error_measures(prediction, F.col("target_stars")),
        )
        for name, prediction in baselines.items()
    ]
    return evaluation_set.agg(F.array(*metrics).alias("results")).select(
        F.inline("results")
    )


def build_observed_features(
    polls: DataFrame,
    observations: DataFrame,
    contributors: DataFrame,
    commits: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Add the `OBSERVED_FOREST` features to `polls`, a subset of `get_star_polls(observations)`.

    All features except the contributor count are point-in-time correct. They use only the poll's
    own counts, the commits to date, and the star growth rate since the repository's first poll.
    """
    repos = observations.groupBy("repo_id").agg(
        F.min(star_reading()).alias("first_poll")
    )
    polls_with_commits, repos = scratch.save_all(
        [
            with_commits_to_date(polls, commits, scratch),
            with_row_count(repos, contributors, "contributors_count"),
        ]
    )
    days_observed = days_between("first_poll.collected_at", "collected_at")
    gain_per_day = (
        F.col("stars").cast("long") - F.col("first_poll.stars")
    ) / F.greatest(days_observed, F.lit(1))
    features = {
        "known_forks": F.coalesce("forks", F.lit(-1)),
        "days_watched": days_observed,
        "past_growth": _scale_growth(gain_per_day * HORIZON.days),
    }
    return (
        salted_join(polls_with_commits, repos, "repo_id")
        .withColumns(features)
        .drop("first_poll")
    )


def with_growth_target(labels: DataFrame) -> DataFrame:
    """Add the `OBSERVED_FOREST` target column to the output of `build_observed_growth_labels`."""
    gain = F.col("target_stars").cast("long") - F.col("stars")
    return labels.withColumn(OBSERVED_FOREST.target, _scale_growth(gain))


def predict_observed(model: Transformer | None, features: DataFrame) -> DataFrame:
    """Add the `predicted` star count to the output of `build_observed_features`.

    Falls back to the current star count if `model` is None.
    """
    if model is None:
        return features.withColumn("predicted", F.col("stars").cast("double"))
    gain = F.sinh("predicted") * _growth_unit()
    return predict(model, features, "predicted").withColumn(
        "predicted", F.col("stars") + gain
    )


def _scale_growth(gain: Column) -> Column:
    return signed_log_scale(gain / _growth_unit())


def _growth_unit() -> Column:
    return F.greatest(F.col("stars") * GROWTH_UNIT, F.lit(1.0))
