"""The feature table shared by training and scoring, its label, and reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.operators.summaries import with_row_count

FEATURES = ("stars", "forks", "contributors_count", "commit_frequency")
TARGET = "target_stars_next_month"
SEED = 42
TEST_FRACTION = 0.2

# Coefficients of the heuristic label: stars gained per fork, per commit, and a constant term.
STARS_PER_FORK = 0.5
STARS_PER_COMMIT = 0.1
BASE_GROWTH = 10


def build_repo_features(
    repositories: DataFrame,
    contributors: DataFrame,
    commits: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Return `repo_id`, the four `FEATURES` and any `extra_columns` for every repository.

    Null stars and forks are preserved. `commit_frequency` is a commit count, not a rate.
    """
    repos = repositories.withColumnRenamed("id", "repo_id")
    repos = with_row_count(repos, contributors, "contributors_count")
    return with_row_count(repos, commits, "commit_frequency").select(
        "repo_id", *FEATURES, *extra_columns
    )


def heuristic_target(stars: Column, forks: Column, commits: Column) -> Column:
    """Estimate next month's stars as a proxy label for stores without star history.

    The label is derived from the features, so a good fit does not show that a model predicts real
    growth. The `observed` module trains on actual star counts.
    """
    return stars + forks * STARS_PER_FORK + commits * STARS_PER_COMMIT + BASE_GROWTH


def signed_log_scale(value: Column) -> Column:
    """Apply the inverse of `F.sinh`: linear near 0 and logarithmic beyond, for either sign.

    `F.asinh` alone loses all precision on large negative values.
    """
    return F.signum(value) * F.asinh(F.abs(value * 1.0))


def uniform_hash(key: Column | str, seed: int = SEED) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), independent of row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def split_train_test(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `is_test`, which is true for all rows of about `test_fraction` of the repositories."""
    return df.withColumn("is_test", uniform_hash("repo_id", seed) < test_fraction)


def build_training_set(features: DataFrame) -> DataFrame:
    """Drop repositories with null stars or forks, then add the label and train/test split."""
    target = heuristic_target(F.col("stars"), F.col("forks"), F.col("commit_frequency"))
    return split_train_test(
        features.dropna(subset=["stars", "forks"]).withColumn(TARGET, target)
    )
