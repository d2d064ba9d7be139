"""Overview cards and leaderboards.

Descending sorts put nulls first, as SQL databases do, and break ties by the row's key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgesight.functions.display import compact_number, medal_for_rank
from forgesight.functions.rounding import divide_rounded, percentage
from forgesight.operators.joins import union_all
from forgesight.operators.ranking import with_row_number, top_k
from forgesight.operators.summaries import health_bands, with_row_count

OVERVIEW_TABLES = ("repositories", "contributors", "commits", "issues")
SORT_KEYS = ("stars", "forks", "commit_count", "health_score")
SORT_SIGNS = {"asc": 1, "desc": -1}


def overview_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, both as a number and as a compact display string."""
    counts = union_all(
        df.select(F.lit(name).alias("metric"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return counts.withColumn("display", compact_number(F.col("row_count")))


def compact_numbers(repositories: DataFrame, commits: DataFrame) -> DataFrame:
    """Format each repository's star, fork and commit counts as compact display strings."""
    counts = with_row_count(
        repositories.withColumnRenamed("id", "repo_id"), commits, "commits"
    )
    text_cols = [
        compact_number(F.col(c)).alias(f"{c}_text")
        for c in ("stars", "forks", "commits")
    ]
    return counts.select("repo_id", *text_cols)


def languages_ranked(stats: DataFrame) -> DataFrame:
    """Rank all rows of `language_stats` by descending repository count."""
    return with_row_number(
        stats.select("language", "repo_count"), [F.desc("repo_count"), "language"]
    )


def language_share(stats: DataFrame) -> DataFrame:
    """Return `languages_ranked` with each language's share of repositories with a known language."""
    total = F.sum("repo_count").over(Window.partitionBy())
    return languages_ranked(stats).withColumn(
        "share_pct", percentage(F.col("repo_count"), total)
    )


def language_growth_projection(
    stats: DataFrame, step_pct: int = 4, k: int = 5
) -> DataFrame:
    """Return the `k` languages with the largest projected gain in repositories.

    This rank-based heuristic assumes each language grows `step_pct` percentage points faster than
    the one ranked below it. See `history.language_star_growth` for measured growth.
    """
    language_count = F.count("*").over(Window.partitionBy())
    growth = (language_count - F.col("place") + 1) * step_pct
    projected = (
        languages_ranked(stats)
        .withColumnRenamed("rank", "place")
        .withColumn("growth", growth)
        .withColumn(
            "projected",
            divide_rounded(F.col("repo_count") * (F.col("growth") + 100), 100),
        )
    )
    gain = F.col("projected") - F.col("repo_count")
    return top_k(projected, [gain.desc(), "place"], k).select(
        "rank",
        "language",
        "repo_count",
        "projected",
        F.col("growth").cast("double").alias("growth_pct"),
    )


def top_contributors(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` contributors by `score`."""
    return top_k(
        scores.drop("computed_at"), [F.desc_nulls_first("score"), "username"], k
    )


def top_contributors_by_contributions(rankings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows of `contributor_rankings`, using total contributions as `score`."""
    scores = rankings.select("username", F.col("total_contributions").alias("score"))
    return top_contributors(scores, k)


def contributor_leaderboard(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return `top_contributors` with medals and each score as a percentage of the highest shown."""
    pct = percentage(F.col("score"), F.max("score").over(Window.partitionBy()))
    return top_contributors(scores, k).withColumns(
        {
            "pct_of_max": F.when(pct > 100, 100.0).otherwise(pct),
            "medal": medal_for_rank(F.col("rank")),
        }
    )


def top_health(health: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` repositories by health score, with their gauges and bands."""
    scores = health.select("repo_id", "name", "health_score")
    return health_bands(
        top_k(scores, [F.desc_nulls_first("health_score"), "repo_id"], k)
    )


@dataclass(frozen=True)
class RankedRepositories:
    """A small in-memory DataFrame of repositories with a `rank` column, plus their ids."""

    repositories: DataFrame
    ids: Sequence[int]

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to these repositories, using a predicate that is pushed down to the scan."""
        return df.filter(F.col("repo_id").isin(*self.ids))


def get_most_starred(repositories: DataFrame, k: int) -> RankedRepositories:
    """Collect the top `k` repositories by stars in a single scan."""
    ranked = top_k(repositories, [F.desc_nulls_first("stars"), "id"], k)
    arrow_table = ranked.toArrow()
    in_memory_df = repositories.sparkSession.createDataFrame(arrow_table, ranked.schema)
    return RankedRepositories(in_memory_df, arrow_table["id"].to_pylist())


def top_repositories(
    top_repos: RankedRepositories, commits: DataFrame, health: DataFrame
) -> DataFrame:
    """Add the commit count and a nullable health score to the result of `get_most_starred`."""
    repositories = top_repos.repositories.withColumn("repo_id", F.col("id"))
    scores = top_repos.rows_of(health).select("repo_id", "health_score")
    return (
        with_row_count(repositories, top_repos.rows_of(commits), "commit_count")
        .join(scores, "repo_id", "left")
        .select(
            "rank",
            "id",
            F.col("full_name").alias("name"),
            "language",
            "stars",
            "forks",
            "commit_count",
            "health_score",
        )
    )


def sort_leaderboard(
    leaderboard: DataFrame,
    keys: Sequence[str] = SORT_KEYS,
    directions: Sequence[str] = tuple(SORT_SIGNS),
) -> DataFrame:
    """Re-rank the output of `top_repositories` for each sort key and direction.

    Nulls sort as -1, and ties keep the original order by stars.
    """
    sort_specs = [
        F.struct(
            F.lit(key).alias("sort_key"),
            F.lit(direction).alias("direction"),
            F.lit(SORT_SIGNS[direction]).alias("sign"),
            F.coalesce(F.col(key).cast("double"), F.lit(-1.0)).alias("sort_value"),
        )
        for key in keys
        for direction in directions
    ]
    rank_window = Window.partitionBy("sort_key", "direction").orderBy(
        F.col("sort_value") * F.col("sign"), "rank"
    )
    return leaderboard.select(
        "rank", "id", "name", F.inline(F.array(*sort_specs))
    ).select(
        "sort_key",
        "direction",
        F.row_number().over(rank_window).alias("rank"),
        "id",
        "name",
        "sort_value",
    )
