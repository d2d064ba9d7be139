"""Dashboard feeds, served from stored tables or exported as JSON Lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.operators import leaderboards, summaries, trends
from forgesight.operators.joins import union_all
from forgesight.schemas import SUMMARY_TABLES, empty_table
from forgesight.sources import TableSource
from forgesight.sources.files import escape_glob
from forgesight.sources.publish import FORMAT_OPTIONS, publish_folders

# The (key column, value column) of each feed in the export listing.
FEED_LISTING_COLUMNS = {
    "overview_counts": ("metric", "row_count"),
    "language_share": ("language", "repo_count"),
    "contributor_leaderboard": ("username", "score"),
    "top_health": ("repo_id", "health_score"),
    "top_repositories": ("id", "stars"),
    "commit_trend": ("language", "commit_count"),
}


def serve_top_contributors(source: TableSource, k: int = 10) -> DataFrame:
    """Return the top `k` users by stored score, or by contributions if no score table exists."""
    if source.has("contributor_scores"):
        return leaderboards.top_contributors(source.read("contributor_scores"), k)
    rankings = summaries.contributor_rankings(source.read("contributors"))
    return leaderboards.top_contributors_by_contributions(rankings, k)


def serve_top_health(source: TableSource, k: int = 20) -> DataFrame:
    """Return the top `k` repositories by stored health score; empty if that table is missing."""
    return leaderboards.top_health(_read_health_scores(source), k)


def serve_top_repositories(source: TableSource, k: int = 20) -> DataFrame:
    """Return the `k` most starred repositories, with null health if the health table is missing."""
    snapshot = source.snapshot()
    top_repos = leaderboards.get_most_starred(snapshot.read("repositories"), k)
    return leaderboards.top_repositories(
        top_repos, snapshot.read("commits"), _read_health_scores(snapshot)
    )


class LiveFeeds:
    """The six feeds that need no model, computed from a single snapshot of the base tables."""

    def __init__(self, source: TableSource) -> None:
        self._read = source.snapshot().read

    def overview_counts(self) -> DataFrame:
        """Count the stored repositories, contributors, commits and issues."""
        return leaderboards.overview_counts(
            {name: self._read(name) for name in leaderboards.OVERVIEW_TABLES}
        )

    def language_share(self) -> DataFrame:
        """Rank all languages by repository count."""
        return leaderboards.language_share(
            summaries.language_stats(self._read("repositories"))
        )

    def contributor_leaderboard(self, k: int = 10) -> DataFrame:
        """Return the top `k` contributors by productivity score."""
        scores = summaries.contributor_scores(
            self._read("contributors"), self._read("commits")
        )
        return leaderboards.contributor_leaderboard(scores, k)

    def top_health(self, k: int = 20) -> DataFrame:
        """Return the top `k` repositories by health score."""
        tables = map(self._read, ("repositories", "pull_requests", "issues"))
        return leaderboards.top_health(summaries.repo_health_scores(*tables), k)

    def top_repositories(self, k: int = 20) -> DataFrame:
        """Return the `k` most starred repositories, computing health scores only for those."""
        top_repos = leaderboards.get_most_starred(self._read("repositories"), k)
        prs, issues = (
            top_repos.rows_of(self._read(name)) for name in ("pull_requests", "issues")
        )
        health_scores = summaries.repo_health_scores(
            top_repos.repositories, prs, issues
        )
        return leaderboards.top_repositories(
            top_repos, self._read("commits"), health_scores
        )

    def commit_trend(self) -> DataFrame:
        """Count commits per day and language."""
        return trends.commit_trend(self._read("commits"), self._read("repositories"))


def export_dashboard(source: TableSource, output_dir: str) -> dict[str, DataFrame]:
    """Write each of the `LiveFeeds` to `<output_dir>/<feed>` as JSON Lines, keeping null fields.

    The previous export is replaced only after all six feeds are computed. Returns the feeds read
    back from the exported files.
    """
    live_feeds = LiveFeeds(source)
    feeds = {name: getattr(live_feeds, name)() for name in FEED_LISTING_COLUMNS}
    publish_folders(source.spark, output_dir, feeds, "json")
    return {
        name: source.spark.read.load(
            escape_glob(f"{output_dir}/{name}"),
            "json",
            df.schema,
            **FORMAT_OPTIONS["json"],
        )
        for name, df in feeds.items()
    }


def export_listing(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds as (feed, period, row_key, value). Only `commit_trend` has a period."""
    listing = union_all(
        feeds[name].select(
            F.lit(name).alias("feed"),
            F.col(key_column).cast("string").alias("row_key"),
            F.col(value_column).cast("double").alias("value"),
            *(["period"] if name == "commit_trend" else []),
        )
        for name, (key_column, value_column) in FEED_LISTING_COLUMNS.items()
    )
    return listing.select("feed", "period", "row_key", "value")


def _read_health_scores(source: TableSource) -> DataFrame:
    name = "repo_health_scores"
    if source.has(name):
        return source.read(name)
    return empty_table(source.spark, SUMMARY_TABLES[name])
