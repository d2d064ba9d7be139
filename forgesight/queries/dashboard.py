"""Queries for the dashboard's overview cards, leaderboards, trend charts and forecasts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgesight.operators import forecast, leaderboards, trends
from forgesight.plans import dashboard
from forgesight.queries.inputs import AS_OF, read_input_tables, tables
from forgesight.queries.summaries import contributor_scores, language_stats
from forgesight.sources import Scratch, TableFolder


def overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored repositories, contributors, commits and issues."""
    return _live_feeds(spark, data_dir).overview_counts()


def overview_sparklines(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return seven days of daily counts for each overview card."""
    return trends.overview_sparklines(
        read_input_tables(spark, data_dir, trends.OVERVIEW_TIME_COLUMNS), as_of
    )


def compact_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each repository's star, fork and commit counts in compact notation, e.g. 1.2K."""
    return leaderboards.compact_numbers(
        *tables(spark, data_dir, "repositories", "commits")
    )


def languages_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all languages by repository count."""
    return leaderboards.languages_ranked(language_stats(spark, data_dir))


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's rank and share of repositories."""
    return _live_feeds(spark, data_dir).language_share()


def language_growth_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five languages by projected gain under the rank-based growth heuristic."""
    return leaderboards.language_growth_projection(language_stats(spark, data_dir))


def language_share_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the weekly share of active repositories for the top four languages."""
    weekly_active_df = trends.weekly_active_repos(
        *tables(spark, data_dir, "commits", "repositories"), as_of
    )
    return trends.language_share_trend(
        Scratch(spark).save(weekly_active_df), language_stats(spark, data_dir)
    )


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contributors by productivity score."""
    return leaderboards.top_contributors(contributor_scores(spark, data_dir))


def contributor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contributors by productivity score, with medals and score bars."""
    return _live_feeds(spark, data_dir).contributor_leaderboard()


def top_contributors_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contributors, ranked by total contributions if no score table exists."""
    return dashboard.serve_top_contributors(TableFolder(spark, data_dir))


def top_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 repositories by health score, with gauge values and health bands."""
    return _live_feeds(spark, data_dir).top_health()


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 repositories by stars, with commit count and health score."""
    return _live_feeds(spark, data_dir).top_repositories()


def sort_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most starred repositories by each supported sort key and direction."""
    return leaderboards.sort_leaderboard(top_repositories(spark, data_dir))


def commit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per day and language."""
    return _live_feeds(spark, data_dir).commit_trend()


def daily_commit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per day."""
    return trends.daily_commit_totals(commit_trend(spark, data_dir))


def recent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 days that have commits."""
    return trends.recent_periods(commit_trend(spark, data_dir)).select("period")


def trend_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five languages available as trend chart filters."""
    return trends.trend_languages(commit_trend(spark, data_dir))


def commit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend chart's commit time series, overall and per filter language."""
    return trends.commit_series(Scratch(spark).save(commit_trend(spark, data_dir)))


def commit_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 364 active days with their heatmap intensity levels."""
    return trends.commit_heatmap(commit_trend(spark, data_dir))


def commit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commit counts for the latest 12 active days, followed by a four-step forecast."""
    return forecast.build_commit_forecast_chart(commit_trend(spark, data_dir))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast commit counts four steps ahead for each language."""
    return forecast.linear_forecast(
        _named_language_trend(spark, data_dir), ["language"]
    )


def repo_commit_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast commit counts four steps ahead for each repository."""
    return forecast.forecast_repo_commits(
        *tables(spark, data_dir, "commits", "repositories")
    )


def commit_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each language's forecast over all history against a naive last-value baseline."""
    return forecast.forecast_backtest(
        _named_language_trend(spark, data_dir), ["language"]
    )


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six feeds that need no model as JSON Lines, and list the exported records."""
    export = dashboard.export_dashboard(
        TableFolder(spark, data_dir), Scratch(spark).new_path()
    )
    return dashboard.export_listing(export)


def _live_feeds(spark: SparkSession, data_dir: str) -> dashboard.LiveFeeds:
    return dashboard.LiveFeeds(TableFolder(spark, data_dir))


def _named_language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return commit_trend(spark, data_dir).filter(F.col("language").isNotNull())
