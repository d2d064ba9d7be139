"""Select which repositories to collect next."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.functions.times import to_utc, timestamp_literal
from forgesight.operators.joins import filter_new_keys
from forgesight.operators.ranking import top_k, top_k_per_group

# Search languages in query order, result limits, and collection rate limits.
SEARCH_LANGUAGES = ("Python", "JavaScript", "TypeScript", "Go", "Rust", "Java", "C++")
MIN_STARS = 5_000
HITS_PER_SEARCH = 30
REPOSITORIES_PER_RUN = 10
FRESHNESS_WINDOW = timedelta(hours=6)


def search_repositories(
    catalog: DataFrame,
    languages: Sequence[str] = SEARCH_LANGUAGES,
    min_stars: int = MIN_STARS,
    k: int = HITS_PER_SEARCH,
) -> DataFrame:
    """Return the `k` most starred repositories per language with more than `min_stars` stars.

    Uses each repository's latest catalog entry. `query_pos` is the 1-based index in `languages`.
    """
    entry = F.max(F.struct("indexed_at", "full_name", "language", "stars")).alias(
        "entry"
    )
    latest = catalog.groupBy("repo_id").agg(entry).select("repo_id", "entry.*")
    query_pos = F.array_position(F.lit(list(languages)), F.col("language")).cast("int")
    matching = latest.withColumn("query_pos", query_pos).filter(
        (F.col("query_pos") > 0) & (F.col("stars") > min_stars)
    )
    return top_k_per_group(
        matching, ["query_pos"], [F.desc("stars"), "repo_id"], k
    ).select("query_pos", "rank", "repo_id", "full_name", "language", "stars")


def recently_collected(
    repositories: DataFrame,
    as_of: datetime,
    freshness_window: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Return repositories collected after `as_of - freshness_window`, even if after `as_of`."""
    is_fresh = F.col("collected_at") > timestamp_literal(
        to_utc(as_of) - freshness_window
    )
    return repositories.filter(is_fresh).select("full_name", "collected_at")


def discover_repositories(
    hits: DataFrame,
    repositories: DataFrame,
    as_of: datetime,
    limit: int = REPOSITORIES_PER_RUN,
    freshness_window: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Return the first `limit` distinct `search_repositories` hits that are due for collection."""
    hit = F.struct("query_pos", "rank", "language", "stars")
    unique_hits = (
        hits.groupBy("full_name")
        .agg(F.min(hit).alias("hit"))
        .select("full_name", "hit.*")
    )
    due = filter_new_keys(
        unique_hits,
        recently_collected(repositories, as_of, freshness_window),
        ["full_name"],
    )
    return top_k(due, ["query_pos", "rank"], limit, "position").select(
        "position", "full_name", "language", "stars"
    )
