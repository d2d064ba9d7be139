"""Scheduled collection job: select stale repositories, load them and report the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.functions.times import timestamp_literal
from forgesight.operators import discovery
from forgesight.operators.pages import FETCH_KEY, PAGE_LIMITS, PageLimits
from forgesight.operators.validation import ACCEPTED, item_count
from forgesight.plans.base_tables import create_base_tables
from forgesight.plans.ingest import CheckedFetches, load_responses
from forgesight.sources import Scratch, TableSource, TableStore

RUN_LOG = "collection_runs"
NOT_FETCHED = "not_fetched"


@dataclass(frozen=True)
class CollectorSettings:
    """Search criteria, freshness window, and repository and page limits for a collection run."""

    languages: Sequence[str] = discovery.SEARCH_LANGUAGES
    min_stars: int = discovery.MIN_STARS
    hits_per_search: int = discovery.HITS_PER_SEARCH
    fresh_for: timedelta = discovery.FRESHNESS_WINDOW
    limit: int = discovery.REPOSITORIES_PER_RUN
    pages: PageLimits = PAGE_LIMITS


def run_collection(
    landing: TableSource,
    store: TableStore,
    as_of: datetime,
    settings: CollectorSettings = CollectorSettings(),
) -> DataFrame:
    """Select popular, stale repositories and load each one's first fetch at or after `as_of`.

    Returns one row per selected repository with its outcome and any failure reason. The report is
    committed in the same transaction as the tables. A completed run is not repeated, because a
    rerun would select different repositories.
    """
    create_base_tables(store)
    if not store.has(RUN_LOG) or _read_run_report(store, as_of).isEmpty():
        with Scratch(store.spark) as scratch, store.transaction() as transaction:
            catalog = landing.read("repo_catalog")
            stored = transaction.base.read("repositories")
            selected = scratch.save(
                _select_repositories(catalog, stored, as_of, settings)
            )
            responses = landing.read("api_responses").filter(
                F.col("fetched_at") >= timestamp_literal(as_of)
            )
            responses = _first_fetches(responses, selected)
            checked = load_responses(
                transaction, responses, scratch, limits=settings.pages
            )
            report = _build_run_report(selected, checked, settings.pages)
            transaction.append(
                RUN_LOG, report.withColumn("run_at", timestamp_literal(as_of))
            )
    return _read_run_report(store, as_of)


def _select_repositories(
    catalog: DataFrame, stored: DataFrame, as_of: datetime, settings: CollectorSettings
) -> DataFrame:
    hits = discovery.search_repositories(
        catalog, settings.languages, settings.min_stars, settings.hits_per_search
    )
    return discovery.discover_repositories(
        hits, stored, as_of, settings.limit, settings.fresh_for
    )


def _first_fetches(responses: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the responses from each selected repository's earliest fetch.

    Both broadcasts hold at most one row per selected repository.
    """
    first_fetch_keys = (
        responses.join(F.broadcast(selected), "full_name", "left_semi")
        .groupBy("full_name")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    return responses.join(F.broadcast(first_fetch_keys), FETCH_KEY, "left_semi")


def _build_run_report(
    selected: DataFrame, checked: CheckedFetches, limits: PageLimits
) -> DataFrame:
    item_counts = checked.fetches.select(
        "full_name", item_count(limits).alias("item_count")
    )
    is_accepted = F.col("outcome") == ACCEPTED
    return (
        selected.join(checked.outcomes, "full_name", "left")
        .join(item_counts, "full_name", "left")
        .select(
            "position",
            "full_name",
            "fetched_at",
            F.coalesce("outcome", F.lit(NOT_FETCHED)).alias("outcome"),
            F.when(is_accepted, F.col("repo_id")).alias("repo_id"),
            F.when(is_accepted, F.col("item_count")).alias("item_count"),
            F.coalesce(
                "reason", F.when(is_accepted.isNull(), "no fetch has landed")
            ).alias("reason"),
        )
    )


def _read_run_report(store: TableStore, as_of: datetime) -> DataFrame:
    return (
        store.read(RUN_LOG)
        .filter(F.col("run_at") == timestamp_literal(as_of))
        .drop("run_at")
    )
