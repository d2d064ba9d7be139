"""Registry of streaming jobs, each taking a landing folder, a store and a trigger interval.

Streams are read from the landing folder, and the static tables they join to from the store.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from forgesight.sources import TableFolder, TableStore
from forgesight.streaming import commit_trend, polls, requests, scores
from forgesight.streaming.batches import get_checkpoint_location
from forgesight.streaming.ingest import stream_ingest

FINAL_TREND_TABLE = "final_commit_trend"


def _start_ingest(
    landing: TableFolder, store: TableStore, every: str | None
) -> StreamingQuery:
    return stream_ingest(landing.stream("api_responses"), store, every)


def _start_commit_trend(
    landing: TableFolder, store: TableStore, every: str | None
) -> StreamingQuery:
    return commit_trend.stream_commit_trend(
        landing.stream("api_responses"), store, store, every
    )


def _start_final_commit_trend(
    landing: TableFolder, store: TableStore, every: str | None
) -> StreamingQuery:
    return commit_trend.stream_final_commit_trend(
        landing.stream("api_responses"),
        store.read("repositories"),
        store.folder.locate(FINAL_TREND_TABLE),
        get_checkpoint_location(store, FINAL_TREND_TABLE),
        every=every,
    )


def _start_repo_health(
    landing: TableFolder, store: TableStore, every: str | None
) -> StreamingQuery:
    input_streams = map(landing.stream, ("pull_requests", "issues"))
    return scores.stream_repo_health(
        *input_streams, store.read("repositories"), store, every
    )


def _start_contributor_scores(
    landing: TableFolder, store: TableStore, every: str | None
) -> StreamingQuery:
    commits = landing.stream("commits")
    contributors = store.read("contributors")
    return scores.stream_contributor_scores(commits, contributors, store, every)


def _start_freshness_gate(
    landing: TableFolder, store: TableStore, every: str | None
) -> StreamingQuery:
    return polls.stream_freshness_gate(
        landing.stream("repo_observations"), store, every=every
    )


def _start_daily_stars(
    landing: TableFolder, store: TableStore, every: str | None
) -> StreamingQuery:
    return polls.stream_daily_stars(landing.stream("repo_observations"), store, every)


def _start_score_requests(
    landing: TableFolder, store: TableStore, every: str | None
) -> StreamingQuery:
    return requests.stream_score_requests(
        landing.stream("predict_requests"), store, every
    )


STREAMS = {
    "ingest": _start_ingest,
    "commit-trend": _start_commit_trend,
    "final-commit-trend": _start_final_commit_trend,
    "repo-health": _start_repo_health,
    "contributor-scores": _start_contributor_scores,
    "freshness-gate": _start_freshness_gate,
    "daily-stars": _start_daily_stars,
    "answer-requests": _start_score_requests,
}
