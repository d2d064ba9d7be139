"""Check stream/batch parity with late data, redelivery, restarts and micro-batch replay."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import date
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from forgesight.ml import registry, scoring
from forgesight.plans.base_tables import adopt_base_tables
from forgesight.plans.predictions import ANSWERS
from forgesight.plans.training import train_growth_model
from forgesight.queries import streams_sql, summaries_sql
from forgesight.sources import TableFolder, TableStore
from forgesight.streaming import commit_trend, polls, scores
from forgesight.streaming.catalog import FINAL_TREND_TABLE, STREAMS
from tests.support import (
    assert_same_rows,
    make_commit_item,
    days,
    make_fetch_responses,
    create_df,
    hours_from_as_of,
    append_landing_file,
    make_repo_row,
    make_repo_payload,
    collect_rows,
    run_sql,
    values,
    write_input_tables,
)


def split_with_redelivery(records: list[dict]) -> list[list[dict]]:
    """Split records into three consecutive batches, repeating some rows of the first in the last."""
    batch_size = len(records) // 3
    return [
        records[:batch_size],
        records[batch_size : 2 * batch_size],
        records[2 * batch_size :] + records[:9],
    ]


@pytest.fixture
def deliver(store, tmp_path, monkeypatch):
    """Return a helper that writes batches to the landing folder, restarting the stream after each.

    The second batch fails once between publishing and committing its checkpoint, forcing a replay.
    """
    landing = TableFolder(store.spark, str(tmp_path / "landing"))
    original_publish = TableStore.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("power cut")

    def deliver_batches(
        stream_name: str,
        base_tables_dir: str,
        batches_by_table: Mapping[str, list[list[dict]]],
    ) -> None:
        adopt_base_tables(store, TableFolder(store.spark, base_tables_dir))
        for batch_index, batch in enumerate(
            zip(*batches_by_table.values(), strict=True)
        ):
            for table_name, records in zip(batches_by_table, batch, strict=True):
                append_landing_file(tmp_path / "landing", table_name, records)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ) as exc_info:
                    patch.setattr(TableStore, "publish", publish_then_fail)
                    STREAMS[stream_name](landing, store, None).awaitTermination()
                assert exc_info.match("power cut")
            STREAMS[stream_name](landing, store, None).awaitTermination()

    return deliver_batches


def test_ingest_is_idempotent_on_redelivery(store, tmp_path):
    def ingest_fetch() -> list:
        append_landing_file(
            tmp_path,
            "api_responses",
            make_fetch_responses(
                "o/r1", hours_from_as_of(1), make_repo_payload(1), **pages_by_endpoint
            ),
        )
        STREAMS["ingest"](
            TableFolder(store.spark, str(tmp_path)), store, None
        ).awaitTermination()
        return [
            collect_rows(store.read(name))
            for name in ("repositories", *pages_by_endpoint)
        ]

    contributor = {"login": "ann", "contributions": 1}
    pages_by_endpoint = {
        "commits": [[make_commit_item("s")]],
        "contributors": [[contributor]],
    }
    first_result = ingest_fetch()
    assert [len(table) for table in first_result] == [1, 1, 1]
    tables_before = store.snapshot().tables
    assert ingest_fetch() == first_result
    assert store.snapshot().tables == tables_before


def test_commit_trend_matches_batch(store, deliver, awkward, awkward_dir):
    deliver(
        "commit-trend",
        awkward_dir,
        {"api_responses": split_with_redelivery(awkward["api_responses"])},
    )
    expected = run_sql(awkward_dir, streams_sql.LIVE_COMMIT_TREND)
    assert_same_rows(store.read(commit_trend.LIVE_TREND_TABLE), expected)


def test_live_trend_includes_late_arriving_repository(spark, store, tmp_path):
    def process_poll(hour: int, *shas: str) -> list:
        page = [make_commit_item(sha, hours_from_as_of(0)) for sha in shas]
        append_landing_file(
            tmp_path,
            "api_responses",
            make_fetch_responses("o/r2", hours_from_as_of(hour), None, commits=[page]),
        )
        STREAMS["commit-trend"](landing, store, None).awaitTermination()
        return values(
            store.read(commit_trend.LIVE_TREND_TABLE), "language", "commit_count"
        )

    landing = TableFolder(
        spark, write_input_tables(tmp_path, {"repositories": [make_repo_row(1)]})
    )
    adopt_base_tables(store, landing)
    assert process_poll(1, "a") == []

    stored_commit = {
        "id": 1,
        "repo_id": 2,
        "sha": "a",
        "commit_date": hours_from_as_of(0),
    }
    with store.transaction() as transaction:
        transaction.append(
            "repositories",
            create_df(spark, "repositories", [make_repo_row(2, language="Go")]),
        )
        transaction.append("commits", create_df(spark, "commits", [stored_commit]))
    assert process_poll(2, "a", "b", "c") == [("Go", 3)]

    with store.transaction() as transaction:
        transaction.append(
            "commits",
            create_df(spark, "commits", [stored_commit | {"id": 2, "sha": "b"}]),
        )
    assert process_poll(3, "b") == [("Go", 3)]


def test_daily_stars_rewrites_only_affected_partitions(spark, store, tmp_path):
    def process_polls(*seq_day_pairs: tuple[int, int]) -> frozenset[str]:
        observations = [
            {"seq": seq, "repo_id": 1, "collected_at": days(day)}
            for seq, day in seq_day_pairs
        ]
        append_landing_file(tmp_path, "repo_observations", observations)
        STREAMS["daily-stars"](
            TableFolder(spark, str(tmp_path)), store, None
        ).awaitTermination()
        return store.snapshot().table(polls.DAILY_STARS_TABLE).folders

    before = process_polls((1, 0), (2, 1), (3, 2))
    after = process_polls((4, 1), (5, 3))
    assert [folder[-10:] for folder in before - after] == ["2024-02-02"]
    assert sorted(folder[-10:] for folder in after - before) == [
        "2024-02-02",
        "2024-02-04",
    ]
    assert values(store.read(polls.DAILY_STARS_TABLE), "polls") == [1, 1, 1, 2]


def test_repo_health_matches_batch(store, deliver, awkward, awkward_dir):
    batches_by_table = {
        name: [awkward[name][n::3] for n in range(3)]
        for name in ("pull_requests", "issues")
    }
    deliver("repo-health", awkward_dir, batches_by_table)
    expected = run_sql(awkward_dir, streams_sql.LIVE_REPO_HEALTH)
    assert_same_rows(
        store.read(scores.REPO_HEALTH_TABLE).select(expected.column_names), expected
    )


def test_contributor_scores_match_batch(store, deliver, awkward, awkward_dir):
    batches = [awkward["commits"][n::3] for n in range(3)]
    deliver("contributor-scores", awkward_dir, {"commits": batches})
    expected = run_sql(awkward_dir, summaries_sql.CONTRIBUTOR_SCORES)
    assert_same_rows(store.read(scores.CONTRIBUTOR_SCORES_TABLE), expected)


def test_freshness_gate_matches_batch(store, deliver, awkward, awkward_dir):
    sorted_observations = sorted(awkward["repo_observations"], key=itemgetter("seq"))
    deliver(
        "freshness-gate",
        awkward_dir,
        {"repo_observations": split_with_redelivery(sorted_observations)},
    )
    expected = run_sql(awkward_dir, streams_sql.ACCEPTED_POLLS)
    assert_same_rows(store.read(polls.ACCEPTED_POLLS_TABLE), expected)


def test_daily_stars_matches_batch(store, deliver, awkward, awkward_dir):
    deliver(
        "daily-stars",
        awkward_dir,
        {"repo_observations": split_with_redelivery(awkward["repo_observations"])},
    )
    expected = run_sql(awkward_dir, streams_sql.DAILY_STARS)
    assert_same_rows(
        store.read(polls.DAILY_STARS_TABLE).select(expected.column_names), expected
    )


def test_prediction_requests_are_scored_exactly_once(
    spark, store, scratch, deliver, awkward, awkward_dir
):
    source = TableFolder(spark, awkward_dir)
    with pytest.raises(registry.ModelNotFoundError):
        STREAMS["answer-requests"](source, store, None)

    train_growth_model(source, store, scratch)
    batches = split_with_redelivery(awkward["predict_requests"])
    deliver("answer-requests", awkward_dir, {"predict_requests": batches})
    requests_df = source.read("predict_requests").distinct()
    expected = scoring.score_requests(registry.load_model(store), requests_df)
    assert_same_rows(store.read(ANSWERS), expected)


def test_closed_daily_window_is_emitted_once_and_evicted_from_state(
    spark, store, tmp_path, large_inputs
):
    def process_poll(day: int, *commits: tuple[str, float]) -> tuple[list, int]:
        page = [make_commit_item(sha, days(commit_day)) for sha, commit_day in commits]
        append_landing_file(
            tmp_path,
            "api_responses",
            make_fetch_responses("o/r1", days(day), None, commits=[page]),
        )
        query = STREAMS["final-commit-trend"](landing, store, None)
        query.awaitTermination()
        published_df = spark.read.parquet(store.folder.locate(FINAL_TREND_TABLE))
        for progress in query.recentProgress:
            for metrics in progress.observedMetrics.values():
                dropped_counts.update(metrics.asDict())
        state_row_count = sum(
            state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
        )
        return values(published_df, "period", "commit_count"), state_row_count

    landing = TableFolder(
        spark, write_input_tables(tmp_path, {"repositories": [make_repo_row(1)]})
    )
    adopt_base_tables(store, landing)
    dropped_counts = Counter()
    assert process_poll(1, ("a", 0.1), ("b", 0.2), ("from the future", 99)) == ([], 2)
    assert process_poll(6, ("b", 0.2), ("in time", 0.3), ("c", 5.5)) == ([], 4)
    assert process_poll(9, ("d", 8.5)) == ([(date(2024, 2, 1), 3)], 2)
    assert process_poll(10, ("a", 0.1), ("too late", 0.4)) == (
        [(date(2024, 2, 1), 3)],
        2,
    )
    assert dropped_counts == {"too_late": 2, "in_the_future": 1, "undated": 0}
    remaining_windows = [(date(2024, 2, 6), 1), (date(2024, 2, 9), 1)]
    assert process_poll(17) == ([(date(2024, 2, 1), 3), *remaining_windows], 0)
