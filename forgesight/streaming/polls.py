"""Streaming jobs over star count polls.

Neither job may drop late rows, so a watermark cannot be used to bound a state store. Instead, they
read their state from their own output tables, and only for the range that a batch covers.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forgesight.functions.times import utc_day
from forgesight.operators.discovery import FRESHNESS_WINDOW
from forgesight.operators.freshness import throttle_polls
from forgesight.operators.history import daily_stars
from forgesight.operators.joins import deduplicate_batch, semi_join
from forgesight.sources import Scratch, TableStore, Transaction
from forgesight.streaming.batches import start_store_stream

ACCEPTED_POLLS_TABLE = "accepted_polls"
COUNTED_POLLS_TABLE = "counted_polls"
DAILY_STARS_TABLE = "daily_stars"


def stream_freshness_gate(
    observations: DataFrame,
    store: TableStore,
    min_interval: timedelta = FRESHNESS_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Append the polls accepted by `throttle_polls` to the `accepted_polls` table.

    Batches must arrive in `seq` order. The order within a batch does not matter.
    """

    def process_batch(
        batch: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> None:
        accepted = transaction.base.find(ACCEPTED_POLLS_TABLE)
        transaction.append(
            ACCEPTED_POLLS_TABLE, throttle_polls(batch, scratch, accepted, min_interval)
        )

    return start_store_stream(
        observations, store, ACCEPTED_POLLS_TABLE, process_batch, every
    )


def stream_daily_stars(
    observations: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_stars`, one row per repository and day. Late polls update their day's row."""

    def process_batch(
        batch: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> None:
        snapshot = transaction.base
        polls = scratch.save(
            deduplicate_batch(batch, snapshot.find(COUNTED_POLLS_TABLE), "seq")
        )
        affected_keys = polls.select(
            "repo_id", utc_day("collected_at").alias("period")
        ).distinct()
        existing = (
            semi_join(snapshot.read(DAILY_STARS_TABLE), affected_keys)
            if snapshot.has(DAILY_STARS_TABLE)
            else None
        )
        transaction.replace_keys(
            DAILY_STARS_TABLE, affected_keys, daily_stars(polls, existing)
        )
        transaction.append(COUNTED_POLLS_TABLE, polls.select("seq"))

    return start_store_stream(
        observations, store, DAILY_STARS_TABLE, process_batch, every
    )
