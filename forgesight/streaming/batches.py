"""Helpers for writing streaming micro-batches to a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgesight.sources import Scratch, TableStore, Transaction

# Typical interval between arrivals of new API responses.
POLL_INTERVAL = "30 minutes"

BatchStep = Callable[[DataFrame, Transaction, Scratch], None]


def get_checkpoint_location(store: TableStore, name: str) -> str:
    """Return the checkpoint location in `store` for the named stream's offsets and state."""
    return store.folder.locate(f"_streams/{name}")


def build_stream_writer(
    df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer triggered every `interval` (e.g. `POLL_INTERVAL`), or else `availableNow`."""
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_store_stream(
    df: DataFrame,
    store: TableStore,
    name: str,
    batch_fn: BatchStep,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that runs `batch_fn` on each micro-batch in its own transaction.

    Progress is checkpointed in the store under `name`, and a restart resumes from there. Spark
    replays a batch that was committed to the store but not yet checkpointed, so `batch_fn` must be
    idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(store.spark) as scratch, store.transaction() as transaction:
            batch_fn(batch_df, transaction, scratch)

    writer = build_stream_writer(df, get_checkpoint_location(store, name), interval)
    return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def initialize_table(store: TableStore, name: str, df: DataFrame) -> None:
    """Initialize a stream's output table from `df` if the table does not exist.

    `df` is materialized first, because its size determines how the table is partitioned.
    """
    if not store.has(name):
        with Scratch(store.spark) as scratch:
            store.replace({name: scratch.save(df)})
