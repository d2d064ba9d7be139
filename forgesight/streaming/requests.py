"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forgesight.ml.registry import load_model
from forgesight.plans.predictions import ANSWERS, score_requests_in_transaction
from forgesight.sources import Scratch, TableStore, Transaction
from forgesight.streaming.batches import start_store_stream


def stream_score_requests(
    requests: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Score requests and append the results to `prediction_answers`, deduplicated by `request_id`.

    The latest saved model is loaded once at startup. An invalid body yields a rejection reason.
    """
    model = load_model(store)

    def process_batch(
        batch: DataFrame, transaction: Transaction, scratch: Scratch
    ) -> None:
        score_requests_in_transaction(transaction, batch, model)

    return start_store_stream(requests, store, ANSWERS, process_batch, every)
