"""State history for issues and pull requests, which merging into the base tables overwrites."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgesight.operators.joins import union_all
from forgesight.operators.merge import MERGE_RULES, fetched_rows

TICKET_KINDS = {"pull_requests": "pull_request", "issues": "issue"}


def ticket_state_history(
    stored_tables: Mapping[str, DataFrame], fetches: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per ticket version and its validity interval.

    Observations come from the `TICKET_KINDS` tables in `stored_tables` and from each parsed fetch
    that lists the ticket. Consecutive observations of the same state form one version, and
    timestamp ties resolve to the last in fetch order. A version is `reopened` if its `closed_at` is
    null and the previous version's was not.
    """
    observations = union_all(
        df.withColumn("kind", F.lit(kind))
        for table, kind in TICKET_KINDS.items()
        for df in (stored_tables[table], fetched_rows(fetches, MERGE_RULES[table]))
    )
    # Stored rows have a null `turn`, so they sort before fetched rows.
    latest = F.max(
        F.struct("turn", F.struct("status", "closed_at", "merged_at").alias("state"))
    )
    ticket_window = Window.partitionBy("kind", "id").orderBy("valid_from")
    was_closed = F.lag("state.closed_at").over(ticket_window).isNotNull()
    return (
        observations.groupBy("kind", "id", F.col("collected_at").alias("valid_from"))
        .agg(latest["state"].alias("state"))
        .withColumn("previous", F.lag("state").over(ticket_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .select(
            "kind",
            "id",
            F.row_number().over(ticket_window).alias("version"),
            "state.*",
            "valid_from",
            F.lead("valid_from").over(ticket_window).alias("valid_to"),
            (F.col("state.closed_at").isNull() & was_closed).alias("reopened"),
        )
    )
