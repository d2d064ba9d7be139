"""Streaming ingestion of API responses into the base tables.

The tables must not depend on how responses are split into batches. A batch fetched after all
earlier ones is merged directly. However, a late page can invalidate a loaded fetch, and a late
fetch can take precedence over a newer one for a repository name or a commit. The stream therefore
logs every parsed fetch, and the store retains a snapshot of the tables from when the stream began.
For a batch with late rows, only the affected keys are recomputed, using the fetches that
reference them. Redelivered responses are deduplicated first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgesight.operators import merge
from forgesight.operators.joins import union_all, filter_new_keys, semi_join
from forgesight.operators.merge import MERGE_RULES, MergeRule
from forgesight.operators.pages import FETCH_KEY, merge_partial_fetches
from forgesight.operators.validation import NAME_TAKEN, parse_fetches, with_problem
from forgesight.plans.base_tables import create_base_tables
from forgesight.plans.ingest import (
    QUARANTINE,
    CheckedFetches,
    apply_fetches,
    check_fetches,
    of_fetches,
)
from forgesight.session import run_concurrently
from forgesight.sources import Scratch, Snapshot, TableStore, Transaction
from forgesight.streaming.batches import start_store_stream

FETCH_LOG_TABLE = "streamed_fetches"
_START_VERSION_KEY = "stream_ingest.start_version"
_LOADED_UNTIL_KEY = "stream_ingest.loaded_until"


def stream_ingest(
    responses: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of responses, producing the same tables as one batch load of all of them.

    From its first batch on, the stream must be the only job that loads rows into the base tables.
    """
    create_base_tables(store)
    return start_store_stream(responses, store, "ingest", _apply_batch, every)


def _apply_batch(
    responses: DataFrame, transaction: Transaction, scratch: Scratch
) -> None:
    incoming = scratch.save(parse_fetches(responses))
    fetched_at = F.unix_micros("fetched_at")
    earliest, latest = incoming.agg(F.min(fetched_at), F.max(fetched_at)).first()
    if earliest is None:
        return
    current = transaction.base
    start_version = current.marks.get(_START_VERSION_KEY, current.version)
    loaded_until = current.marks.get(_LOADED_UNTIL_KEY, earliest - 1)
    if earliest > loaded_until:
        transaction.append(FETCH_LOG_TABLE, incoming)
        checked = check_fetches(incoming, current.read("repositories"), scratch)
        apply_fetches(transaction, checked, scratch)
    else:
        _reconcile_fetches(
            transaction, current.store.snapshot(start_version), incoming, scratch
        )
    transaction.mark(_START_VERSION_KEY, start_version)
    transaction.mark(_LOADED_UNTIL_KEY, max(latest, loaded_until))


def _reconcile_fetches(
    transaction: Transaction, start: Snapshot, incoming: DataFrame, scratch: Scratch
) -> None:
    """Upsert a batch into the fetch log and recompute the rows derived from affected fetches."""
    logged = scratch.save(of_fetches(transaction.base.read(FETCH_LOG_TABLE), incoming))
    merged = with_problem(
        merge_partial_fetches(logged.unionByName(incoming).drop("problem"))
    )
    changed = scratch.save(merged.subtract(logged))
    if changed.isEmpty():
        return
    transaction.replace_keys(FETCH_LOG_TABLE, changed.select(FETCH_KEY), changed)

    fetch_log = transaction.outcome().read(FETCH_LOG_TABLE)
    outcomes = check_fetches(fetch_log, start.read("repositories"), scratch).outcomes
    changed_outcome_keys = _find_changed_outcomes(
        outcomes, transaction.base.read(QUARANTINE)
    )
    affected_keys = scratch.save(changed.select(FETCH_KEY).union(changed_outcome_keys))
    affected = scratch.save(of_fetches(fetch_log, affected_keys))
    rules = MERGE_RULES.values()
    keys_by_rule = dict(
        zip(
            rules,
            scratch.save_all(
                _get_affected_keys(affected, start, rule) for rule in rules
            ),
        )
    )
    referencing_fetches = union_all(
        merge.fetches_mentioning(fetch_log, keys_by_rule[rule], rule) for rule in rules
    )
    fetches_to_replay = scratch.save(
        of_fetches(fetch_log, scratch.save(referencing_fetches.distinct()))
    )
    checked = CheckedFetches(fetches_to_replay, outcomes)

    tasks = [
        partial(_rebuild_rows, transaction, start, checked, *entry)
        for entry in keys_by_rule.items()
    ]
    rejected = semi_join(checked.rejected, affected_keys)
    tasks.append(partial(transaction.replace_keys, QUARANTINE, affected_keys, rejected))
    run_concurrently(scratch.spark, tasks)


def _find_changed_outcomes(outcomes: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return the keys of fetches whose name conflict status changed because of another fetch."""
    has_name_conflict = F.col("outcome") == NAME_TAKEN
    previous_conflicts = quarantined.filter(has_name_conflict).select(
        *FETCH_KEY, F.lit(True).alias("was_refused")
    )
    joined = outcomes.join(previous_conflicts, FETCH_KEY, "left")
    return joined.filter(has_name_conflict != F.col("was_refused").isNotNull()).select(
        FETCH_KEY
    )


def _get_affected_keys(
    affected: DataFrame, start: Snapshot, rule: MergeRule
) -> DataFrame:
    """Return the keys of the table rows that the affected fetches may change."""
    keys = merge.fetched_rows(affected, rule).select(*rule.key).dropna().distinct()
    return (
        keys
        if rule.refreshed
        else filter_new_keys(keys, start.read(rule.table), rule.key)
    )


def _rebuild_rows(
    transaction: Transaction,
    start: Snapshot,
    checked: CheckedFetches,
    rule: MergeRule,
    keys: DataFrame,
) -> None:
    """Rebuild the rows for `keys` from the `start` snapshot and all matching accepted fetches.

    A key that is no longer in any accepted fetch reverts to its initial state or is deleted.
    Remaining rows keep their serial IDs.
    """
    if keys.isEmpty():
        return
    original = start.read(rule.table)
    current = transaction.base.read(rule.table)
    changes = merge.net_changes(
        semi_join(merge.fetched_rows(checked.accepted, rule), keys), rule
    )
    rebuilt = merge.upsert(
        semi_join(original, keys), changes, rule, merge.highest_id(current)
    )
    if rule.has_serial_id:
        existing_ids = semi_join(current, keys).select(
            *rule.key, F.col("id").alias("given_id")
        )
        rebuilt = rebuilt.join(existing_ids, list(rule.key), "left")
        rebuilt = rebuilt.withColumn("id", F.coalesce("given_id", "id")).drop(
            "given_id"
        )
    transaction.replace_keys(rule.table, keys, rebuilt)
