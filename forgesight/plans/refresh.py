"""Publish the seven summary tables with a full refresh or an incremental update."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.functions.times import timestamp_literal
from forgesight.operators import summaries
from forgesight.operators.joins import union_all, semi_join
from forgesight.plans.base_tables import ALL_BASE_TABLES, read_base_tables
from forgesight.session import fits_broadcast, run_concurrently
from forgesight.sources import (
    MissingTableError,
    Scratch,
    Snapshot,
    TableSink,
    TableSource,
    TableStore,
    Transaction,
)


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a summary table.

    `key` is its key column and `figure` is the metric reported in listings and change logs.
    `inputs` maps each base table passed to `compute` to the column that holds the summary key.
    """

    compute: Callable[..., DataFrame]
    key: str
    figure: str
    inputs: Mapping[str, str]


SUMMARIES = {
    "language_stats": SummarySpec(
        summaries.language_stats, "language", "repo_count", {"repositories": "language"}
    ),
    "contributor_rankings": SummarySpec(
        summaries.contributor_rankings,
        "username",
        "total_contributions",
        {"contributors": "username"},
    ),
    "repo_activity": SummarySpec(
        summaries.repo_activity, "repo_id", "commit_count", {"commits": "repo_id"}
    ),
    "issue_resolution_stats": SummarySpec(
        summaries.issue_resolution_stats,
        "repo_id",
        "avg_resolution_days",
        {"issues": "repo_id"},
    ),
    "pr_success_rates": SummarySpec(
        summaries.pr_success_rates,
        "repo_id",
        "success_rate",
        {"pull_requests": "repo_id"},
    ),
    "contributor_scores": SummarySpec(
        summaries.contributor_scores,
        "username",
        "score",
        {"contributors": "username", "commits": "author"},
    ),
    "repo_health_scores": SummarySpec(
        summaries.repo_health_scores,
        "repo_id",
        "health_score",
        {"repositories": "id", "pull_requests": "repo_id", "issues": "repo_id"},
    ),
}
CHANGE_LOG = "summary_changes"
_BASE_VERSION_KEY = "summaries.base_version"


def refresh_summaries(source: TableSource, sink: TableSink, as_of: datetime) -> None:
    """Recompute all summaries from `source` and overwrite them in `sink`, timestamped with `as_of`.

    Nothing is written if a base table is missing or unreadable. If `source` and `sink` are the same
    store, the base version is recorded so that `update_summaries` can resume from it.
    """
    with Scratch(source.spark) as scratch:
        if source is sink and isinstance(sink, TableStore):
            with sink.transaction() as transaction:
                refresh_within(transaction, as_of, scratch)
        else:
            sink.replace(
                compute_summary_tables(read_base_tables(source), as_of, scratch)
            )


def refresh_within(transaction: Transaction, as_of: datetime, scratch: Scratch) -> None:
    """Refresh all summaries in an existing transaction, so they commit with its other writes."""
    transaction.replace(
        compute_summary_tables(read_base_tables(transaction.base), as_of, scratch)
    )
    transaction.mark(_BASE_VERSION_KEY, transaction.base.version)


def compute_summary_tables(
    base_tables: Mapping[str, DataFrame], as_of: datetime, scratch: Scratch
) -> dict[str, DataFrame]:
    """Return the summary tables by name, materializing the three that other summaries reuse."""
    rankings, pr_rates, resolution_stats = scratch.save_all(
        [
            summaries.contributor_rankings(base_tables["contributors"]),
            summaries.pr_success_rates(base_tables["pull_requests"]),
            summaries.issue_resolution_stats(base_tables["issues"]),
        ]
    )
    repositories = base_tables["repositories"]
    commits = base_tables["commits"]
    tables = {
        "language_stats": summaries.language_stats(repositories),
        "contributor_rankings": rankings,
        "repo_activity": summaries.repo_activity(commits),
        "issue_resolution_stats": resolution_stats,
        "pr_success_rates": pr_rates,
        "contributor_scores": summaries.scores_from_summaries(
            rankings, summaries.author_commit_counts(commits)
        ),
        "repo_health_scores": summaries.health_from_summaries(
            repositories, pr_rates, resolution_stats
        ),
    }
    return {
        name: df.withColumn("computed_at", timestamp_literal(as_of))
        for name, df in tables.items()
    }


def update_summaries(store: TableStore, as_of: datetime) -> DataFrame:
    """Incrementally update the summaries with loads since the last refresh and return the changes.

    Only keys with a changed base row are recomputed. Each is recomputed from all of its rows, so
    decreasing counts and reopened issues are handled correctly. Unchanged rows keep their
    `computed_at`. The returned rows are also appended to the `summary_changes` table.
    """
    with Scratch(store.spark) as scratch, store.transaction() as transaction:
        current = transaction.base
        if _BASE_VERSION_KEY not in current.marks:
            raise MissingTableError(
                "the store has no summaries of its own yet; refresh them first"
            )
        previous = store.snapshot(current.marks[_BASE_VERSION_KEY])
        key_dfs = scratch.save_all(
            _changed_keys(previous, current, name) for name in ALL_BASE_TABLES
        )
        changed_keys = dict(zip(ALL_BASE_TABLES, key_dfs, strict=True))

        def update_summary(name: str) -> DataFrame:
            diff_df = scratch.save(_diff_summary(current, name, changed_keys, as_of))
            new_rows = diff_df.filter(F.col("new").isNotNull()).select("new.*")
            transaction.replace_keys(name, diff_df.select("key.*"), new_rows)
            return _build_change_log(name, diff_df)

        logs = run_concurrently(
            store.spark, [partial(update_summary, name) for name in SUMMARIES]
        )
        transaction.append(
            CHANGE_LOG,
            union_all(logs).withColumn("computed_at", timestamp_literal(as_of)),
        )
        transaction.mark(_BASE_VERSION_KEY, current.version)
    return transaction.outcome().rewritten_since(current, CHANGE_LOG)[1]


def summary_listing(source: TableSource) -> DataFrame:
    """Return every stored summary row as (table_name, row_key, value, computed_at)."""
    snapshot = source.snapshot()
    return union_all(
        snapshot.read(name).select(
            F.lit(name).alias("table_name"),
            F.col(spec.key).cast("string").alias("row_key"),
            F.col(spec.figure).cast("double").alias("value"),
            "computed_at",
        )
        for name, spec in SUMMARIES.items()
    )


def _changed_keys(before: Snapshot, after: Snapshot, table: str) -> DataFrame:
    """Return old and new summary keys of changed rows, ignoring `collected_at` and `message`."""
    rewritten = after.rewritten_since(before, table)
    removed, added = (df.drop("collected_at", "message") for df in rewritten)
    key_columns = sorted(
        {spec.inputs[table] for spec in SUMMARIES.values() if table in spec.inputs}
    )
    deltas = union_all(
        [removed.withColumn("sign", F.lit(-1)), added.withColumn("sign", F.lit(1))]
    )
    net_deltas = deltas.groupBy(added.columns).agg(F.sum("sign").alias("sign"))
    return net_deltas.filter(F.col("sign") != 0).select(key_columns).distinct()


def _diff_summary(
    snapshot: Snapshot,
    name: str,
    changed_keys: Mapping[str, DataFrame],
    as_of: datetime,
) -> DataFrame:
    """Return `key`, `old` and `new` structs for each summary row that is out of date.

    A small set of stale keys is broadcast to filter the inputs. For a large set, aggregating all
    rows is cheaper than shuffling them for the semi join.
    """
    spec = SUMMARIES[name]
    stale_keys = union_all(
        changed_keys[table].select(column).toDF(spec.key)
        for table, column in spec.inputs.items()
    ).distinct()
    inputs = {table: snapshot.read(table) for table in spec.inputs}
    if fits_broadcast(stale_keys):
        for table, column in spec.inputs.items():
            inputs[table] = semi_join(
                inputs[table], F.broadcast(stale_keys.toDF(column))
            )
    recomputed = spec.compute(**inputs).withColumn(
        "computed_at", timestamp_literal(as_of)
    )

    def select_stale(df: DataFrame, alias: str) -> DataFrame:
        join_key = F.struct(spec.key).alias("key")
        return semi_join(df, stale_keys).select(join_key, F.struct("*").alias(alias))

    old, new = (F.col(alias).dropFields("computed_at") for alias in ("old", "new"))
    joined = select_stale(snapshot.read(name), "old").join(
        select_stale(recomputed, "new"), "key", "full"
    )
    return joined.filter(~old.eqNullSafe(new))


def _build_change_log(name: str, diff_df: DataFrame) -> DataFrame:
    spec = SUMMARIES[name]
    old = F.col("old")
    new = F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old[spec.figure].eqNullSafe(new[spec.figure]), "changed")
    )
    return diff_df.filter(change_type.isNotNull()).select(
        F.lit(name).alias("table_name"),
        F.col("key")[spec.key].cast("string").alias("row_key"),
        change_type.alias("change"),
        old[spec.figure].cast("double").alias("old_value"),
        new[spec.figure].cast("double").alias("new_value"),
    )
