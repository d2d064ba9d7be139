"""Partitioned Parquet layout for stored tables, so updates rewrite only affected partitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgesight.functions.times import utc_day, utc_month
from forgesight.operators.joins import union_all, semi_join
from forgesight.schemas import empty_table
from forgesight.session import estimated_bytes
from forgesight.sources.files import Directory, escape_glob

_PART = "part"
BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 4_096

# Hash bucketing column for each current-state table.
BUCKETED_BY = {
    "repositories": "id",
    "contributors": "repo_id",
    "commits": "repo_id",
    "pull_requests": "repo_id",
    "issues": "repo_id",
    "repo_activity": "repo_id",
    "issue_resolution_stats": "repo_id",
    "pr_success_rates": "repo_id",
    "repo_health_scores": "repo_id",
    "contributor_rankings": "username",
    "contributor_scores": "username",
    "live_repo_health": "repo_id",
    "live_contributor_scores": "username",
}
# Daily or monthly partition expression for each history table.
DATE_PARTITIONED_BY = {
    "daily_stars": lambda: F.col("period"),
    "commit_sightings": lambda: utc_day("turn.fetched_at"),
    "streamed_fetches": lambda: utc_day("fetched_at"),
    "rejected_fetches": lambda: utc_month("fetched_at"),
}


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and folders. Paths are relative to the store unless adopted (external)."""

    schema: StructType
    folders: frozenset[str] = frozenset()

    @property
    def adopted(self) -> frozenset[str]:
        """The external folders, located outside the store."""
        return frozenset(folder for folder in self.folders if urlsplit(folder).scheme)

    def with_folders(self, folders: Iterable[str]) -> StoredTable:
        """Return a copy with the same schema and the given folders."""
        return StoredTable(self.schema, frozenset(folders))


def get_partition_expr(name: str, sizing_df: DataFrame | None) -> Column | None:
    """Return the table's partition expression, or None if it is unpartitioned.

    The bucket count doubles as `sizing_df` grows, so an existing bucket splits in two on rewrite.
    """
    if name in DATE_PARTITIONED_BY:
        return DATE_PARTITIONED_BY[name]()
    if name not in BUCKETED_BY or sizing_df is None:
        return None
    num_buckets = min(
        2 ** (estimated_bytes(sizing_df) // BUCKET_BYTES).bit_length(), MAX_BUCKETS
    )
    return (
        F.pmod(F.xxhash64(BUCKETED_BY[name]), F.lit(num_buckets))
        if num_buckets > 1
        else None
    )


def write(
    root: Directory, name: str, rows: DataFrame, partition: Column | None
) -> frozenset[str]:
    """Write `rows` to one new folder per partition, splitting large partitions across files."""
    folder = f"{name}/{uuid4().hex}"
    if partition is None:
        rows.write.parquet(root.locate(folder))
        return frozenset([folder])
    rebalanced_df = rows.withColumn(_PART, partition).hint("rebalance", _PART)
    rebalanced_df.write.partitionBy(_PART).parquet(root.locate(folder))
    return frozenset(f"{folder}/{part}" for part in root.names(folder))


def scan(root: Directory, table: StoredTable) -> DataFrame:
    """Read a table. External folders are read separately, as each may have its own partitions."""
    managed_paths = sorted(map(root.locate, table.folders - table.adopted))
    scans = [
        root.spark.read.schema(table.schema).parquet(*map(escape_glob, paths))
        for paths in (managed_paths, *([path] for path in table.adopted))
        if paths
    ]
    return union_all(scans or [empty_table(root.spark, table.schema)]).select(
        table.schema.names
    )


def prune_partitions(
    table: StoredTable, rows: DataFrame, keys: DataFrame
) -> StoredTable:
    """Restrict `table` to all folders of the partitions where its `rows` match any of `keys`."""
    if len(table.folders) <= 1:
        return table
    folder_col = F.element_at(F.split(F.input_file_name(), "/"), -2).alias("_folder")
    matched_df = semi_join(rows.select(*keys.columns, folder_col), keys).select(
        "_folder"
    )
    matched_names = {name for (name,) in matched_df.distinct().collect()}
    names = {path: path.rpartition("/")[2] for path in table.folders - table.adopted}
    external = table.adopted if matched_names - set(names.values()) else ()
    return table.with_folders(
        [*external, *(path for path in names if names[path] in matched_names)]
    )
