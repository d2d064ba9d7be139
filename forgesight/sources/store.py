"""A versioned table store with atomic multi-table transactions.

Spark writes every change to new subfolders. A small manifest, committed last, lists the folders
that make up each table. Readers therefore never see partial writes, and a failed job leaves the
previous version intact. Files are immutable and never deleted::

    <root>/_versions/0000000007.json
    <root>/<table>/<write id>/[part=<bucket or day>/]part-*.parquet
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgesight.operators.joins import anti_join
from forgesight.schemas import SUMMARY_TABLES, check_schema
from forgesight.session import run_concurrently
from forgesight.sources import partitions
from forgesight.sources.files import Directory
from forgesight.sources.partitions import StoredTable, get_partition_expr
from forgesight.sources.protocols import MissingTableError

_VERSIONS = "_versions"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to one of the same tables first. Safe to retry the job."""


class TableStore:
    """A folder of versioned tables. Reads see the latest version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Directory(spark, root)
        # Folders are immutable, so cache scans to avoid repeating the file listing.
        self.scan = lru_cache(maxsize=32)(partial(partitions.scan, self.folder))
        self._last_seen = 0

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.snapshot().has(name)

    def verify(self, name: str) -> None:
        """Raise unless the table exists and matches its declared schema."""
        self.snapshot().verify(name)

    def read(self, name: str) -> DataFrame:
        """Read the table's latest version. Use `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(name)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a single transaction."""
        with self.transaction() as transaction:
            transaction.replace(tables)

    def transaction(self) -> Transaction:
        """Start a transaction that commits when its `with` block exits without an error."""
        return Transaction(self)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest. Version 0 is the empty store."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.folder.read(_manifest_name(version)))
        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]), frozenset(table["folders"])
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["marks"])

    def publish(self, snapshot: Snapshot) -> bool:
        """Commit the snapshot's manifest. Return False if that version already exists."""
        tables = {
            name: {"schema": table.schema.jsonValue(), "folders": sorted(table.folders)}
            for name, table in snapshot.tables.items()
        }
        manifest = json.dumps({"tables": tables, "marks": snapshot.marks})
        return self.folder.create(_manifest_name(snapshot.version), manifest.encode())

    def _latest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so only the first call lists them."""
        version = self._last_seen or len(self.folder.names(_VERSIONS))
        while self.folder.exists(_manifest_name(version + 1)):
            version += 1
        self._last_seen = version
        return version


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables and job progress markers at one store version."""

    store: TableStore
    version: int
    tables: Mapping[str, StoredTable]
    marks: Mapping[str, Any]

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self.store.spark

    def snapshot(self) -> Snapshot:
        """Return self, since snapshots are immutable."""
        return self

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def verify(self, name: str) -> None:
        """Raise unless the table exists and matches its declared schema."""
        check_schema(name, self.table(name).schema)

    def table(self, name: str) -> StoredTable:
        """Return the table's schema and folders."""
        if not self.has(name):
            raise MissingTableError(f"{self.store.folder.uri} has no table {name}")
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the table with the schema declared at write time."""
        return self.store.scan(self.table(name))

    def find(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return self.read(name) if self.has(name) else None

    def rewritten_since(
        self, previous: Snapshot, name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of folders removed and added since `previous`. The rest are unchanged."""
        table = self.table(name)
        before = previous.tables.get(name, StoredTable(table.schema)).folders
        removed, added = map(
            table.with_folders, (before - table.folders, table.folders - before)
        )
        return self.store.scan(removed), self.store.scan(added)


class Transaction:
    """Pending changes to the `base` snapshot. Separate threads may modify different tables."""

    def __init__(self, store: TableStore) -> None:
        self.base = store.snapshot()
        self._store = store
        self._tables: dict[str, StoredTable] = {}
        self._marks: dict[str, Any] = {}

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if exc_type is None and (self._tables or self._marks):
            self._commit()

    def outcome(self) -> Snapshot:
        """Return the `base` snapshot with the pending changes applied."""
        return self._applied(self.base)

    def mark(self, name: str, value: Any) -> None:
        """Set a JSON-serializable progress marker that is committed atomically with the tables."""
        self._marks[name] = value

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.outcome().has(name):
            self._tables[name] = StoredTable(schema)

    def adopt(self, name: str, schema: StructType, uri: str) -> None:
        """Register an external Parquet folder as a table without copying it. It must not change."""
        self._tables[name] = StoredTable(schema, frozenset([uri]))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace whole tables."""

        def write_table(name: str, df: DataFrame) -> None:
            # A summary's size is unknown until computed, so estimate it from the previous version.
            sizing_df = self.base.find(name) if name in SUMMARY_TABLES else df
            folders = partitions.write(
                self._store.folder, name, df, get_partition_expr(name, sizing_df)
            )
            self._tables[name] = StoredTable(df.schema, folders)

        run_concurrently(
            self._store.spark,
            [partial(write_table, *table) for table in tables.items()],
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table as a new folder, creating the table if needed."""
        self.create(name, df.schema)
        self._exchange(name, frozenset(), df, None)

    def rewrite(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that contain any of `keys` by applying `transform` to their rows.

        A small batch therefore costs a scan of the key columns instead of a full table rewrite.
        """
        table = self.outcome().table(name)
        scan = self._store.scan
        affected = partitions.prune_partitions(table, scan(table), keys)
        updated_df = transform(scan(affected))
        self._exchange(
            name, affected.folders, updated_df, get_partition_expr(name, scan(table))
        )

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match `keys` and insert `df`."""
        self.create(name, df.schema)
        self.rewrite(
            name, keys, lambda existing_df: anti_join(existing_df, keys).unionByName(df)
        )

    def _exchange(
        self,
        name: str,
        removed_folders: frozenset[str],
        df: DataFrame,
        partition: Column | None,
    ) -> None:
        table = self.outcome().table(name)
        df = df.to(table.schema.toNullable())
        added_folders = partitions.write(self._store.folder, name, df, partition)
        self._tables[name] = table.with_folders(
            table.folders - removed_folders | added_folders
        )

    def _applied(self, snapshot: Snapshot) -> Snapshot:
        tables = {**snapshot.tables, **self._tables}
        marks = {**snapshot.marks, **self._marks}
        return Snapshot(self._store, snapshot.version + 1, tables, marks)

    def _commit(self) -> None:
        while True:
            latest = self._store.snapshot()
            for name in self._tables:
                if latest.tables.get(name) != self.base.tables.get(name):
                    raise ConcurrentWriteError(
                        f"table {name} was changed by another job"
                    )
            if self._store.publish(self._applied(latest)):
                return


def _manifest_name(version: int) -> str:
    return f"{_VERSIONS}/{version:010d}.json"
