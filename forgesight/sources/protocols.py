"""Protocols for the table sources and sinks that jobs read from and write to."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the source."""


class TableSource(Protocol):
    """A readable collection of named tables."""

    spark: SparkSession

    def snapshot(self) -> TableSource:
        """Return a snapshot of the current tables, or self if snapshots are unsupported."""

    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    def verify(self, name: str) -> None:
        """Raise unless the table exists and matches its declared schema."""

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""


class TableSink(Protocol):
    """A collection of named tables that can be overwritten."""

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables. No table is modified unless all are computed successfully."""
