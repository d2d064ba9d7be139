"""Table sources and sinks: plain folders, a versioned store, a database and scratch space."""

from forgesight.sources.folder import TableFolder
from forgesight.sources.protocols import MissingTableError, TableSink, TableSource
from forgesight.sources.scratch import Scratch
from forgesight.sources.store import (
    ConcurrentWriteError,
    Snapshot,
    TableStore,
    Transaction,
)

__all__ = [
    "ConcurrentWriteError",
    "MissingTableError",
    "Scratch",
    "Snapshot",
    "TableFolder",
    "TableSink",
    "TableSource",
    "TableStore",
    "Transaction",
]
