"""Batch and streaming access to file-based tables shared with other systems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from forgesight.schemas import SCHEMAS, check_schema
from forgesight.sources.files import Directory, escape_glob
from forgesight.sources.protocols import MissingTableError
from forgesight.sources.publish import FORMAT_OPTIONS, publish_folders


class TableFolder:
    """A folder with one file or subfolder per table, named like `commits.parquet`.

    With `files_per_batch`, a stream works through a backlog in steps instead of all at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Directory(spark, path)
        self._format = file_format
        self._options = FORMAT_OPTIONS[file_format]
        self._pace = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}

    def snapshot(self) -> TableFolder:
        """Return self. There is no snapshot isolation: each read sees the current files."""
        return self

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._folder.exists(self._entry(name))

    def verify(self, name: str) -> None:
        """Raise unless the table exists and, for Parquet, matches its declared schema."""
        if not self.has(name):
            raise MissingTableError(f"{self._folder.uri} has no table {name}")
        if self._format == "parquet":
            check_schema(
                name, self.spark.read.parquet(self._path(name), mergeSchema=True).schema
            )

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        df = self.spark.read.load(
            self._path(name), self._format, SCHEMAS[name], **self._options
        )
        return df.select(SCHEMAS[name].names)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage all the given tables, then publish each one, overwriting its existing data."""
        entries = {self._entry(name): df for name, df in tables.items()}
        publish_folders(self.spark, self._folder.uri, entries, self._format)

    def locate(self, name: str) -> str:
        """Return the table's fully qualified URI."""
        return self._folder.locate(self._entry(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        # The file stream source only accepts a single file if its path is a glob pattern.
        pattern = f"{escape_glob(self._folder.uri)}/{{{self._entry(name)}}}"
        return self.spark.readStream.load(
            pattern, self._format, SCHEMAS[name], **self._options, **self._pace
        )

    def _entry(self, name: str) -> str:
        return f"{name}.{self._format}"

    def _path(self, name: str) -> str:
        return escape_glob(self.locate(name))
