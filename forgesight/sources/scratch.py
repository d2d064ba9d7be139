"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forgesight.session import run_concurrently
from forgesight.sources.files import TemporaryDirectory, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


class Scratch:
    """A temporary directory for one job's intermediate tables.

    A materialized table has no lineage, survives executor loss, and has a known size that Spark
    uses to plan broadcast joins. When used as a context manager, the directory is deleted on exit.
    Otherwise it is kept until the application ends, so that results can be read lazily.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = TemporaryDirectory(spark, get_shared_folder(spark))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return self._folder.locate(uuid4().hex)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet in the scratch directory and read it back."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def save_all(self, dfs: Iterable[DataFrame]) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently using `save`."""
        return run_concurrently(self.spark, [partial(self.save, df) for df in dfs])
