"""Spark session setup for corpus operators that run Python on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import forgesight
from forgesight.sources.files import Directory
from forgesight.sources.scratch import Scratch

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep batches small: a task's working memory is tens of times the size of a text batch.
BATCH_BYTES = 2 * 2**20


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless already configured."""
    if BATCH_BYTES_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    package_dir = Path(forgesight.__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Submitted as an archive, so the executors already have it.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    staging_dir = Directory(spark, Scratch(spark).new_path())
    archive_name = f"{package_dir.name}-{staging_dir.uri.rpartition('/')[2]}.zip"
    staging_dir.create(archive_name, buffer.getvalue())
    context.addPyFile(staging_dir.locate(archive_name))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each step, unless the session already configures it.

    By default Spark keeps the files until the next garbage collection, so disk usage accumulates.
    """
    is_unset = SHUFFLE_CLEANUP_SETTING not in spark.conf.getAll
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
