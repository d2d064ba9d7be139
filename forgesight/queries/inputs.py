"""Helpers for reading query input tables and creating scratch table stores."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forgesight.plans.base_tables import ALL_BASE_TABLES, adopt_base_tables
from forgesight.plans.training import train_growth_model
from forgesight.sources import Scratch, TableFolder, TableStore

# Default as-of timestamp for queries.
AS_OF = datetime(2024, 2, 1, tzinfo=UTC)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a single input table."""
    return TableFolder(spark, data_dir).read(table_name)


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read input tables and return them in the order given."""
    return list(read_input_tables(spark, data_dir, table_names).values())


def read_input_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read input tables into a dict keyed by table name."""
    folder = TableFolder(spark, data_dir)
    return {name: folder.read(name) for name in table_names}


def empty_store(spark: SparkSession) -> TableStore:
    """Create an empty store in the shared scratch directory.

    The store is not cleaned up, because results are read from it lazily.
    """
    return TableStore(spark, Scratch(spark).new_path())


def create_store_from_folder(
    folder: TableFolder, table_names: Iterable[str] = ALL_BASE_TABLES
) -> TableStore:
    """Create a store seeded with the folder's base tables, without copying or modifying them."""
    store = empty_store(folder.spark)
    adopt_base_tables(store, folder, table_names)
    return store


def create_trained_store(
    spark: SparkSession, data_dir: str, runs: int = 1
) -> TableStore:
    """Create a store containing the star growth model, trained `runs` times on the input tables."""
    store = empty_store(spark)
    for _ in range(runs):
        with Scratch(spark) as scratch:
            train_growth_model(TableFolder(spark, data_dir), store, scratch)
    return store
