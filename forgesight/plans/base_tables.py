"""Setup and maintenance jobs for a store's five base tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgesight.operators.joins import union_all
from forgesight.schemas import BASE_TABLES
from forgesight.session import run_concurrently
from forgesight.sources import TableFolder, TableSource, TableStore, Transaction

ALL_BASE_TABLES = tuple(BASE_TABLES)


def read_base_tables(
    source: TableSource, names: Iterable[str] = ALL_BASE_TABLES
) -> dict[str, DataFrame]:
    """Read base tables from one snapshot, after checking that all exist and have valid schemas."""
    snapshot, names = source.snapshot(), list(names)
    run_concurrently(source.spark, [partial(snapshot.verify, name) for name in names])
    return {name: snapshot.read(name) for name in names}


def create_base_tables(store: TableStore, source: TableSource | None = None) -> None:
    """Create missing base tables, copied from `source` if given and empty otherwise.

    Existing tables are unchanged. Nothing is created if a required source table fails validation.
    """
    with store.transaction() as transaction:
        missing = _missing_tables(transaction, ALL_BASE_TABLES)
        if source is not None:
            transaction.replace(read_base_tables(source, missing))
        for name in missing:
            transaction.create(name, BASE_TABLES[name])


def adopt_base_tables(
    store: TableStore, folder: TableFolder, names: Iterable[str] = ALL_BASE_TABLES
) -> None:
    """Create missing base tables by registering the folder's Parquet files in place.

    The store never modifies these files, and other processes must not either. The first merge into
    such a table copies it into the store as a partitioned table.
    """
    with store.transaction() as transaction:
        missing = _missing_tables(transaction, names)
        run_concurrently(
            store.spark, [partial(folder.verify, name) for name in missing]
        )
        for name in missing:
            transaction.adopt(name, BASE_TABLES[name], folder.locate(name))


def cluster_tables(store: TableStore, names: Iterable[str] = ALL_BASE_TABLES) -> None:
    """Compact tables into one directory per partition, merging the small ones left by loads."""
    with store.transaction() as transaction:
        transaction.replace(
            {name: transaction.base.read(name).hint("rebalance") for name in names}
        )


def column_profile(source: TableSource) -> DataFrame:
    """Return the 1-based position, row count and null count of every base table column."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("position"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
            )
            for position, column in enumerate(df.columns, start=1)
        ]
        stats_df = df.agg(F.array(*column_stats).alias("columns"))
        return stats_df.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_all(
        profile_table(name, df) for name, df in read_base_tables(source).items()
    )


def _missing_tables(transaction: Transaction, names: Iterable[str]) -> list[str]:
    return [name for name in names if not transaction.base.has(name)]
