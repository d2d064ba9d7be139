"""Top-k operators that shuffle only a few rows from each input partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def with_row_number(df: DataFrame, order: Order, column: str = "rank") -> DataFrame:
    """Add a 1-based row number.

    This runs in a single task, so use it only for small inputs, such as one row per language.
    """
    return df.select(F.row_number().over(Window.orderBy(*order)).alias(column), "*")


def top_k(df: DataFrame, order: Order, k: int, column: str = "rank") -> DataFrame:
    """Return the top `k` rows, ranked from 1. `order` must break all ties."""
    return with_row_number(df.orderBy(*order).limit(k), order, column)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int, column: str = "rank"
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1. `order` must break all ties.

    Spark applies the limit within each input partition before the shuffle, so even a skewed group
    shuffles at most `k` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(column, row_number).filter(F.col(column) <= k)
