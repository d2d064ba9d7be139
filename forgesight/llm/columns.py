"""Helpers for preserving input columns through an operator, and shared column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLUMNS = ["key_id", "key_text"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NULL_ID = -(2**63)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Return the result of `text_or_empty` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def row_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build the `ROW_KEY_COLUMNS`, a non-null key that differs unless both id and text match."""
    return {
        "key_id": F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID)),
        "key_text": F.xxhash64(text_or_empty(text_column)),
    }


def project(df: DataFrame, **columns: Column) -> DataFrame:
    """Select only the given columns, aliased to their keyword names."""
    return df.select(*columns.values()).toDF(*columns)


def add_working_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, stashing the input columns under temporary names to avoid collisions.

    Use `restore_columns` to restore the original names.
    """
    stashed_names = [
        _stashed_column_name(position) for position in range(len(df.columns))
    ]
    return df.select("*", *columns.values()).toDF(*stashed_names, *columns)


def stash_columns(df: DataFrame, exclude: Collection[str]) -> DataFrame:
    """Give temporary names to all columns except those in `exclude`.

    The excluded columns must be passed to `restore_columns` as `overrides`.
    """
    names = enumerate(df.columns)
    return df.toDF(
        *(
            name if name in exclude else _stashed_column_name(position)
            for position, name in names
        )
    )


def restore_columns(
    working_df: DataFrame,
    original_df: DataFrame,
    *results: Column | str,
    **overrides: Column,
) -> DataFrame:
    """Restore the stashed columns of `original_df` and append `results`.

    An original column is dropped if a result has the same name. Columns named in `overrides` get
    new values and keep their original position.
    """
    result_names = {name.lower() for name in working_df.select(*results).columns}
    restored_columns = [
        overrides.get(name, F.col(_stashed_column_name(position))).alias(name)
        for position, name in enumerate(original_df.columns)
        if name.lower() not in result_names
    ]
    return working_df.select(*restored_columns, *results)


def prevent_recompute(value: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not evaluate it again."""
    return F.explode(F.array(value))


def add_struct_fields(df: DataFrame, results: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    return restore_columns(
        add_working_columns(df, results=prevent_recompute(results)), df, "results.*"
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal in a single JVM call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _stashed_column_name(position: int) -> str:
    return f"_input_{position}"
