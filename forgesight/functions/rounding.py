"""Deterministic rounding that is independent of floating-point error and summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_rounded(numerator: Column, denominator: Column | int) -> Column:
    """Divide two integers and round to the nearest integer, with ties away from zero.

    The denominator must be non-negative. Division by zero returns null.
    """
    denominator = F.nullif(F.lit(denominator), F.lit(0))
    magnitude = F.call_function(
        "div", F.abs(numerator) * 2 + denominator, denominator * 2
    )
    return F.when(numerator < 0, -magnitude).otherwise(magnitude)


def from_hundredths(hundredths: Column) -> Column:
    """Convert integer hundredths to the nearest double."""
    return hundredths / 100.0


def to_hundredths(value: Column) -> Column:
    """Convert a value with at most two decimals to hundredths. Inverse of `from_hundredths`."""
    return F.rint(value * 100).cast("long")


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer with ties towards positive infinity, so -2.5 becomes -2."""
    return F.floor(value + 0.5)


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part * 100.0, total)
