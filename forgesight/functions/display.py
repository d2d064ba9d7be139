"""Dashboard formatting expressions: compact numbers, gauges, bands, medals and deltas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgesight.functions.rounding import round_half_up

# Display labels, each paired with its inclusive lower bound.
HEALTH_BANDS = ((70, "Healthy"), (40, "Fair"), (float("-inf"), "Needs Attention"))
NUMBER_SUFFIXES = ((1_000_000, "M"), (1_000, "K"))
MEDALS = ("gold", "silver", "bronze")
NULL_PLACEHOLDER = "\N{EM DASH}"


def compact_number(count: Column) -> Column:
    """Format an integer in compact notation (999, 1.0K, 1.2M), or as a dash if null."""
    formatted = F.when(count.isNull(), NULL_PLACEHOLDER)
    for unit, suffix in NUMBER_SUFFIXES:
        formatted = formatted.when(
            count >= unit, F.concat(_format_one_decimal(count / unit), F.lit(suffix))
        )
    return formatted.otherwise(count.cast("string"))


def _format_one_decimal(value: Column) -> Column:
    """Format to one decimal place, rounding the exact binary value half-up to match browsers.

    `format_number` also rounds the exact value, but uses half-even. The only ties a double can
    represent here end in .25 or .75, and only .25 needs adjusting to round up.
    """
    adjusted = F.when(value % 1 == 0.25, value + 0.01).otherwise(value)
    return F.translate(F.format_number(adjusted, 1), ",", "")


def health_gauge(score: Column) -> dict[str, Column]:
    """Return the gauge percentage, rounded score and band for a health score. Nulls propagate."""
    return {
        "gauge_pct": F.when(score < 0, 0.0).when(score > 100, 100.0).otherwise(score),
        "display_score": round_half_up(score),
        "band": F.coalesce(
            *[F.when(score >= threshold, band) for threshold, band in HEALTH_BANDS]
        ),
    }


def medal_for_rank(rank: Column) -> Column:
    """Return the medal for a 1-based rank, or null outside the top three."""
    return F.get(F.lit(list(MEDALS)), rank - 1)


def star_gain(predicted: Column, current: Column) -> Column:
    """Return predicted minus current stars to two decimals, treating a null `current` as 0."""
    return F.round(predicted - F.coalesce(current, F.lit(0)), 2)


def growth_delta(predicted: Column, current: Column) -> dict[str, Column]:
    """Return the predicted change in stars, its direction and its magnitude in whole stars."""
    delta = star_gain(predicted, current)
    return {
        "delta": delta,
        "direction": F.when(delta >= 0, "up").when(delta < 0, "down"),
        "magnitude": F.abs(round_half_up(delta)),
    }
