"""A k-d tree that cuts weighted points into leaves of equal weight, in built-in functions only.

A point has a `weight` and an array `keys` with one non-negative integer per dimension: its
coordinate, followed by `TIE_BITS` bits that break ties. The points are never sorted or shuffled.
All weighted medians of one level are found together, and exactly, by narrowing histograms, and only
one row per cell is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgesight.llm.columns import nested_literal, prevent_recompute

COORDINATE_BITS = 20
TIE_BITS = 42
HISTOGRAM_BINS = 2**12
_UNBOUNDED = 2 ** (COORDINATE_BITS + TIE_BITS)


@dataclass(frozen=True)
class Split:
    """Points whose key on `axis` is above `bound` go to a cell's upper half."""

    axis: int = 0
    bound: int = _UNBOUNDED


@dataclass(frozen=True)
class KdTree:
    """The cuts of each level, where cell n has the halves 2n and 2n + 1, and each cell's leaf."""

    levels: Sequence[Sequence[Split]]
    leaves: Sequence[int]

    def with_leaf(self, points: DataFrame, column: str) -> DataFrame:
        """Add the number of each point's leaf."""
        leaf = F.get(nested_literal(list(self.leaves), "array<int>"), F.col("cell"))
        return _assign_cells(points, self.levels).withColumn(column, leaf).drop("cell")


@dataclass(frozen=True)
class _MedianSearch:
    """The cut lies among the keys from `low` to `high`, after `wanted` of their weight."""

    axis: int
    low: int
    high: int
    wanted: int


def fit_kd_tree(points: DataFrame, dimensions: int, leaves: int) -> KdTree:
    """Split each cell along its widest dimension until it has the weight of a single leaf.

    A cell for an odd number of leaves is split in their proportion. Each cut aims at its share of
    the whole, so errors do not add up: no leaf is off by more than the weight of one key.
    """
    levels, cells = [], [range(leaves)]
    while any(len(cell) > 1 for cell in cells):
        halves = [
            (cell[: (len(cell) + 1) // 2], cell[(len(cell) + 1) // 2 :])
            for cell in cells
        ]
        located = _assign_cells(points, levels)
        extents = _collect_cell_extents(located, dimensions)
        total = sum(extent.weight for extent in extents)
        before = 0
        searches = {}
        for cell, weight, lows, highs in extents:
            if upper := halves[cell][1]:
                axis = max(range(dimensions), key=lambda axis: highs[axis] - lows[axis])
                wanted = max(total * upper.start // leaves - before, 0)
                searches[cell] = _MedianSearch(axis, lows[axis], highs[axis], wanted)
            before += weight
        levels.append(_find_weighted_medians(located, searches, len(cells)))
        cells = [half for pair in halves for half in pair]
    return KdTree(levels, [cell.start for cell in cells])


def _assign_cells(points: DataFrame, levels: Sequence[Sequence[Split]]) -> DataFrame:
    """The walk is one fold. A column per level would triple the expression with each of them."""

    def descend(cell: Column, cuts: Column) -> Column:
        cut = F.get(cuts, cell)
        return 2 * cell + (F.get("keys", cut.axis) > cut.bound).cast("int")

    listed = [list(map(asdict, cuts)) for cuts in levels]
    tree = nested_literal(listed, "array<array<struct<axis: int, bound: long>>>")
    return points.withColumn(
        "cell", prevent_recompute(F.aggregate(tree, F.lit(0), descend))
    )


def _collect_cell_extents(located: DataFrame, dimensions: int) -> list:
    """The number, weight, least keys and greatest keys of each cell that has points, in order."""
    keys = [F.col("keys")[axis] for axis in range(dimensions)]
    ends = [F.array(*map(extreme, keys)) for extreme in (F.min, F.max)]
    return sorted(
        located.groupBy("cell").agg(F.sum("weight").alias("weight"), *ends).collect()
    )


def _find_weighted_medians(
    located: DataFrame, searches: dict[int, _MedianSearch], cells: int
) -> list[Split]:
    cuts = [Split()] * cells
    while searches:
        for cell, (low, high, before, weight) in _find_median_bins(
            located, searches, cells
        ):
            search = searches.pop(cell)
            wanted = search.wanted - before
            if low < high:
                searches[cell] = _MedianSearch(search.axis, low, high, wanted)
            else:
                cuts[cell] = Split(
                    search.axis, low if 2 * wanted >= weight else low - 1
                )
    return cuts


def _find_median_bins(
    located: DataFrame, searches: dict[int, _MedianSearch], cells: int
) -> list:
    """For each search, the bin of its range in which the wanted weight is reached."""
    listed = [
        asdict(searches[cell]) if cell in searches else None for cell in range(cells)
    ]
    by_cell = nested_literal(
        listed, "array<struct<axis: int, low: long, high: long, wanted: long>>"
    )
    search = F.get(by_cell, F.col("cell"))
    key = F.get("keys", search.axis)
    position = (key - search.low) / (search.high - search.low + 1)
    so_far = (
        Window.partitionBy("cell")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        located.filter(key.between(search.low, search.high))
        .groupBy("cell", F.floor(position * HISTOGRAM_BINS).alias("bin"))
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("weight").alias("weight"),
        )
        .withColumn("before", F.sum("weight").over(so_far) - F.col("weight"))
        .filter(F.col("before") <= search.wanted)
        .groupBy("cell")
        .agg(F.max(F.struct("low", "high", "before", "weight")))
        .collect()
    )
