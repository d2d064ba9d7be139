"""An exact Jaccard similarity join with candidate pruning.

It uses prefix, size and position filtering (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection", 2008). With elements sorted by ascending frequency, the overlap of two
sets is bounded by the shorter of their suffixes starting at the rarest shared element. Sets are
joined on that element only if both suffixes are long enough, so a set's most frequent element never
generates a candidate. Sets are kept as one row per element and never collected into a single task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgesight.operators.joins import salted_join
from forgesight.sources.scratch import Scratch


def similar_sets(
    members: DataFrame,
    scratch: Scratch,
    min_similarity: float,
    min_shared: int,
    side: Column | None = None,
) -> DataFrame:
    """Return (owner_a, owner_b, shared, similarity) for all set pairs that meet both thresholds.

    `members` holds (`owner`, `element`) rows and may contain duplicates. Pairs are ordered so that
    `owner_a` < `owner_b`. If `side`, a boolean expression on `owner`, is given, only owners from
    opposite sides are paired.
    """
    threshold = Fraction(str(min_similarity))

    def meets_thresholds(overlap: Column, size: Column, other_size: Column) -> Column:
        union_size = size + other_size - overlap
        is_similar = overlap * threshold.denominator >= union_size * threshold.numerator
        return is_similar & (overlap >= min_shared)

    distinct_members = members.select("owner", "element").distinct()
    frequencies = distinct_members.groupBy("element").agg(
        F.count("*").alias("frequency")
    )
    members_with_frequency = scratch.save(
        salted_join(distinct_members, frequencies, "element")
    )
    shared_members = members_with_frequency.filter(F.col("frequency") > 1)

    size, suffix_size = F.col("size"), F.col("left")
    prefix_tiers = _frequency_tiers(members_with_frequency).filter(
        meets_thresholds(suffix_size, size, suffix_size)
    )
    postings = scratch.save(
        salted_join(shared_members, prefix_tiers, ["owner", "frequency"])
    )

    # The larger set of a pair probes for the smaller. Smaller sets are grouped by blocking key,
    # so whole blocks are kept or pruned before any candidate pairs are generated.
    small_size = F.col("small_size")
    small_suffix_size = F.col("small_left")
    blocking_key = ["element", "side", "small_size", "small_left"]
    smaller = postings.filter(meets_thresholds(suffix_size, size, size)).select(
        F.col("owner").alias("small"),
        "element",
        F.lit(True if side is None else ~side).alias("side"),
        size.alias("small_size"),
        suffix_size.alias("small_left"),
    )
    larger = postings.withColumn("side", F.lit(True if side is None else side))
    probes = salted_join(
        larger, smaller.select(blocking_key).distinct(), ["element", "side"]
    ).filter(
        (small_size <= size)
        & meets_thresholds(F.least(suffix_size, small_suffix_size), size, small_size)
    )
    candidates = (
        salted_join(smaller, probes, blocking_key)
        .filter((small_size < size) | (F.col("small") < F.col("owner")))
        .select("small", "small_size", "owner", "size")
        .distinct()
    )

    elements = shared_members.select("owner", "element")
    overlaps = (
        salted_join(elements.withColumnRenamed("owner", "small"), candidates, "small")
        .join(elements, ["owner", "element"], "left_semi")
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared"))
    )
    return overlaps.filter(meets_thresholds(F.col("shared"), size, small_size)).select(
        F.least("owner", "small").alias("owner_a"),
        F.greatest("owner", "small").alias("owner_b"),
        "shared",
        (F.col("shared") / (size + small_size - F.col("shared"))).alias("similarity"),
    )


def _frequency_tiers(members_with_frequency: DataFrame) -> DataFrame:
    """Return the set size (`size`) and suffix size (`left`) for each set and frequency.

    The suffix is the set's elements with that frequency or higher. Among n rows there are fewer
    than sqrt(2n) distinct frequencies, which bounds the window partition size.
    """
    running_window = Window.partitionBy("owner").orderBy(F.desc("frequency"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        members_with_frequency.groupBy("owner", "frequency")
        .count()
        .select(
            "owner",
            "frequency",
            F.sum("count").over(full_window).alias("size"),
            F.sum("count").over(running_window).alias("left"),
        )
    )
