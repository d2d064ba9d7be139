"""Tile buckets for bounded pairwise comparison, and group the edges into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from forgesight.operators.joins import salted_join
from forgesight.operators.network import connected_components
from forgesight.sources.scratch import Scratch


def group_into_tiles(
    probes: DataFrame, block_size: int, scratch: Scratch
) -> GroupedData:
    """Group rows so that each probe of a `bucket` is paired with each of its members exactly once.

    Every row is a `node` probing a bucket, and rows with `is_member` also belong to that bucket.
    An oversized bucket is split into blocks of about `block_size` on both sides, and each pair of
    blocks forms one group. Within a group, `is_visitor` marks the probe side and `is_member` marks
    the member side.
    """
    block_counts = probes.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count_if("is_member") / block_size), F.lit(1)).alias(
            "member_blocks"
        ),
        F.ceil(F.count("*") / block_size).alias("visitor_blocks"),
    )
    oversized_buckets = scratch.save(block_counts.filter(F.col("visitor_blocks") > 1))
    probes_with_counts = salted_join(probes, oversized_buckets, "bucket", "left")

    height, width = (
        F.coalesce(name, F.lit(1)) for name in ("member_blocks", "visitor_blocks")
    )
    tile_row = F.pmod(F.xxhash64("node"), height)
    tile_col = F.pmod(F.xxhash64("node"), width)
    probe_tiles = F.sequence(tile_col, (height - 1) * width + tile_col, width)
    member_tiles = F.sequence(tile_row * width, tile_row * width + width - 1)
    assigned_tiles = F.when(
        F.col("is_member"), F.array_union(probe_tiles, member_tiles)
    )
    tile = F.col("tile")
    return (
        probes_with_counts.withColumn(
            "tile", F.explode(assigned_tiles.otherwise(probe_tiles))
        )
        .withColumn("is_visitor", tile % width == tile_col)
        .withColumn(
            "is_member", F.col("is_member") & (tile - tile % width == tile_row * width)
        )
        .drop("member_blocks", "visitor_blocks")
        .groupBy("bucket", "tile")
    )


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of indices in place. `roots` maps each index to the smallest in its set.

    This lets a task emit one edge per row rather than one per pair while preserving connectivity.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each `node` with the minimum `least` in its component, given (node, leader) edges."""
    endpoints = edges.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    connected_nodes = nodes.select("node", "least").join(endpoints, "node", "left_semi")
    components = connected_components(
        connected_nodes, edges.select("node", "leader").toDF("a", "b"), scratch
    )
    component_mins = components.groupBy("component").agg(
        F.min("least").alias("reached")
    )
    node_mins = salted_join(
        components.drop("least"), component_mins, "component"
    ).select("node", "reached")
    return nodes.join(node_mins, "node", "left").select(
        "node", F.coalesce("reached", "least").alias("least")
    )
