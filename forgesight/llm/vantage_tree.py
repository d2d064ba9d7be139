"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Each node partitions points by whether their distance to its vantage point exceeds the median. By
the triangle inequality, if a query is at distance d from the vantage point, its neighbours within
`radius` are at distances in [d - radius, d + radius]. The search therefore visits only the subtrees
that overlap this interval (Yianilos, 1993).

Distances between full fingerprints concentrate around 32, so at a radius of three, over half of the
queries would visit both subtrees of each node. However, a matching pair must be within half the
radius on at least one 32-bit half. Each half therefore gets its own tree, in which only about a
quarter of the queries visit both subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from forgesight.llm.arrays import iter_chunks

LEAF_SIZE = 32
ALL_BITS = np.uint64(0xFFFFFFFF_FFFFFFFF)
HALF_MASKS = (np.uint64(0x00000000_FFFFFFFF), np.uint64(0xFFFFFFFF_00000000))
_QUERIES_PER_CHUNK = 2**11


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a tree, whose leaves are shards. Node n has children 2n + 1 and 2n + 2."""

    vantages: np.ndarray
    medians: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> ShardTree:
        """Fit a tree that partitions a sample of distinct points into 2**depth balanced shards."""
        vantages = []
        medians = []
        partitions = [np.sort(sample)]
        for _ in range(depth):
            children = []
            for points in partitions:
                vantage, median = (
                    _choose_split(points) if len(points) > 1 else (np.uint64(0), 32)
                )
                is_inner = hamming_distances(points, vantage) <= median
                children += [points[is_inner], points[~is_inner]]
                vantages.append(vantage)
                medians.append(median)
            partitions = children
        return cls(np.array(vantages, np.uint64), np.array(medians, np.int64))

    def shards_within(
        self, points: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, shard) for each shard that may hold a neighbour, sorted by index."""
        point_indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.vantages).bit_length()):
            margins = (
                hamming_distances(points[point_indices], self.vantages[nodes])
                - self.medians[nodes]
            )
            selected, branches = np.nonzero(
                np.stack([margins <= radius, margins > -radius], axis=1)
            )
            point_indices = point_indices[selected]
            nodes = 2 * nodes[selected] + 1 + branches
        return point_indices, nodes - len(self.vantages)


@dataclass(frozen=True)
class ShardForest:
    """One `ShardTree` per mask in `HALF_MASKS`. Shard n of tree t has ID 2n + t."""

    trees: tuple[ShardTree, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> ShardForest:
        """Fit one tree per mask, each partitioning the sample into 2**depth shards."""
        return cls(
            tuple(ShardTree.fit(np.unique(sample & mask), depth) for mask in HALF_MASKS)
        )

    @staticmethod
    def half_of(shard_id: int) -> np.uint64:
        """Return the bit mask of the tree that a shard belongs to."""
        return HALF_MASKS[shard_id % len(HALF_MASKS)]

    def visits(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Route points to shards, returning the flattened shard IDs and the count per point.

        A point's primary shard in each tree comes first, followed by the shards it probes. Each
        pair of shards is probed in one direction only.
        """
        assignments, probes = [], []
        for tree_index, (tree, mask) in enumerate(zip(self.trees, HALF_MASKS)):
            all_indices, primary_shards = tree.shards_within(points & mask, 0)
            point_indices, shards = tree.shards_within(
                points & mask, _scale_radius(radius, mask)
            )
            delta = shards - primary_shards[point_indices]
            should_probe = (delta != 0) & ((delta > 0) == (delta % 2 == 0))
            assignments.append(
                [all_indices, primary_shards * len(HALF_MASKS) + tree_index]
            )
            probes.append(
                [
                    point_indices[should_probe],
                    shards[should_probe] * len(HALF_MASKS) + tree_index,
                ]
            )
        point_indices, shards = np.hstack(assignments + probes)
        return shards[np.argsort(point_indices, kind="stable")], np.bincount(
            point_indices
        )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between unsigned fingerprints."""
    return np.bitwise_count(left ^ right).view(np.int8)


def find_pairs_within_radius(
    points: np.ndarray, queries: np.ndarray, radius: int, mask: np.uint64 = ALL_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (point, query) pairs within `radius`, using a tree over distinct points.

    The tree measures distance only on the bits in `mask`, and finds every pair whose masked
    distance is within the proportionally scaled radius. Points that are identical under the mask
    are split on the remaining bits.
    """
    stack = [(points, queries, mask)]
    while stack:
        points, queries, mask = stack.pop()
        if len(points) > LEAF_SIZE and len(queries):
            if not ((points ^ points[0]) & mask).any():
                mask = ALL_BITS
            vantage, median = _choose_split(points & mask)
            is_inner = hamming_distances(points & mask, vantage) <= median
            margins = hamming_distances(queries & mask, vantage) - median
            scaled_radius = _scale_radius(radius, mask)
            stack.append((points[is_inner], queries[margins <= scaled_radius], mask))
            stack.append((points[~is_inner], queries[margins > -scaled_radius], mask))
            continue
        for chunk in iter_chunks(len(queries), _QUERIES_PER_CHUNK):
            query_batch = queries[chunk]
            hits = np.flatnonzero(
                hamming_distances(points[:, None], query_batch) <= radius
            )
            yield points[hits // len(query_batch)], query_batch[hits % len(query_batch)]


def _scale_radius(radius: int, mask: np.uint64) -> int:
    return radius * int(mask).bit_count() // 64


def _choose_split(points: np.ndarray) -> tuple[np.uint64, int]:
    """Return a vantage point and the most balanced split distance that leaves no side empty."""
    vantage = points[len(points) // 2]
    cumulative_counts = np.cumsum(np.bincount(hamming_distances(points, vantage)))[:-1]
    return vantage, int(np.argmin(np.abs(2 * cumulative_counts - len(points))))
