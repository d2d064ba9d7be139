"""Multi-probe cross-polytope LSH for angular distance, with fast pseudo-random rotations.

Each hash rotates a vector and returns the nearest signed axis. The rotation is approximated by
three rounds of random sign flips and a Hadamard transform. A table concatenates several hashes into
one bucket id, and a vector also probes the next-closest buckets (Andoni, Indyk, Laarhoven,
Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance", 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Maximum number of rotated coordinates per hash, which yields up to seven bits.
AXES = 64
BITS_PER_HASH = 7
ROUNDS = 3
BUCKET_SIZE = 256
_TRIAL_PAIRS = 2_000


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index of `tables` independent tables, each with 2**`bits` buckets.

    A vector probes `probes` buckets per table.
    """

    bits: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def for_recall(
        cls, n_vectors: int, cosine: float, recall: float, probes: int, seed: int
    ) -> CrossPolytopeIndex:
        """Size an index for `n_vectors` to find a pair at `cosine` with probability `recall`.

        The per-table collision probability is estimated from random pairs at that angle. It does
        not depend on the data, and is higher for more similar pairs.
        """
        index = cls(
            max((n_vectors // BUCKET_SIZE).bit_length(), BITS_PER_HASH), 1, probes, seed
        )
        left, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, 2 * AXES)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        left = index.buckets(left)[:, 0]
        right = index.buckets(right)[:, 0]
        n_missed = np.count_nonzero(
            ((left != right[:, :1]) & (right != left[:, :1])).all(axis=1)
        )
        miss_rate = (n_missed + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            index, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    @property
    def visits(self) -> int:
        """The number of buckets probed per vector, across all tables."""
        return self.tables * self.probes

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        columns = to_padded_columns(vectors)
        return np.stack(
            [self._probe(columns, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Build bucket ids one hash at a time, keeping those with the lowest cost.

        The cost is the sum of squared gaps between each chosen vertex's score and the best score.
        """
        n_vectors = columns.shape[1]
        buckets = np.full((n_vectors, 1), table)
        costs = np.zeros((n_vectors, 1), np.float32)
        for bit_offset in range(0, self.bits, BITS_PER_HASH):
            bits = min(BITS_PER_HASH, self.bits - bit_offset)
            rng = np.random.default_rng([self.seed, table, bit_offset])
            axes = rotate(columns, rng)[: 2 ** (bits - 1)].T
            scores = np.hstack([axes, -axes])
            vertex_costs = (scores.max(axis=1, keepdims=True) - scores) ** 2
            vertices = np.broadcast_to(np.arange(2**bits), vertex_costs.shape)
            vertices, vertex_costs = self._cheapest(vertices, vertex_costs)
            buckets, costs = self._cheapest(
                (buckets[:, :, None] << bits | vertices[:, None, :]).reshape(
                    n_vectors, -1
                ),
                (costs[:, :, None] + vertex_costs[:, None, :]).reshape(n_vectors, -1),
            )
        return buckets

    def _cheapest(
        self, candidates: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(candidates, best, 1), np.take_along_axis(
            costs, best, 1
        )


def to_padded_columns(vectors: np.ndarray) -> np.ndarray:
    """Transpose vectors into columns, zero-padded to a power-of-two length of at least `AXES`."""
    padded_dim = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
    columns = np.zeros((padded_dim, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    return columns


def rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply the same pseudo-random rotation to each column, whose length must be a power of two."""
    for signs in rng.choice(np.float32([-1, 1]), (ROUNDS, len(columns), 1)):
        columns = hadamard(columns * signs)
    return columns


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(n log n) time."""
    dim, n_vectors = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(2**level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, n_vectors) / math.sqrt(dim)
