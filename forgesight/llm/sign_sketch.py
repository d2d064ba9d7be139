"""32-byte sign sketches for filtering out dissimilar vectors of any dimension.

Each bit is the sign of one coordinate after a random rotation. The probability that a bit differs
between two vectors is their angle divided by pi (Charikar, "Similarity estimation techniques from
rounding algorithms", 2002).
"""

from __future__ import annotations

import math

import numpy as np

from forgesight.llm.cross_polytope import to_padded_columns, rotate

SKETCH_BITS = 256
SKETCH_BYTES = SKETCH_BITS // 8


def compute_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return one sketch per vector, each a row of `SKETCH_BYTES` bytes."""
    columns = to_padded_columns(vectors)
    rng = np.random.default_rng(seed)
    rotation_rngs = rng.spawn(math.ceil(SKETCH_BITS / len(columns)))
    coordinates = np.vstack(
        [rotate(columns, rotation_rng) for rotation_rng in rotation_rngs]
    )
    return np.packbits(coordinates[:SKETCH_BITS].T > 0, axis=1)


def to_unit_vectors(sketches: np.ndarray) -> np.ndarray:
    """Unpack sketches to unit vectors whose cosine drops by exactly 2 / `SKETCH_BITS` per differing bit."""
    bits = np.unpackbits(sketches).reshape(-1, SKETCH_BITS).astype(np.float32)
    return (2 * bits - 1) / math.sqrt(SKETCH_BITS)


def sketch_cosine_threshold(cosine: float, miss_rate: float) -> float:
    """Return the sketch cosine threshold that misses at most `miss_rate` of pairs at similarity `cosine`."""
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for distance in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (SKETCH_BITS - distance)
        )
        if tail_prob > miss_rate:
            return 1 - 2 * distance / SKETCH_BITS
    return (
        1 - 2 / SKETCH_BITS
    )  # Rounding may flip the sign of a coordinate that is nearly zero.
