"""Tests for cross-polytope hashing and vector grouping against an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from forgesight.llm import embedding_dedup, sign_sketch
from forgesight.llm.cross_polytope import CrossPolytopeIndex, hadamard, rotate
from forgesight.llm.embedding_dedup import group_similar_vectors
from tests.llm import brute_force, corpora
from tests.support import collect_rows, values

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix_and_rotation_is_orthogonal():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard(np.eye(16)), np.array(signs) / 4)
    rotation = rotate(np.eye(64), np.random.default_rng(0))
    assert np.allclose(rotation @ rotation.T, np.eye(64))


@pytest.mark.parametrize(
    ("count", "length"), [(100, 3), (10**5, 64), (10**9, 64), (10**7, 300)]
)
def test_pairs_at_threshold_collide_at_any_index_size(count, length):
    rng = np.random.default_rng(7)
    index = CrossPolytopeIndex.for_recall(count, 0.95, 0.999, probes=3, seed=0)
    vectors = rng.standard_normal((1_000, length))
    left = index.buckets(vectors)
    right = index.buckets(make_vectors_at_cosine(rng, vectors, 0.95))

    def collision_rate(buckets: np.ndarray) -> float:
        return (
            ((left == buckets[..., :1]) | (buckets == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(right) >= 0.99
    assert collision_rate(np.roll(right, 1, axis=0)) < 0.15 or length == 3


@pytest.mark.parametrize("length", [2, 3, 64, 300, 1_536])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(length):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((1_000, length))

    def pass_rate(cosine: float) -> float:
        left, right = (
            sign_sketch.to_unit_vectors(sign_sketch.compute_sketches(side, seed=0))
            for side in (vectors, make_vectors_at_cosine(rng, vectors, cosine))
        )
        return (
            (left * right).sum(axis=1)
            >= sign_sketch.sketch_cosine_threshold(0.95, 5e-5)
        ).mean()

    assert pass_rate(0.95) == 1
    assert pass_rate(0.5) == 0


def test_link_counts_and_components_match_brute_force(
    spark, scratch, large_inputs, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 64)
    rng = np.random.default_rng(8)
    base_vectors = rng.standard_normal((200, 48))
    chain = [base_vectors[-1:]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(rng, base_vectors[:40], 0.9501) * 3,
            make_vectors_at_cosine(rng, base_vectors[40:80], 0.9499),
            make_vectors_at_cosine(
                rng, np.repeat(base_vectors[80:81], 200, axis=0), 0.975
            ),
            np.repeat(base_vectors[:2], 30, axis=0),
            *chain[1:],
        ]
    ).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    vectors += [
        *invalid_vectors * 2,
        [1.0, 0.0],
        [2.0, 0.1],
        [1.0],
        [3.0],
        [1.0, 0.0, 0.0],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    records = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in zip(ids, vectors)
    ]
    embeddings_df = corpora.add_conflicting_columns(
        corpora.create_df(spark, records, EMBEDDING_SCHEMA)
    )
    rows = collect_rows(group_similar_vectors(embeddings_df, scratch, recall=1 - 1e-9))

    adjacency = brute_force.build_cosine_adjacency(vectors, 0.95)
    component_ids = brute_force.find_connected_components(ids, adjacency)
    expected = zip(
        ids, adjacency.sum(axis=1), component_ids, np.equal(ids, component_ids)
    )
    assert values(rows, *RESULT_COLUMNS) == sorted(expected)
    assert {
        row[name]
        for row in rows
        for name in corpora.CONFLICTING_COLUMNS
        if name != "kept"
    } == {"own"}


def test_links_duplicate_rows_null_ids_and_extreme_magnitudes(spark, scratch):
    embeddings = [
        (1, [1.0, 0]),
        (1, [1.0, 0]),
        (None, [1e300, 0]),
        (2, [1e-300, 0]),
        (None, [0, 1.0]),
    ]
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in embeddings]
    result_df = group_similar_vectors(
        corpora.create_df(spark, records, EMBEDDING_SCHEMA), scratch
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        (None, 0, None, True),
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
