"""Tests for SimHash fingerprints, tree search and grouping against an all-pairs reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgesight.llm import arrays, simhash_dedup
from forgesight.llm.simhash_dedup import group_similar_texts, link_fingerprints, simhash
from forgesight.llm.vantage_tree import (
    HALF_MASKS,
    ShardForest,
    ShardTree,
    find_pairs_within_radius,
)
from tests.llm import brute_force, corpora
from tests.support import values


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate fingerprints by random walk, with step sizes spanning the 3-bit Hamming radius."""
    rng, fingerprints = Random(5), []
    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.choice([0, 1, 30])):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    return np.unique(np.array(fingerprints, np.uint64))


@given(st.text("aAbÉé \t\n\x85", max_size=40), st.integers(1, 4))
def test_simhash_is_bitwise_majority_of_shingle_hashes(text, shingle_size):
    assert simhash(text.encode(), shingle_size) % 2**64 == brute_force.simhash(
        text, shingle_size
    )


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_tree_search_finds_each_pair_within_radius_once(points, radius):
    pairs = [
        pair
        for batch in find_pairs_within_radius(points, points, radius)
        for pair in zip(*batch)
    ]
    left, right = np.nonzero(brute_force.build_hamming_adjacency(points, radius))
    assert sorted(pairs) == list(zip(points[left], points[right]))


def test_shard_tree_probes_neighbour_shards_with_low_fanout(points):
    tree = ShardTree.fit(points[::2], depth=5)
    _, assigned_shards = tree.shards_within(points, 0)
    probes = set(zip(*tree.shards_within(points, 3)))
    left, right = np.nonzero(brute_force.build_hamming_adjacency(points, 3))
    assert set(zip(left, assigned_shards[right])) <= probes
    assert len(probes) < len(points) * 32 / 2
    assert np.bincount(assigned_shards).max() < len(points) / 8


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_shard_forest_finds_all_pairs_within_radius(points, radius):
    shared_half_points = points[0] ^ np.arange(256, dtype=np.uint64)
    points = np.union1d(points, shared_half_points)
    shards, counts = ShardForest.fit(points[::3], depth=3).visits(points, radius)
    probe_points = np.repeat(points, counts)
    is_member = arrays.concat_ranges(0, counts) < len(HALF_MASKS)
    pairs = set()
    for shard in np.unique(shards):
        join_sides = (
            probe_points[(shards == shard) & is_member],
            probe_points[shards == shard],
        )
        for batch in find_pairs_within_radius(
            *join_sides, radius, ShardForest.half_of(shard)
        ):
            pairs.update(map(frozenset, zip(*batch)))
    left, right = np.nonzero(brute_force.build_hamming_adjacency(points, radius))
    assert pairs == set(map(frozenset, zip(points[left], points[right])))


def test_shard_forest_fanout_stays_low_with_many_shards():
    points = np.random.default_rng(5).integers(2**64, size=2**15, dtype=np.uint64)
    _, counts = ShardForest.fit(points, depth=10).visits(points[:1_000], 3)
    assert counts.mean() < 16


@pytest.mark.parametrize("max_depth", [1, 16], ids=["crowded shards", "many shards"])
def test_links_yield_same_connected_components_as_brute_force(
    spark, scratch, monkeypatch, points, max_depth
):
    monkeypatch.setattr(simhash_dedup, "SHARD_SIZE", 32)
    monkeypatch.setattr(simhash_dedup, "MAX_DEPTH", max_depth)
    nodes_df = spark.createDataFrame(pa.table({"node": points.view(np.int64)}))
    edges = np.array(values(link_fingerprints(nodes_df, 3, scratch), "node", "leader"))
    adjacency = np.zeros((len(points), len(points)), bool)
    adjacency[tuple(np.searchsorted(points, edges.view(np.uint64)).T)] = True

    ids = range(len(points))
    expected = brute_force.find_connected_components(
        ids, brute_force.build_hamming_adjacency(points, 3)
    )
    assert (
        brute_force.find_connected_components(ids, adjacency | adjacency.T) == expected
    )


def test_near_duplicate_groups_match_brute_force(spark, scratch, large_inputs):
    rng, texts = Random(6), []
    for num_copies in (1, 2, 5, 40, 300):
        original = corpora.generate_text(rng, 400)
        texts += [
            corpora.apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(num_copies)
        ]
    rng.shuffle(texts)
    records = (
        corpora.make_documents([*texts, texts[0].replace("t", "T")])
        + corpora.make_edge_case_documents()
    )
    docs_df = corpora.add_conflicting_columns(corpora.create_df(spark, records))
    added_columns = ["fingerprint", "component_id", "kept"]
    result = corpora.verify_and_align_rows(
        group_similar_texts(docs_df, scratch), records, added_columns
    )

    null_id_sentinel = 2**62
    fingerprints = [brute_force.simhash(row["text"]) for row in result]
    ids = [
        null_id_sentinel if row["doc_id"] is None else row["doc_id"] for row in result
    ]
    component_ids = brute_force.find_connected_components(
        ids, brute_force.build_hamming_adjacency(fingerprints, 3)
    )
    assert [tuple(map(row.get, added_columns)) for row in result] == [
        (
            f"{fingerprint:016x}",
            None if component_id == null_id_sentinel else component_id,
            component_id == doc_id,
        )
        for fingerprint, component_id, doc_id in zip(fingerprints, component_ids, ids)
    ]
