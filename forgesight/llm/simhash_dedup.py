"""Group near-duplicate texts by SimHash, using an exact search in vantage-point trees.

The top levels of each tree are fitted on a sample and partition the distinct fingerprints into
shards. Each fingerprint is stored in one shard per tree and also queries any shard that its search
radius overlaps. A task then searches the rest of the tree within each shard. The sample affects
only shard balance, so no pair is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from forgesight.llm import arrays, pairs
from forgesight.llm.columns import (
    ROW_KEY_COLUMNS,
    utf8_bytes,
    add_working_columns,
    project,
    restore_columns,
    row_key,
)
from forgesight.llm.runtime import prepare_executors
from forgesight.llm.vantage_tree import (
    HALF_MASKS,
    ShardForest,
    find_pairs_within_radius,
)
from forgesight.operators.joins import salted_join
from forgesight.session import repartition_small_input
from forgesight.sources.scratch import Scratch

SHINGLE_SEED = 42
SHARD_SIZE = 2**15
# The sample is capped at 2**21 fingerprints. Shards still too large at MAX_DEPTH are split into tiles.
SAMPLE_PER_SHARD = 32
MAX_DEPTH = 16
_SHINGLES_PER_CHUNK = 2**15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return a signed 64-bit SimHash: the bits set in more than half of the text's shingle hashes.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words is a single shingle,
    and a text with no words hashes to zero.
    """
    normalized, starts, ends = arrays.join_words_with_offsets(text.lower())
    ends = ends[min(shingle_words, len(ends)) - 1 :]
    bit_counts = np.zeros(64, np.int64)
    for chunk in arrays.iter_chunks(len(ends), _SHINGLES_PER_CHUNK):
        hashes = arrays.hash_slices(
            normalized, starts[chunk], ends[chunk], xxh64_digest, SHINGLE_SEED
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends)).tobytes(), signed=True
    )


def group_similar_texts(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance `max_distance`.

    Null and blank texts have fingerprint zero and are grouped like any other text. Adds
    `fingerprint` (hex), `component_id` (the minimum ID in the connected component, or null if all
    are null) and `kept`, which is true for one document per group, the one with the minimum ID,
    and for its duplicate rows.
    """
    assignments = _assign_components(
        docs, scratch, shingle_words, max_distance, id_column, text_column
    )
    labeled = add_working_columns(docs, **row_key(id_column, text_column)).join(
        assignments, ROW_KEY_COLUMNS
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return restore_columns(labeled, docs, hex_fingerprint, "component_id", "kept")


def drop_similar_texts(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row for each document that `group_similar_texts` marks `kept`."""
    assignments = _assign_components(
        docs, scratch, shingle_words, max_distance, id_column, text_column
    )
    keyed = add_working_columns(docs, **row_key(id_column, text_column))
    representatives = keyed.join(
        assignments.filter("kept"), ROW_KEY_COLUMNS, "left_semi"
    )
    return restore_columns(representatives.dropDuplicates(ROW_KEY_COLUMNS), docs)


def _assign_components(
    docs: DataFrame,
    scratch: Scratch,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the fingerprint (`node`), `component_id` and `kept` flag for each row key."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError("shingles need a word, and the distance must be from 0 to 63")
    prepare_executors(docs.sparkSession)
    simhash_udf = arrays.make_row_udf(
        partial(simhash, shingle_words=shingle_words), "long"
    )
    hashed = project(
        repartition_small_input(docs),
        **row_key(id_column, text_column),
        lacks_id=F.col(id_column).isNull(),
        node=simhash_udf(utf8_bytes(text_column)),
    )
    sort_key = F.struct("lacks_id", *ROW_KEY_COLUMNS)
    with Scratch(docs.sparkSession) as staging:
        hashed = staging.save(hashed.distinct())
        nodes = staging.save(hashed.groupBy("node").agg(F.min(sort_key).alias("least")))
        edges = staging.save(
            link_fingerprints(nodes.select("node"), max_distance, staging)
        )
        components = staging.save(pairs.propagate_component_min(nodes, edges, staging))
        component_min = F.col("least")
        return scratch.save(
            salted_join(hashed, components, "node").select(
                *ROW_KEY_COLUMNS,
                "node",
                F.when(~component_min.lacks_id, component_min.key_id).alias(
                    "component_id"
                ),
                (sort_key == component_min).alias("kept"),
            )
        )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return (node, leader) edges between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    forest = nodes.sparkSession.sparkContext.broadcast(_fit_forest(nodes))

    @F.arrow_udf("array<long>")
    def find_shards(fingerprints: pa.Array) -> pa.Array:
        points = fingerprints.to_numpy().view(np.uint64)
        return arrays.to_list_array(*forest.value.visits(points, max_distance))

    def search_tile(tile: pa.Table) -> pa.Table:
        points = tile["node"].to_numpy().view(np.uint64)
        sides = (points[tile[side].to_numpy()] for side in ("is_member", "is_visitor"))
        sorted_points = np.sort(points)
        roots = np.arange(len(points))
        half = ShardForest.half_of(tile["bucket"][0].as_py())
        for left, right in find_pairs_within_radius(*sides, max_distance, half):
            if (is_distinct := left != right).any():
                pairs.union_groups(
                    roots,
                    *np.searchsorted(
                        sorted_points, [left[is_distinct], right[is_distinct]]
                    ),
                )
        sorted_points = sorted_points.view(np.int64)
        is_child = roots != np.arange(len(points))
        return pa.table(
            {"node": sorted_points[is_child], "leader": sorted_points[roots[is_child]]}
        )

    probes = nodes.select(
        "node", F.posexplode(find_shards("node")).alias("turn", "bucket")
    )
    probes = probes.select(
        "node", "bucket", (F.col("turn") < len(HALF_MASKS)).alias("is_member")
    )
    tiles = pairs.group_into_tiles(probes, 8 * SHARD_SIZE, scratch)
    return tiles.applyInArrow(search_tile, "node long, leader long")


def _fit_forest(nodes: DataFrame) -> ShardForest:
    num_nodes = nodes.count()
    num_shards = max(
        -(-num_nodes // SHARD_SIZE), nodes.sparkSession.sparkContext.defaultParallelism
    )
    depth = min((num_shards - 1).bit_length(), MAX_DEPTH)
    sample_size = SAMPLE_PER_SHARD << depth
    sample = nodes.filter(
        F.pmod(F.xxhash64("node"), F.lit(num_nodes // sample_size + 2)) == 0
    ).take(sample_size)
    return ShardForest.fit(
        np.array([row.node for row in sample], np.int64).view(np.uint64), depth
    )
