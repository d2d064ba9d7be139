"""Near-duplicate detection for embeddings, with LSH candidates verified by cosine similarity.

Each vector probes a dozen or more buckets, most of which contain no similar vector. Only a compact
sketch is therefore shuffled to all of them, and the full vector is shuffled only to the buckets
where its sketch matched a candidate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.llm import arrays, pairs, sign_sketch
from forgesight.llm.columns import add_working_columns, project, restore_columns
from forgesight.llm.cross_polytope import AXES, CrossPolytopeIndex
from forgesight.llm.runtime import prepare_executors, releasing_shuffles
from forgesight.operators.joins import salted_join
from forgesight.session import repartition_small_input
from forgesight.sources.scratch import Scratch

TILE_SIDE = 2_048
_QUERIES_PER_CHUNK = 256
# Fraction of the false-negative budget (1 - recall) allocated to the sketches. LSH gets the rest.
_SKETCH_MISS_FRACTION = 0.05
_LINKS_SCHEMA = "node binary, leader binary, n_links long"


def group_similar_vectors(
    vectors_df: DataFrame,
    scratch: Scratch,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    probes: int = 3,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group vectors into connected components, linking pairs with cosine at least `min_cosine`.

    Cosine similarity is computed in double precision. Pairs below the threshold are never linked,
    and a pair exactly at it is found with probability `recall`. Identical vectors, as in duplicate
    rows, are compared once and always linked. Vectors that are null, empty or zero, or have a null
    or non-finite element, are never linked, and neither are vectors of different dimensions.

    Adds `n_links` (the number of other rows linked directly), `component_id` (the minimum id in the
    component, null if there is none) and `kept` (whether that is the row's own id).
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and 1 <= probes <= AXES):
        raise ValueError(
            f"cosine and recall must lie between 0 and 1, and probes up to {AXES}"
        )
    prepare_executors(vectors_df.sparkSession)
    vector = F.col(vector_column)
    key_columns = {"id": F.col(id_column).cast("long"), "node": _vector_digest(vector)}

    with Scratch(vectors_df.sparkSession) as temp_scratch, releasing_shuffles(
        vectors_df.sparkSession
    ):
        nodes_df = temp_scratch.save(
            project(vectors_df, **key_columns, vector=vector)
            .filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(F.min("id"), F.count("*"), F.first("vector"))
            .toDF("node", "least", "copies", "vector")
        )
        sketch_miss_rate = _SKETCH_MISS_FRACTION * (1 - recall)
        index = CrossPolytopeIndex.for_recall(
            nodes_df.count(), min_cosine, recall + sketch_miss_rate, probes, seed
        )
        hashed_df = temp_scratch.save(_hash_vectors(nodes_df.drop("least"), index))
        min_sketch_cosine = sign_sketch.sketch_cosine_threshold(
            min_cosine, sketch_miss_rate
        )
        candidates_df = temp_scratch.save(
            _find_candidates(hashed_df, probes, min_sketch_cosine, temp_scratch)
        )
        links_df = temp_scratch.save(
            _link_candidates(candidates_df, index, min_cosine, temp_scratch)
        )
        duplicate_links_df = nodes_df.select(
            "node", (F.col("copies") - 1).alias("n_links")
        )
        degrees_df = (
            duplicate_links_df.unionByName(links_df.drop("leader"))
            .groupBy("node")
            .sum("n_links")
        )
        components_df = pairs.propagate_component_min(nodes_df, links_df, temp_scratch)
        results_df = scratch.save(
            components_df.join(degrees_df.toDF("node", "n_links"), "node")
        )

    component_id = F.coalesce("least", "id")
    return restore_columns(
        salted_join(
            add_working_columns(vectors_df, **key_columns),
            results_df,
            "node",
            "left",
            salt=["id"],
        ),
        vectors_df,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if its direction is undefined."""
    values = vector.cast("array<double>")
    is_valid = F.forall(values, lambda x: F.abs(x) < float("inf")) & F.exists(
        values, lambda x: x != 0
    )
    hex_hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), values)), 16, "0") for salt in range(2)
    ]
    return F.when(is_valid, F.unhex(F.concat(*hex_hashes)))


def _hash_vectors(nodes_df: DataFrame, index: CrossPolytopeIndex) -> DataFrame:
    """Add each vector's `buckets`, `sketch` and `number`, an id that is stable only once saved."""

    @F.arrow_udf("buckets array<long>, sketch binary")
    def compute_hashes(vectors: pa.Array) -> pa.Array:
        n_vectors = len(vectors)
        buckets = np.empty((n_vectors, index.tables, index.probes), np.int64)
        sketches = np.empty((n_vectors, sign_sketch.SKETCH_BYTES), np.uint8)
        for positions, unit_vectors in _group_by_dimension(vectors):
            buckets[positions] = index.buckets(unit_vectors)
            sketches[positions] = sign_sketch.compute_sketches(unit_vectors, index.seed)
        fields = {
            "buckets": arrays.to_list_array(
                buckets.ravel(), np.full(n_vectors, index.visits)
            ),
            "sketch": arrays.to_binary_array(
                sketches.ravel(), np.arange(n_vectors + 1) * sign_sketch.SKETCH_BYTES
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    hashed_df = (
        repartition_small_input(nodes_df)
        .withColumn("hashes", compute_hashes("vector"))
        .select(*nodes_df.columns, "hashes.*")
    )
    return hashed_df.withColumn("number", F.monotonically_increasing_id())


def _explode_probes(
    hashed_df: DataFrame, buckets_column: str, probes: int
) -> DataFrame:
    """Explode `buckets_column` into one row per `bucket`, marking primary buckets `is_member`."""
    probe_index = F.array_position("buckets", F.col("bucket")) - 1
    probes_df = hashed_df.withColumn("bucket", F.explode(buckets_column))
    return probes_df.withColumn("is_member", probe_index % probes == 0)


def _find_candidates(
    hashed_df: DataFrame, probes: int, min_sketch_cosine: float, scratch: Scratch
) -> DataFrame:
    """Return vectors whose sketch is similar to another's, with the buckets in `promising`."""

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        packed, _ = arrays.flatten_bytes(tile["sketch"].combine_chunks())
        sketches = np.arange(len(tile)), sign_sketch.to_unit_vectors(packed)
        has_candidate = np.zeros(len(tile), bool)
        for query, member in _find_similar_pairs(tile, [sketches], min_sketch_cosine):
            is_distinct = query != member
            has_candidate[query[is_distinct]] = has_candidate[member[is_distinct]] = (
                True
            )
        return tile.select(["node", "bucket"]).filter(has_candidate)

    probes_df = _explode_probes(hashed_df, "buckets", probes).select(
        F.col("number").alias("node"), "sketch", "bucket", "is_member"
    )
    matches_df = pairs.group_into_tiles(probes_df, TILE_SIDE, scratch).applyInArrow(
        filter_by_sketch, "node long, bucket long"
    )
    candidate_buckets_df = (
        matches_df.groupBy("node")
        .agg(F.collect_set("bucket"))
        .toDF("number", "promising")
    )
    return hashed_df.join(scratch.save(candidate_buckets_df), "number").drop(
        "number", "sketch"
    )


def _link_candidates(
    candidates_df: DataFrame,
    index: CrossPolytopeIndex,
    min_cosine: float,
    scratch: Scratch,
) -> DataFrame:
    """Verify candidates and return each linked vector's link count and group leader per tile."""

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.sort_by("node"), index, min_cosine)

    probes_df = _explode_probes(candidates_df, "promising", index.probes).drop(
        "promising"
    )
    return pairs.group_into_tiles(probes_df, TILE_SIDE, scratch).applyInArrow(
        verify, _LINKS_SCHEMA
    )


def _verify_tile(
    tile: pa.Table, index: CrossPolytopeIndex, min_cosine: float
) -> pa.Table:
    table = tile["bucket"][0].as_py() >> index.bits
    buckets = arrays.flatten_lists(tile["buckets"].combine_chunks())[0].reshape(
        len(tile), -1, index.probes
    )
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    leaders = np.arange(len(tile))
    vector_groups = _group_by_dimension(tile["vector"].combine_chunks())
    for query, member in _find_similar_pairs(tile, vector_groups, min_cosine):
        query, member = _deduplicate_pairs(query, member, buckets, table)
        np.add.at(n_links, query, copies[member])
        np.add.at(n_links, member, copies[query])
        pairs.union_groups(leaders, query, member)
    links = {
        "node": tile["node"],
        "leader": tile["node"].take(leaders),
        "n_links": n_links,
    }
    return pa.table(links).filter(n_links > 0)


def _find_similar_pairs(
    tile: pa.Table,
    vector_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of similar (query, member) pairs within each (positions, unit vectors) group."""
    is_query = tile["is_visitor"].to_numpy()
    is_member = tile["is_member"].to_numpy()
    for positions, unit_vectors in vector_groups:
        queries = np.flatnonzero(is_query[positions])
        member_mask = is_member[positions]
        member_vectors = unit_vectors[member_mask].T
        for chunk in arrays.iter_chunks(len(queries), _QUERIES_PER_CHUNK):
            query, member = np.nonzero(
                unit_vectors[queries[chunk]] @ member_vectors >= min_cosine
            )
            yield positions[queries[chunk][query]], positions[member_mask][member]


def _deduplicate_pairs(
    query: np.ndarray, member: np.ndarray, buckets: np.ndarray, table: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in the first table where it collides, and in only one direction.

    This lets link counts be summed per vector without materializing the full list of pairs.
    """

    def probes_primary_bucket(
        source: np.ndarray, target: np.ndarray, table_id: int
    ) -> np.ndarray:
        return (buckets[source, table_id] == buckets[target, table_id, :1]).any(axis=1)

    is_first = (query < member) | ~probes_primary_bucket(member, query, table)
    for earlier_table in range(table):
        query, member = query[is_first], member[is_first]
        is_first = ~(
            probes_primary_bucket(query, member, earlier_table)
            | probes_primary_bucket(member, query, earlier_table)
        )
    return query[is_first], member[is_first]


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and L2-normalized vectors for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        positions = np.flatnonzero(lengths == length)
        matrix = (
            arrays.flatten_lists(vectors.take(positions))[0]
            .astype(np.float64)
            .reshape(-1, length)
        )
        matrix /= np.abs(matrix).max(
            axis=1, keepdims=True
        )  # Avoid overflow when squaring.
        yield positions, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
