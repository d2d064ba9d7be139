"""Tests for the k-d tree against a sort-based reference, and for shard assignment guarantees."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from forgesight.llm.kd_tree import Split, KdTree, fit_kd_tree
from forgesight.llm.sharding import assign_shards, write_shards
from tests.llm import corpora
from tests.support import collect_rows, values


def assert_balanced(rows: list[dict], n_shards: int) -> None:
    shards = [
        [row for row in rows if row["shard"] == shard] for shard in range(n_shards)
    ]
    sizes = [row["size"] for row in rows]
    assert sum(map(len, shards)) == len(rows)
    for shard_rows in shards:
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row["size"] for row in shard_rows) - sum(sizes) / n_shards)
            <= max(sizes) + 1
        )


def test_kd_tree_splits_match_sort_based_reference(spark):
    rng, n_leaves = Random(12), 6
    points = [
        {
            "id": n,
            "weight": rng.randint(1, 99),
            "keys": [rng.getrandbits(b) for b in (61, 62)],
        }
        for n in range(3_000)
    ]
    total_weight = sum(point["weight"] for point in points)

    def assign_leaves(
        cell: list[dict], leaves: range, offset: int
    ) -> list[tuple[int, int]]:
        if len(leaves) == 1:
            return [(point["id"], leaves[0]) for point in cell]
        widths = [
            max(keys) - min(keys) for keys in zip(*(point["keys"] for point in cell))
        ]
        cell = sorted(cell, key=lambda point: point["keys"][widths.index(max(widths))])
        prefix_sums = list(
            accumulate((point["weight"] for point in cell), initial=offset)
        )
        mid = (len(leaves) + 1) // 2
        split = min(
            range(len(prefix_sums)),
            key=lambda n: (
                abs(prefix_sums[n] - total_weight * leaves[mid] // n_leaves),
                -n,
            ),
        )
        return assign_leaves(cell[:split], leaves[:mid], offset) + assign_leaves(
            cell[split:], leaves[mid:], prefix_sums[split]
        )

    points_df = spark.createDataFrame(pa.Table.from_pylist(points))
    assigned_df = fit_kd_tree(points_df, 2, n_leaves).with_leaf(points_df, "leaf")
    assert values(assigned_df, "id", "leaf") == sorted(
        assign_leaves(points, range(n_leaves), 0)
    )


def test_kd_tree_traversal_scales_to_many_leaves(spark):
    depth = 16
    levels = [
        [
            Split(0, (2 * cell + 1) * 2 ** (depth - level - 1) - 1)
            for cell in range(2**level)
        ]
        for level in range(depth)
    ]
    points_df = spark.range(0, 2**depth, 97).withColumn("keys", F.array("id"))
    assigned_df = (
        KdTree(levels, range(2**depth)).with_leaf(points_df, "leaf").filter("leaf >= 0")
    )
    assert values(assigned_df, "leaf") == values(points_df, "id")


def test_duplicates_share_a_shard_unless_total_size_exceeds_largest_document(
    spark, scratch, large_inputs
):
    rng = Random(13)
    hot_text = corpora.generate_text(rng, 20)
    other_texts = [corpora.generate_text(rng, 5 + n % 30) for n in range(700)]
    records = corpora.make_documents(
        [*other_texts * 2, *[hot_text] * 900, corpora.generate_text(rng, 90)]
    )
    assigned = collect_rows(
        assign_shards(corpora.create_df(spark, records), scratch, shards=7)
    )
    assert_balanced(assigned, 7)
    shards_by_text = defaultdict(set)
    for row in assigned:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]


def test_heavily_duplicated_rows_are_spread_across_shards(spark, scratch, large_inputs):
    rng = Random(14)
    records = corpora.make_documents(
        [corpora.generate_text(rng, 5 + n % 30) for n in range(600)]
    )
    records += [records[20], {"doc_id": None, "text": None}] * 600
    assigned = collect_rows(
        assign_shards(corpora.create_df(spark, records), scratch, shards=4)
    )
    assert Counter(row["doc_id"] for row in assigned) == Counter(
        row["doc_id"] for row in records
    )
    assert_balanced(assigned, 4)


def test_edge_case_rows_get_unique_slots_even_with_empty_shards(spark, scratch):
    records = corpora.make_edge_case_documents()
    docs_df = corpora.add_conflicting_columns(corpora.create_df(spark, records))
    assigned = assign_shards(
        docs_df, scratch, shards=4, metadata=["lang", "n_chars", "`a.b`"]
    )
    assigned = corpora.verify_and_align_rows(
        assigned, records, ["size", "shard", "slot"]
    )
    assert all(row["size"] == len((row["text"] or "").encode()) + 8 for row in assigned)
    assert_balanced(assigned, 4)


def test_target_bytes_range_partitions_by_metadata_and_writes_in_order(
    spark, scratch, tmp_path
):
    docs_df = spark.range(400).select(
        F.col("id").alias("doc_id"),
        F.format_string("%012d", "id").alias("text"),
        F.date_from_unix_date(F.col("id").cast("int")).alias("day"),
    )
    assigned_df = assign_shards(docs_df, scratch, target_bytes=2_100, metadata=["day"])
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(4):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert shard_table["slot"].to_pylist() == list(range(100))
        assert values(shard_table, "doc_id") == list(
            range(100 * shard, 100 * shard + 100)
        )
