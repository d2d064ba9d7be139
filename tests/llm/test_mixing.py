"""Tests for mixture targets against iterative redistribution, and for dependent rounding guarantees."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from forgesight.llm import mixing
from forgesight.llm.mixing import plan_mixture, explode_copies
from tests.llm import brute_force, corpora
from tests.support import collect_rows, values

ADDED_COLUMNS = ["size", "source_size", "target", "copies", "taken"]
COALESCING_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


def assert_valid_mixture(plan: list[dict], weights: dict | None = None) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = brute_force.compute_mixture_targets(
        sizes, weights or dict(zip(sorted_sources, cycle([1, 2, 3])))
    )
    for source, source_rows in rows_by_source.items():
        rate = targets[source] / (sizes[source] or 1)
        for row in source_rows:
            assert row["source_size"] == sizes[source]
            assert row["target"] == pytest.approx(targets[source])
            assert row["taken"] == row["size"] * row["copies"]
            assert row["copies"] in (
                (math.floor(rate), math.ceil(rate)) if row["size"] else (0,)
            )
        unit_sizes = defaultdict(int)
        for row in source_rows:
            unit_sizes[row["doc_id"], row["size"]] += row["size"]
        rounding_error = sum(row["taken"] for row in source_rows) - targets[source]
        assert abs(rounding_error) <= max(unit_sizes.values()) / 2 + 1e-6


def test_each_source_is_within_half_a_document_of_target(
    spark, scratch, large_inputs, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = Random(11)
    sources = ["hot"] * 30 + ["Z", "é", "～", "😀", "null"] * 2 + ["tiny", None]
    records = [
        {
            "doc_id": n,
            "text": corpora.generate_text(rng, rng.randrange(60)),
            "source": rng.choice(sources),
        }
        for n in range(600)
    ]
    records += [
        {"doc_id": 600, "text": " ", "source": "wordless"},
        *corpora.make_edge_case_documents(),
    ]
    docs_df = corpora.add_conflicting_columns(corpora.create_df(spark, records))
    plan = corpora.verify_and_align_rows(
        plan_mixture(docs_df, (1, 2, 3), scratch), records, ADDED_COLUMNS
    )
    assert all(row["size"] == len(brute_force.words(row["text"])) for row in plan)
    assert_valid_mixture(plan)


def test_sampling_with_named_weights_is_deterministic_and_has_no_length_bias(
    spark, scratch
):
    docs_df = spark.range(12_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("word "), F.when(F.col("id") % 2 == 0, 2).otherwise(20)).alias(
            "text"
        ),
        F.get(
            F.array(F.lit("a"), F.lit(None), F.lit("unnamed")),
            (F.col("id") % 3).cast("int"),
        ),
    )
    docs_df = docs_df.toDF("doc_id", "text", "source")
    weights = {"a": 1, None: 9}
    plan_df = plan_mixture(docs_df, weights, scratch)
    plan = collect_rows(plan_df)
    assert_valid_mixture(plan, weights)
    for size in (2, 20):
        copies = [
            row["copies"] for row in plan if (row["source"], row["size"]) == ("a", size)
        ]
        assert sum(copies) / len(copies) == pytest.approx(0.3, abs=0.04)

    expected = [(row["doc_id"], copy) for row in plan for copy in range(row["copies"])]
    rerun_df = explode_copies(plan_mixture(docs_df.repartition(5), weights, scratch))
    assert values(rerun_df, "doc_id", "copy") == sorted(expected)


def test_many_sources_are_weighted_in_order_across_partitions(spark, scratch):
    docs_df = spark.range(3_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("word "), F.pow(2, F.col("id") % 10).cast("int")).alias("text"),
        F.hex(F.xxhash64("id")).alias("source"),
    )
    spark.conf.set(COALESCING_SETTING, False)
    try:
        assert_valid_mixture(
            collect_rows(plan_mixture(docs_df, (1, 2, 3), scratch).drop("text"))
        )
    finally:
        spark.conf.unset(COALESCING_SETTING)


def test_share_exceeding_all_caps_saturates_every_weighted_source(spark, scratch):
    records = [
        {"doc_id": n, "text": "word " * (n + 1), "source": "abc"[n % 3]}
        for n in range(9)
    ]
    plan_df = plan_mixture(
        corpora.create_df(spark, records), {"a": 0.1, "b": 7}, scratch, share=10
    )
    assert set(values(plan_df, "source", "copies")) == {("a", 3), ("b", 3), ("c", 0)}


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": math.nan}])
def test_rejects_invalid_weights(spark, scratch, weights):
    with pytest.raises(ValueError, match="at least one weight"):
        plan_mixture(corpora.create_df(spark, []), weights, scratch)
