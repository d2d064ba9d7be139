"""Tests for table folders, the versioned store, scratch space and databases."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgesight.plans import base_tables
from forgesight.plans.refresh import refresh_summaries, summary_listing
from forgesight.queries.summaries_sql import SUMMARY_LISTING
from forgesight.schemas import BASE_TABLES, SchemaMismatchError
from forgesight.sources import (
    ConcurrentWriteError,
    Scratch,
    TableFolder,
    TableStore,
)
from forgesight.sources.scratch import get_shared_folder
from tests.support import (
    assert_same_rows,
    create_df,
    append_landing_file,
    make_repo_row,
    values,
    write_input_tables,
)


def test_transactions_are_atomic_and_isolated(spark, store):
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    initial_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.append("a", spark.range(1, 3))
        transaction.replace({"b": spark.range(5, 6)})
        assert store.snapshot() == initial_snapshot
    assert [values(store.read(name), "id") for name in "ab"] == [[0, 1, 2], [5]]
    assert [values(initial_snapshot.read(name), "id") for name in "ab"] == [[0], [0]]


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    with store.transaction() as transaction:
        transaction.append("a", spark.range(1))
        store.replace({"b": spark.range(2)})
    with pytest.raises(ConcurrentWriteError), store.transaction() as transaction:
        transaction.append("a", spark.range(7, 8))
        store.replace({"a": spark.range(3)})
    assert [store.read(name).count() for name in "ab"] == [3, 2]


def test_upsert_rewrites_only_affected_buckets(spark, store, many_buckets):
    issues_df = spark.range(400).withColumns(
        {"repo_id": F.col("id") % 100, "status": F.lit("old")}
    )
    store.replace({"issues": issues_df})
    initial_snapshot = store.snapshot()
    updates_df = issues_df.filter("id IN (12, 13)").withColumn("status", F.lit("new"))
    with store.transaction() as transaction:
        transaction.replace_keys("issues", updates_df.select("id"), updates_df)

    bucketed_df = issues_df.withColumn(
        "bucket", F.pmod(F.xxhash64("repo_id"), F.lit(16))
    )
    affected_buckets = values(bucketed_df.filter("id IN (12, 13)"), "bucket")
    colocated_ids = values(
        bucketed_df.filter(F.col("bucket").isin(affected_buckets)), "id"
    )
    removed_df, added_df = store.snapshot().rewritten_since(initial_snapshot, "issues")
    assert values(removed_df, "id") == values(added_df, "id") == colocated_ids
    assert len(store.snapshot().table("issues").folders) == 16
    assert values(store.read("issues").filter("status = 'new'"), "id") == [12, 13]
    assert store.read("issues").count() == 400


def test_multi_file_table_uses_one_folder_and_caches_file_listing(spark, store):
    store.replace({"t": spark.range(0, 40, 1, 40)})
    assert len(store.snapshot().table("t").folders) == 1
    assert len(store.read("t").inputFiles()) == 40
    assert store.read("t") is store.read("t")


def test_adopting_partitioned_table_preserves_columns(spark, store, tmp_path):
    rows = [
        {"id": issue_id, "status": status}
        for issue_id, status in enumerate(["open", None, "x"])
    ]
    issues_df = create_df(spark, "issues", rows)
    issues_df.write.partitionBy("status").parquet(str(tmp_path / "issues.parquet"))
    base_tables.adopt_base_tables(store, TableFolder(spark, str(tmp_path)), ["issues"])
    assert store.read("issues").columns == BASE_TABLES["issues"].names
    assert_same_rows(store.read("issues"), issues_df)

    updates_df = create_df(spark, "issues", [{"id": 2, "status": "closed"}])
    with store.transaction() as transaction:
        transaction.append(
            "issues", create_df(spark, "issues", [{"id": 3, "status": "open"}])
        )
        transaction.replace_keys("issues", updates_df.select("id"), updates_df)
    expected = list(enumerate(["open", None, "closed", "open"]))
    assert values(store.read("issues"), "id", "status") == expected


def test_published_folder_contains_only_latest_rows(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    for num_rows, num_files in ((9, 3), (2, 1), (0, 1), (8, 4)):
        folder.replace({"t": spark.range(0, num_rows, 1, num_files)})
        assert values(pq.read_table(tmp_path / "t.parquet"), "id") == list(
            range(num_rows)
        )
        assert spark.read.parquet(folder.locate("t")).count() == num_rows
    assert [path.name for path in tmp_path.iterdir()] == ["t.parquet"]


def test_publishing_does_not_overwrite_unmanaged_files(spark, tmp_path):
    append_landing_file(tmp_path, "repositories", [make_repo_row(1)])
    folder = TableFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match="not published here"):
        folder.replace({"t": spark.range(1), "repositories": spark.range(1)})
    assert values(folder.read("repositories"), "id") == [1]
    assert not folder.has("t")


def test_store_preserves_adopted_files_and_handles_special_characters_in_paths(
    spark, tmp_path
):
    folder = tmp_path / "a b [1] {x,y} 100% é*"
    write_input_tables(folder, {"repositories": [make_repo_row(1)]})
    append_landing_file(folder, "repositories", [make_repo_row(2)])
    original_contents = {file: file.read_bytes() for file in folder.rglob("part-*")}
    source = TableFolder(spark, str(folder))
    store = TableStore(spark, str(folder / "s [2]"))
    base_tables.adopt_base_tables(store, source)

    updates_df = (
        source.read("repositories").filter("id = 2").withColumn("stars", F.lit(5))
    )
    with store.transaction() as transaction:
        transaction.replace_keys("repositories", updates_df.select("id"), updates_df)
    assert values(store.read("repositories"), "id", "stars") == [(1, None), (2, 5)]
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_table_creation_and_clustering_preserve_all_rows(
    spark, store, awkward, awkward_dir, empty_dir
):
    base_tables.create_base_tables(store, TableFolder(spark, awkward_dir))
    base_tables.create_base_tables(store, TableFolder(spark, empty_dir))
    base_tables.cluster_tables(store)
    for name in BASE_TABLES:
        assert_same_rows(store.read(name), awkward[name])


def test_schema_mismatch_creates_no_tables(spark, store, tmp_path):
    write_input_tables(tmp_path, {})
    invalid_table = pa.table({"id": ["1"], "surprise": [1]})
    pq.write_table(invalid_table, tmp_path / "issues.parquet" / "part-0.parquet")
    message = (
        "repo_id is missing.*id is string instead of bigint; surprise is not declared"
    )
    with pytest.raises(SchemaMismatchError, match=message):
        base_tables.create_base_tables(store, TableFolder(spark, str(tmp_path)))
    assert not store.snapshot().tables


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch_df = Scratch(spark).save(spark.range(3))
    existing_paths = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        file = Path(urlsplit(scratch.save(spark.range(1)).inputFiles()[0]).path)
        assert file.is_relative_to(shared_dir)
    assert set(shared_dir.iterdir()) == existing_paths
    assert other_scratch_df.count() == 3


def test_shared_folder_is_optional_only_in_local_mode(tmp_path, monkeypatch):
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master))

    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_folder(make_stub_session("local[2]"))) == tmp_path
