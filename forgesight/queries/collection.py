"""Queries that turn the catalog and landed API responses into validated, merged base tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgesight.operators import discovery, normalize, pages, quality
from forgesight.operators.merge import MERGE_RULES, highest_id
from forgesight.plans import base_tables, collector, database, ingest, ticket_history
from forgesight.queries.inputs import (
    AS_OF,
    empty_store,
    read_input_tables,
    create_store_from_folder,
    table,
)
from forgesight.sources import Scratch, TableFolder
from forgesight.sources.jdbc import embedded_database


def create_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base tables into a store, rerun the idempotent creation step, and profile them."""
    store = empty_store(spark)
    base_tables.create_base_tables(store, TableFolder(spark, data_dir))
    base_tables.create_base_tables(store)
    return base_tables.column_profile(store)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key, unique, not-null and foreign key violations in the base tables."""
    return quality.constraint_violations(
        read_input_tables(spark, data_dir, base_tables.ALL_BASE_TABLES)
    )


def search_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most starred repositories above the star threshold for each searched language."""
    return discovery.search_repositories(table(spark, data_dir, "repo_catalog"))


def recently_collected(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the repositories that were collected too recently to collect again."""
    return discovery.recently_collected(table(spark, data_dir, "repositories"), as_of)


def discover_repositories(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the next repositories to collect."""
    search_results = search_repositories(spark, data_dir)
    return discovery.discover_repositories(
        search_results, table(spark, data_dir, "repositories"), as_of
    )


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per list item on the pages accepted by the pagination rules."""
    return pages.read_api_pages(_read_responses(spark, data_dir))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where page limits, missing pages or malformed pages truncated a fetch."""
    return pages.collection_coverage(_read_responses(spark, data_dir))


def normalize_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched repository objects into typed rows, flagging malformed records."""
    return normalize.normalize_repositories(_read_responses(spark, data_dir))


def normalize_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched contributors into typed rows, flagging malformed records."""
    return normalize.normalize_list(_read_responses(spark, data_dir), "contributors")


def normalize_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched commits into typed rows, flagging malformed records."""
    return normalize.normalize_list(_read_responses(spark, data_dir), "commits")


def normalize_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched pull requests into typed rows, flagging malformed records."""
    return normalize.normalize_list(_read_responses(spark, data_dir), "pulls")


def normalize_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched issues, excluding pull requests and flagging malformed records."""
    return normalize.normalize_list(_read_responses(spark, data_dir), "issues")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, empty and invalid values of each timestamp field in the payloads."""
    return normalize.time_field_profile(_read_responses(spark, data_dir))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's validation outcome and quarantine rejected fetches with their reasons."""
    store = create_store_from_folder(TableFolder(spark, data_dir), ["repositories"])
    with store.transaction() as transaction:
        responses = _read_responses(spark, data_dir)
        validation = ingest.check_responses(responses, transaction.base, Scratch(spark))
        ingest.quarantine(transaction, validation)
    return validation.outcomes.drop("reason")


def upsert_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories after an upsert that updates counts but keeps names and language."""
    return _load_merged_table(spark, data_dir, "repositories")


def upsert_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contributors after an upsert that overwrites stored totals with fetched ones."""
    return _load_merged_table(spark, data_dir, "contributors")


def insert_new_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits after inserting the first occurrence of each new SHA."""
    return _load_merged_table(spark, data_dir, "commits")


def upsert_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pull requests after an upsert that updates status and close and merge times."""
    return _load_merged_table(spark, data_dir, "pull_requests")


def upsert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues after an upsert, which clears `closed_at` for reopened issues."""
    return _load_merged_table(spark, data_dir, "issues")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed fetches, and count rows, inserts and updates per table and repository."""
    folder = TableFolder(spark, data_dir)
    return ingest.ingest(folder, create_store_from_folder(folder))


def ingest_into_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base tables and all landed fetches into a database and report its row counts.

    The embedded database requires a local session. The `load-database` command accepts any database.
    """
    folder = TableFolder(spark, data_dir)
    with embedded_database(spark) as target, Scratch(spark) as scratch:
        return Scratch(spark).save(
            database.ingest_into_database(folder, folder, target, scratch)
        )


def collector_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one collection from discovery to merge and return each selected repository's outcome."""
    folder = TableFolder(spark, data_dir)
    return collector.run_collection(
        folder, create_store_from_folder(folder), as_of
    ).drop("reason")


def ticket_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each observed issue and pull request state with its validity interval."""
    folder = TableFolder(spark, data_dir)
    output = TableFolder(spark, Scratch(spark).new_path())
    return ticket_history.publish_ticket_history(folder, folder, output)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "api_responses")


def _load_merged_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return one table after a load. A serial `id` becomes `stored_id` and is null for new rows."""
    folder = TableFolder(spark, data_dir)
    store = create_store_from_folder(folder, {"repositories", name})
    with Scratch(spark) as scratch, store.transaction() as transaction:
        ingest.load_responses(
            transaction, folder.read("api_responses"), scratch, [name]
        )
    merged = store.read(name)
    if not MERGE_RULES[name].has_serial_id:
        return merged
    stored_id = F.when(F.col("id") <= highest_id(folder.read(name)), F.col("id"))
    return merged.withColumn("id", stored_id).withColumnRenamed("id", "stored_id")
