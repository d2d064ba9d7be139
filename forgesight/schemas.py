"""Declared schemas of the tables that the jobs read. All timestamps are UTC instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()
BOOLEAN = BooleanType()


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types differ from its declared schema."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


BASE_TABLES = {
    "repositories": columns(
        id=LONG,
        name=TEXT,
        full_name=TEXT,
        stars=INT,
        forks=INT,
        watchers=INT,
        open_issues=INT,
        language=TEXT,
        created_at=TIME,
        collected_at=TIME,
    ),
    "contributors": columns(
        id=LONG, repo_id=LONG, username=TEXT, contributions=INT, collected_at=TIME
    ),
    "commits": columns(
        id=LONG,
        repo_id=LONG,
        sha=TEXT,
        author=TEXT,
        commit_date=TIME,
        message=TEXT,
        collected_at=TIME,
    ),
    "pull_requests": columns(
        id=LONG,
        repo_id=LONG,
        status=TEXT,
        created_at=TIME,
        closed_at=TIME,
        merged_at=TIME,
        collected_at=TIME,
    ),
    "issues": columns(
        id=LONG,
        repo_id=LONG,
        status=TEXT,
        created_at=TIME,
        closed_at=TIME,
        collected_at=TIME,
    ),
}

LANDED_TABLES = {
    "api_responses": columns(
        full_name=TEXT, fetched_at=TIME, entity=TEXT, page=INT, body=TEXT
    ),
    "repo_catalog": columns(
        repo_id=LONG, full_name=TEXT, language=TEXT, stars=INT, indexed_at=TIME
    ),
    "repo_observations": columns(
        seq=LONG, repo_id=LONG, collected_at=TIME, stars=INT, forks=INT
    ),
    "predict_requests": columns(request_id=LONG, requested_at=TIME, body=TEXT),
    "repo_lookups": columns(request_id=LONG, requested_at=TIME, repo_id=LONG),
}

SUMMARY_TABLES = {
    "language_stats": columns(language=TEXT, repo_count=LONG, computed_at=TIME),
    "contributor_rankings": columns(
        username=TEXT, total_contributions=LONG, computed_at=TIME
    ),
    "repo_activity": columns(repo_id=LONG, commit_count=LONG, computed_at=TIME),
    "issue_resolution_stats": columns(
        repo_id=LONG,
        avg_resolution_days=DOUBLE,
        fastest_resolution_days=DOUBLE,
        slowest_resolution_days=DOUBLE,
        computed_at=TIME,
    ),
    "pr_success_rates": columns(
        repo_id=LONG,
        total_prs=LONG,
        merged_prs=LONG,
        success_rate=DOUBLE,
        computed_at=TIME,
    ),
    "contributor_scores": columns(
        username=TEXT,
        total_contributions=LONG,
        commit_count=LONG,
        score=DOUBLE,
        computed_at=TIME,
    ),
    "repo_health_scores": columns(
        repo_id=LONG, name=TEXT, health_score=DOUBLE, computed_at=TIME
    ),
}

HISTORY_TABLES = {
    "ticket_state_history": columns(
        kind=TEXT,
        id=LONG,
        version=INT,
        status=TEXT,
        closed_at=TIME,
        merged_at=TIME,
        valid_from=TIME,
        valid_to=TIME,
        reopened=BOOLEAN,
    ),
}

QUARANTINE_TABLES = {
    "rejected_fetches": columns(
        full_name=TEXT, fetched_at=TIME, outcome=TEXT, repo_id=LONG, reason=TEXT
    ),
    "set_aside_rows": columns(
        table_name=TEXT, id=LONG, repo_id=LONG, reason=TEXT, content=TEXT
    ),
}

SCHEMAS = (
    BASE_TABLES | LANDED_TABLES | SUMMARY_TABLES | HISTORY_TABLES | QUARANTINE_TABLES
)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with `schema` that the optimizer can prune from joins and unions."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def check_schema(name: str, schema: StructType) -> None:
    """Raise unless `schema` matches the declared schema of table `name`, ignoring column order."""
    expected = {field.name: field.dataType for field in SCHEMAS[name]}
    actual = {field.name: field.dataType for field in schema}
    errors = [f"{column} is missing" for column in expected if column not in actual]
    for column, actual_type in actual.items():
        if column not in expected:
            errors.append(f"{column} is not declared")
        elif not _is_compatible_type(actual_type, expected[column]):
            expected_type = expected[column].simpleString()
            errors.append(
                f"{column} is {actual_type.simpleString()} instead of {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"table {name}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether `actual` can be read losslessly as `expected`, treating NTZ values as UTC."""
    return actual == expected or (actual, expected) in (
        (TimestampNTZType(), TIME),
        (INT, LONG),
    )
