"""Parse the API's JSON records into typed rows, with an error reason for each malformed record."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.functions.json_values import (
    JsonField,
    JsonType,
    has_key,
    is_object,
    parse_record,
    extract_text,
)
from forgesight.functions.times import parse_api_time
from forgesight.operators.pages import (
    FETCH_KEY,
    LISTS,
    PAGE_LIMITS,
    REPOSITORY,
    PageLimits,
    explode_items,
    group_by_fetch,
    is_allowed_page,
    list_pages,
    parse_body,
)
from forgesight.session import built_once, repartition_small_input

# The API lists pull requests among the issues, and marks them with this key.
PULL_REQUEST_MARKER_KEY = "pull_request"
# The declared width of column `commits.message`, in characters.
MAX_MESSAGE_LENGTH = 500


def _truncate_message(text: Column) -> Column:
    return F.substring(F.coalesce(text, F.lit("")), 1, MAX_MESSAGE_LENGTH)


# The JSON fields to extract for each entity, and the base-table columns they map to.
RECORD_KEYS = {
    REPOSITORY: (
        JsonField("id", JsonType.LONG, "id", nullable=False),
        JsonField("name", JsonType.TEXT, "name", nullable=False),
        JsonField("full_name", JsonType.TEXT, "full_name", nullable=False),
        JsonField("stargazers_count", JsonType.INT, "stars"),
        JsonField("forks_count", JsonType.INT, "forks"),
        JsonField("watchers_count", JsonType.INT, "watchers"),
        JsonField("open_issues_count", JsonType.INT, "open_issues"),
        JsonField("language", JsonType.TEXT, "language"),
        JsonField("created_at", JsonType.TIME, "created_at"),
    ),
    "contributors": (
        JsonField("login", JsonType.TEXT, "username", nullable=False),
        JsonField("contributions", JsonType.INT, "contributions"),
    ),
    "commits": (
        JsonField("sha", JsonType.TEXT, "sha", nullable=False),
        JsonField("commit", JsonType.OBJECT, optional=True),
        JsonField("commit.author", JsonType.OBJECT, optional=True),
        JsonField("commit.author.name", JsonType.TEXT, "author", optional=True),
        JsonField("commit.author.date", JsonType.TIME, "commit_date", optional=True),
        JsonField(
            "commit.message",
            JsonType.TEXT,
            "message",
            optional=True,
            finish=_truncate_message,
        ),
    ),
    "pulls": (
        JsonField("id", JsonType.LONG, "id", nullable=False),
        JsonField("state", JsonType.TEXT, "status"),
        JsonField("created_at", JsonType.TIME, "created_at"),
        JsonField("closed_at", JsonType.TIME, "closed_at"),
        JsonField("merged_at", JsonType.TIME, "merged_at"),
    ),
    "issues": (
        JsonField("id", JsonType.LONG, "id", nullable=False),
        JsonField("state", JsonType.TEXT, "status"),
        JsonField("created_at", JsonType.TIME, "created_at"),
        JsonField("closed_at", JsonType.TIME, "closed_at"),
    ),
}


@built_once
def read_records(entity: str) -> Column:
    """Parse each record in a response into a struct of `problem` and the `RECORD_KEYS` columns.

    The expression is cached because it is large and streaming needs it for every micro-batch.
    """

    def parse_item(value: Column) -> Column:
        return F.when(
            _matches_entity(entity, value), parse_record(value, RECORD_KEYS[entity])
        )

    return parse_body(entity, parse_item)


def parse_records(responses: DataFrame, entities: Iterable[str]) -> DataFrame:
    """Apply `group_by_fetch` with typed records, without scanning irrelevant responses."""
    return _group_allowed_pages(
        responses, {entity: read_records(entity) for entity in entities}
    )


def list_records(fetches: DataFrame, entity: str) -> DataFrame:
    """Explode a list from `parse_records` into `item` rows, with the fetch's `repo_id` if any."""
    repo_id = F.when(F.col("repository.problem").isNull(), F.col("repository.id"))
    pages = list_pages(entity, PageLimits.of(fetches))
    items = explode_items(fetches, pages, repo_id.alias("repo_id"))
    return items.filter(F.col("item").isNotNull())


def page_records(responses: DataFrame, entity: str) -> DataFrame:
    """Return the valid `item`s of each allowed page, independently of the rest of its fetch.

    This is stateless and needs no aggregation, so it also works on a streaming DataFrame.
    """
    return (
        repartition_small_input(responses.filter(is_allowed_page(entity)))
        .select(
            *FETCH_KEY, "page", F.posexplode(read_records(entity)).alias("pos", "item")
        )
        .filter(F.col("item").isNotNull() & F.col("item.problem").isNull())
    )


def normalize_repositories(responses: DataFrame) -> DataFrame:
    """Return one repository row per fetch. Parsed columns are null when `ok` is false."""
    records = parse_records(responses, [REPOSITORY]).select(
        F.col("full_name").alias("requested_name"),
        F.col("fetched_at").alias("collected_at"),
        F.col(REPOSITORY).alias("item"),
    )
    return records.select(
        "requested_name", "collected_at", *_validated_columns(REPOSITORY)
    )


def normalize_list(responses: DataFrame, entity: str) -> DataFrame:
    """Return one row per list item read. Parsed columns are null when `ok` is false."""
    records = list_records(parse_records(responses, [REPOSITORY, entity]), entity)
    return records.select(
        *FETCH_KEY, "page", "pos", "repo_id", *_validated_columns(entity)
    )


def time_field_profile(responses: DataFrame) -> DataFrame:
    """Count the parsed, empty and invalid values of each timestamp field in the records read."""
    time_fields = [
        (entity, field.path)
        for entity, fields in RECORD_KEYS.items()
        for field in fields
        if field.kind is JsonType.TIME
    ]

    def extract_raw_timestamps(entity: str) -> Column:
        def parse_item(value: Column) -> Column:
            raw_values = [
                F.struct(
                    F.lit(index).alias("number"),
                    extract_text(value, path).alias("text"),
                )
                for index, (field_entity, path) in enumerate(time_fields)
                if field_entity == entity
            ]
            return F.when(
                is_object(value) & _matches_entity(entity, value), F.array(*raw_values)
            )

        return parse_body(entity, parse_item)

    body_exprs = {
        entity: extract_raw_timestamps(entity) for entity in dict(time_fields)
    }
    list_items = [
        F.flatten(list_pages(entity, PAGE_LIMITS))
        for entity in body_exprs
        if entity in LISTS
    ]
    timestamps = (
        _group_allowed_pages(responses, body_exprs)
        .select(F.explode(F.concat(F.array(REPOSITORY), *list_items)).alias("texts"))
        .select(F.inline("texts"))
        .withColumn("time", parse_api_time(F.col("text")))
    )
    is_empty = F.coalesce(F.col("text"), F.lit("")) == ""
    profile = timestamps.groupBy("number").agg(
        F.count("time").alias("parsed_count"),
        F.count_if(is_empty).alias("empty_count"),
        F.count_if(~is_empty & F.col("time").isNull()).alias("bad_count"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
    labels = responses.sparkSession.tvf.posexplode(
        F.lit([list(field) for field in time_fields])
    ).select(
        F.col("pos").alias("number"),
        F.col("col")[0].alias("entity"),
        F.col("col")[1].alias("field"),
    )
    return labels.join(profile, "number", "left").fillna(0).drop("number")


def _group_allowed_pages(
    responses: DataFrame, body_exprs: dict[str, Column]
) -> DataFrame:
    return group_by_fetch(
        responses.filter(reduce(or_, map(is_allowed_page, body_exprs))), body_exprs
    )


def _matches_entity(entity: str, value: Column) -> Column:
    return (
        ~has_key(value, PULL_REQUEST_MARKER_KEY) if entity == "issues" else F.lit(True)
    )


def _validated_columns(entity: str) -> list[Column]:
    is_valid = F.col("item.problem").isNull()
    names = [field.column for field in RECORD_KEYS[entity] if field.column]
    return [
        is_valid.alias("ok"),
        *[F.when(is_valid, F.col(f"item.{name}")).alias(name) for name in names],
    ]
