"""Pagination rules for grouping raw API responses into one row per fetch.

A fetch is all responses with the same `full_name` and `fetched_at`: a repository object and up to
four paginated lists. A list is read from page 1 until a page is missing, empty or not a JSON array,
or its page limit is reached.

Bodies are parsed in the scan stage, so only the required fields are shuffled. Each fetch is then
pivoted into one row with a column per allowed page. That row holds a bounded number of responses
(15 by default), responses are deduplicated before the shuffle, and the remaining per-fetch logic
needs no joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgesight.functions.json_values import (
    extract_identifier,
    parse_array,
    parse_array_with_text,
    parse_value,
)
from forgesight.session import repartition_small_input

FETCH_KEY = ["full_name", "fetched_at"]
REPOSITORY = "repository"

# For each list, the key that identifies an item.
ITEM_KEYS = {"contributors": "login", "commits": "sha", "pulls": "id", "issues": "id"}
LISTS = tuple(ITEM_KEYS)

ItemReader = Callable[[Column], Column]


class PageLimits(NamedTuple):
    """The maximum number of pages to read for each list."""

    contributors: int = 5
    commits: int = 3
    pulls: int = 3
    issues: int = 3

    @classmethod
    def of(cls, fetches: DataFrame) -> PageLimits:
        """Infer the page limits from the columns of a `group_by_fetch` result."""
        entities = [name.rpartition("_")[0] for name in fetches.columns]
        return cls(*map(entities.count, cls._fields))

    def columns(self, entity: str) -> list[str]:
        """Return the names of the `group_by_fetch` columns that hold an entity's pages."""
        if entity == REPOSITORY:
            return [REPOSITORY]
        if getattr(self, entity) < 1:
            raise ValueError(f"at least one page of {entity} must be read")
        return [f"{entity}_{page}" for page in range(1, getattr(self, entity) + 1)]


PAGE_LIMITS = PageLimits()


def is_allowed_page(entity: str, limits: PageLimits = PAGE_LIMITS) -> Column:
    """Check whether a response is a page of `entity` within its page limit."""
    return (F.col("entity") == entity) & F.col("page").between(
        1, len(limits.columns(entity))
    )


def parse_body(entity: str, reader: ItemReader) -> Column:
    """Apply `reader` to the repository object, or to each item of a list page.

    `reader` extracts the required fields from one JSON value. The result is null for a list page
    that is not a single complete JSON array.
    """
    parse = parse_value if entity == REPOSITORY else parse_array
    return parse(F.col("body"), reader)


def group_by_fetch(
    responses: DataFrame,
    body_exprs: Mapping[str, Column],
    limits: PageLimits = PAGE_LIMITS,
) -> DataFrame:
    """Pivot responses into one row per fetch, with a column per page.

    `body_exprs` maps each entity to a parsing expression, such as one from `parse_body`. Column
    `repository` holds the parsed repository object, and columns such as `commits_2` hold a struct
    with the parsed page as `items`. Columns for missing responses are null.
    """
    entity_cols, page_cols = [], []
    for entity, body_expr in body_exprs.items():
        payload = (
            body_expr if entity == REPOSITORY else F.struct(body_expr.alias("items"))
        )
        entity_cols.append(
            F.when(is_allowed_page(entity, limits), payload).alias(entity)
        )
        for page, name in enumerate(limits.columns(entity), start=1):
            page_cols.append(F.when(F.col("page") == page, F.col(entity)).alias(name))
    parsed = repartition_small_input(responses).select(*FETCH_KEY, "page", *entity_cols)
    return merge_partial_fetches(parsed.select(*FETCH_KEY, *page_cols))


def merge_partial_fetches(partial_fetches: DataFrame) -> DataFrame:
    """Merge `group_by_fetch` rows that each hold a subset of a fetch's pages."""
    page_cols = [name for name in partial_fetches.columns if name not in FETCH_KEY]
    return partial_fetches.groupBy(FETCH_KEY).agg(
        *[F.max(name).alias(name) for name in page_cols]
    )


def pages_read(entity: str, limits: PageLimits) -> Column:
    """Count a list's consecutive non-empty pages, starting from page 1."""
    stop_indexes = [
        F.when(~_has_items(name), index)
        for index, name in enumerate(limits.columns(entity))
    ]
    return F.coalesce(*stop_indexes, F.lit(len(stop_indexes)))


def stop_reason(entity: str, limits: PageLimits) -> Column:
    """Return why pagination stops: 'missing_page', 'bad_page', 'end' (empty) or 'page_limit'."""
    reasons = [
        F.when(F.col(name).isNull(), "missing_page")
        .when(F.col(f"{name}.items").isNull(), "bad_page")
        .when(~_has_items(name), "end")
        for name in limits.columns(entity)
    ]
    return F.coalesce(*reasons, F.lit("page_limit"))


def list_pages(entity: str, limits: PageLimits) -> Column:
    """Return the pages read before pagination stops, each as an array of items."""
    pages = F.array(*[f"{name}.items" for name in limits.columns(entity)])
    return F.slice(pages, 1, pages_read(entity, limits))


def explode_items(df: DataFrame, pages: Column, *extra_cols: Column | str) -> DataFrame:
    """Explode `pages` into `item` rows with a 1-based `page`, a 0-based `pos` and `extra_cols`."""
    return (
        df.select(*FETCH_KEY, *extra_cols, F.posexplode(pages).alias("page", "items"))
        .withColumn("page", F.col("page") + 1)
        .select("*", F.posexplode("items").alias("pos", "item"))
        .drop("items")
    )


def read_api_pages(responses: DataFrame, limits: PageLimits = PAGE_LIMITS) -> DataFrame:
    """Return each list item read as unvalidated JSON text, along with its identifying key."""

    def parse_page(key: str) -> Column:
        def parse_item(value: Column, text: Column) -> Column:
            return F.struct(
                extract_identifier(value, key).alias("item_key"), text.alias("item")
            )

        return parse_array_with_text(F.col("body"), parse_item)

    fetches = group_by_fetch(
        responses.filter(F.col("entity").isin(*LISTS)),
        {entity: parse_page(key) for entity, key in ITEM_KEYS.items()},
        limits,
    )
    entity_pages = _unpivot_lists(
        fetches, lambda entity: [list_pages(entity, limits).alias("pages")]
    )
    return explode_items(entity_pages, F.col("pages"), "entity").select(
        *FETCH_KEY, "entity", "page", "pos", "item.*"
    )


def collection_coverage(
    responses: DataFrame, limits: PageLimits = PAGE_LIMITS
) -> DataFrame:
    """Return the stop reason and the number of pages and items read for each fetch and list."""

    def build_metrics(entity: str) -> list[Column]:
        return [
            stop_reason(entity, limits).alias("stop_reason"),
            pages_read(entity, limits).alias("pages_read"),
            F.array_size(F.flatten(list_pages(entity, limits)))
            .cast("long")
            .alias("item_count"),
        ]

    placeholders = {
        entity: parse_body(entity, lambda value: F.lit(True)) for entity in LISTS
    }
    return _unpivot_lists(
        group_by_fetch(responses, placeholders, limits), build_metrics
    )


def _has_items(page_column: str) -> Column:
    return F.coalesce(F.array_size(f"{page_column}.items"), F.lit(0)) > 0


def _unpivot_lists(
    fetches: DataFrame, build_cols: Callable[[str], list[Column]]
) -> DataFrame:
    structs = [
        F.struct(F.lit(entity).alias("entity"), *build_cols(entity)) for entity in LISTS
    ]
    return fetches.select(*FETCH_KEY, F.inline(F.array(*structs)))
