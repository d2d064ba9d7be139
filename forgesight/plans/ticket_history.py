"""Publish the state history of issues and pull requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgesight.operators.tickets import TICKET_KINDS, ticket_state_history
from forgesight.operators.validation import parse_fetches
from forgesight.plans.base_tables import read_base_tables
from forgesight.plans.ingest import check_fetches
from forgesight.sources import Scratch, TableFolder, TableSource

TICKET_HISTORY = "ticket_state_history"


def publish_ticket_history(
    landing: TableSource, source: TableSource, output: TableFolder
) -> DataFrame:
    """Rebuild the history in `output` from the stored tickets and all accepted landed fetches.

    The base tables are not modified. Returns the published table.
    """
    base_tables = read_base_tables(source, ["repositories", *TICKET_KINDS])
    with Scratch(source.spark) as scratch:
        fetches = scratch.save(parse_fetches(landing.read("api_responses")))
        accepted = check_fetches(fetches, base_tables["repositories"], scratch).accepted
        output.replace({TICKET_HISTORY: ticket_state_history(base_tables, accepted)})
    return output.read(TICKET_HISTORY)
