"""Registry of all queries, keyed by name."""

from __future__ import annotations

from inspect import getmembers, isfunction

from forgesight.queries import (
    collection,
    dashboard,
    models,
    reports,
    streams,
    summaries,
)

QUERIES = {
    name: function
    for module in (collection, summaries, dashboard, reports, models, streams)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
