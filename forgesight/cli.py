"""CLI for running jobs from a scheduler or shell. `forgesight --help` lists the commands."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forgesight.ml.registry import ModelNotFoundError, training_run_log
from forgesight.operators import discovery
from forgesight.operators.pages import PAGE_LIMITS, PageLimits
from forgesight.operators.quality import constraint_violations
from forgesight.plans import (
    base_tables,
    dashboard,
    database,
    predictions,
    refresh,
    training,
)
from forgesight.plans.base_tables import ALL_BASE_TABLES
from forgesight.plans.collector import CollectorSettings, run_collection
from forgesight.plans.ingest import ingest, quarantined_responses
from forgesight.plans.nightly import run_nightly_cycle
from forgesight.plans.ticket_history import publish_ticket_history
from forgesight.queries.catalog import QUERIES
from forgesight.schemas import SchemaMismatchError
from forgesight.session import get_session
from forgesight.sources import (
    ConcurrentWriteError,
    JdbcDatabase,
    MissingTableError,
    Scratch,
    TableFolder,
    TableSink,
    TableSource,
    TableStore,
)
from forgesight.sources.publish import FORMAT_OPTIONS
from forgesight.streaming.batches import POLL_INTERVAL
from forgesight.streaming.catalog import STREAMS

# Errors the user can fix. These are reported without a traceback.
EXPECTED_ERRORS = (
    ConcurrentWriteError,
    FileExistsError,
    MissingTableError,
    ModelNotFoundError,
    SchemaMismatchError,
)

LEADERBOARDS = {
    "contributors": dashboard.serve_top_contributors,
    "health": dashboard.serve_top_health,
    "repositories": dashboard.serve_top_repositories,
}
OPTIONS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": sorted(STREAMS)},
    "board": {"choices": sorted(LEADERBOARDS)},
    "--data": {
        "required": True,
        "help": "folder with the input tables as <name>.parquet",
    },
    "--store": {"required": True, "help": "folder of the versioned tables and models"},
    "--landing": {"required": True, "help": "folder in which raw input lands"},
    "--landing-format": {"choices": sorted(FORMAT_OPTIONS), "default": "parquet"},
    "--source": {
        "help": "Parquet folder, other store or JDBC address (default: the store)"
    },
    "--sink": {
        "help": "the same, for the summaries; a new address becomes a Parquet folder"
    },
    "--database": {"required": True, "help": "JDBC address of the database to load"},
    "--jdbc-options": {
        "type": Path,
        "help": "JSON file of JDBC options, such as the login",
    },
    "--in-place": {
        "action": "store_true",
        "help": "use the source's files instead of a copy",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC if zoneless (default: now)",
    },
    "--limit": {
        "type": int,
        "default": discovery.REPOSITORIES_PER_RUN,
        "help": "repositories to pick",
    },
    "--languages": {
        "nargs": "+",
        "default": discovery.SEARCH_LANGUAGES,
        "help": "to search",
    },
    "--min-stars": {
        "type": int,
        "default": discovery.MIN_STARS,
        "help": "pick only above this",
    },
    "--fresh-hours": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "default": discovery.FRESHNESS_WINDOW,
        "help": "do not pick a repository again for so long",
    },
    "--pages": {
        "type": int,
        "nargs": len(PAGE_LIMITS),
        "default": PAGE_LIMITS,
        "metavar": tuple(map(str.upper, PageLimits._fields)),
        "help": "the last page of each list that is read",
    },
    "--every": {
        "nargs": "?",
        "const": POLL_INTERVAL,
        "help": "keep running every %(const)s or as given, instead of stopping when caught up",
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files that one batch of a stream takes",
    },
    "--tables": {
        "nargs": "+",
        "default": ALL_BASE_TABLES,
        "help": "default: the base tables",
    },
    "--to": {"required": True, "help": "folder to publish in"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show its start)"
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "Spark setting",
    },
}
LANDING_OPTIONS = ("--landing", "--landing-format")
SEARCH_OPTIONS = ("--limit", "--languages", "--min-stars", "--fresh-hours")
SOURCE_OPTIONS = ("--source", "--jdbc-options")


def cli_command(*options: str) -> Callable:
    """Mark a `Commands` method as a subcommand that accepts the given `OPTIONS`."""

    def decorator(method: Callable) -> Callable:
        method.options = (*options, "--output", "--conf")
        return method

    return decorator


class Commands:
    """Subcommand handlers. Each returns a DataFrame to show or write, or None."""

    def __init__(self, spark: SparkSession, scratch: Scratch, args: Namespace) -> None:
        self.spark = spark
        self.scratch = scratch
        self.args = args
        self.as_of = getattr(args, "as_of", None) or datetime.now(UTC)
        self.pages = PageLimits(*getattr(args, "pages", PAGE_LIMITS))
        if "store" in args:
            self.store = TableStore(spark, args.store)
        if "landing" in args:
            files_per_batch = getattr(args, "files_per_batch", None)
            self.landing = TableFolder(
                spark, args.landing, args.landing_format, files_per_batch
            )

    @cli_command("--store", *SOURCE_OPTIONS, "--in-place")
    def init(self) -> None:
        """Create any missing base tables in the store, either empty or from a source."""
        source = self._source() if self.args.source else None
        if not self.args.in_place:
            base_tables.create_base_tables(self.store, source)
        elif isinstance(source, TableFolder):
            base_tables.adopt_base_tables(self.store, source)
        else:
            raise SystemExit("--in-place needs a Parquet folder as --source")

    @cli_command(*LANDING_OPTIONS, "--store", "--as-of", "--pages", *SEARCH_OPTIONS)
    def collect(self) -> DataFrame:
        """Select popular repositories with stale data and ingest their next fetch."""
        settings = CollectorSettings(
            languages=self.args.languages,
            min_stars=self.args.min_stars,
            fresh_for=self.args.fresh_hours,
            limit=self.args.limit,
            pages=self.pages,
        )
        return run_collection(self.landing, self.store, self.as_of, settings)

    @cli_command(*LANDING_OPTIONS, "--store", "--pages")
    def ingest(self) -> DataFrame:
        """Ingest each newly landed fetch atomically."""
        return ingest(self.landing, self.store, self.pages)

    @cli_command(*LANDING_OPTIONS, "--data", "--database", "--jdbc-options", "--pages")
    def load_database(self) -> DataFrame:
        """Load the base tables and all landed fetches into a database with key constraints."""
        source = self._place(self.args.data)
        target = self._database(self.args.database)
        return database.ingest_into_database(
            source, self.landing, target, self.scratch, self.pages
        )

    @cli_command(*LANDING_OPTIONS, "--store", *SOURCE_OPTIONS, "--to")
    def ticket_history(self) -> DataFrame:
        """Publish the observed state history of issues and pull requests as Parquet."""
        output = TableFolder(self.spark, self.args.to)
        return publish_ticket_history(self.landing, self._source(), output)

    @cli_command(*LANDING_OPTIONS, "--store")
    def rejected(self) -> DataFrame:
        """List quarantined responses with their rejection reasons."""
        return quarantined_responses(self.landing, self.store)

    @cli_command("--store", *SOURCE_OPTIONS)
    def audit(self) -> DataFrame:
        """Report key, not-null and referential integrity violations."""
        return constraint_violations(base_tables.read_base_tables(self._source()))

    @cli_command("--store", "--tables")
    def cluster(self) -> None:
        """Rewrite tables by partition to compact small files."""
        base_tables.cluster_tables(self.store, self.args.tables)

    @cli_command("--store", *SOURCE_OPTIONS, "--sink", "--as-of")
    def refresh(self) -> None:
        """Recompute and overwrite the seven summary tables."""
        refresh.refresh_summaries(
            self._source(), self._place(self.args.sink), self.as_of
        )

    @cli_command("--store", "--as-of")
    def update(self) -> DataFrame:
        """Incrementally update the summaries with data loaded since their last refresh."""
        return refresh.update_summaries(self.store, self.as_of)

    @cli_command("board", "--store", *SOURCE_OPTIONS)
    def top(self) -> DataFrame:
        """Show a leaderboard from the stored summaries."""
        return LEADERBOARDS[self.args.board](self._source()).orderBy("rank")

    @cli_command("--store", *SOURCE_OPTIONS, "--to")
    def export(self) -> None:
        """Write the dashboard's feeds as JSON Lines."""
        dashboard.export_dashboard(self._source(), self.args.to)

    @cli_command("--store", *SOURCE_OPTIONS)
    def train(self) -> DataFrame:
        """Train, evaluate and publish the random forest model for star growth."""
        training.train_growth_model(self._source(), self.store, self.scratch)
        return training_run_log(self.store)

    @cli_command("--store", *SOURCE_OPTIONS)
    def tune(self) -> DataFrame:
        """Tune the random forest's depth with cross-validation and publish the best model."""
        return training.tune_growth_model(self._source(), self.store, self.scratch)

    @cli_command(*LANDING_OPTIONS, "--store", *SOURCE_OPTIONS)
    def train_observed(self) -> DataFrame:
        """Train and publish a model on the growth observed in repository polls."""
        observations_df = self.landing.read("repo_observations")
        training.train_observed_growth_model(
            observations_df, self._source(), self.store, self.scratch
        )
        return training_run_log(self.store)

    @cli_command("--store", *SOURCE_OPTIONS)
    def score(self) -> DataFrame:
        """Predict next month's stars for every repository."""
        return predictions.score_repositories(self._source(), self.store)

    @cli_command("--store", *SOURCE_OPTIONS)
    def watch(self) -> DataFrame:
        """List the largest predicted gains among the most starred repositories."""
        return predictions.repositories_to_watch(self._source(), self.store)

    @cli_command(*LANDING_OPTIONS, "--store", *SOURCE_OPTIONS)
    def forecast(self) -> DataFrame:
        """Forecast stars 30 days past each repository's last poll with the observed-growth model."""
        observations_df = self.landing.read("repo_observations")
        return predictions.forecast_observed_growth(
            observations_df, self._source(), self.store, self.scratch
        )

    @cli_command(*LANDING_OPTIONS, "--store", *SOURCE_OPTIONS)
    def answer_lookups(self) -> DataFrame:
        """Score landed prediction requests that reference a repository."""
        lookups_df = self.landing.read("repo_lookups")
        return predictions.predict_repositories(lookups_df, self._source(), self.store)

    @cli_command(*LANDING_OPTIONS, "--store")
    def answer_requests(self) -> DataFrame:
        """Score landed prediction requests that include feature values."""
        requests_df = self.landing.read("predict_requests")
        return predictions.score_prediction_requests(requests_df, self.store)

    @cli_command(*LANDING_OPTIONS, "--store", "--as-of", "--pages")
    def nightly(self) -> DataFrame:
        """Ingest, summarise, retrain and score. Rerun with the same --as-of to resume."""
        return run_nightly_cycle(self.landing, self.store, self.as_of, self.pages)

    @cli_command("stream", *LANDING_OPTIONS, "--store", "--every", "--files-per-batch")
    def stream(self) -> None:
        """Run a streaming job, resuming from its last checkpoint."""
        STREAMS[self.args.stream](
            self.landing, self.store, self.args.every
        ).awaitTermination()

    @cli_command("query", "--data", "--as-of")
    def query(self) -> DataFrame:
        """Run a named query against a folder of tables."""
        query = QUERIES[self.args.query]
        accepts_as_of = "as_of" in inspect.signature(query).parameters
        return query(
            self.spark,
            self.args.data,
            **({"as_of": self.as_of} if accepts_as_of else {}),
        )

    def _source(self) -> TableSource:
        return self._place(self.args.source)

    def _place(self, location: str | None) -> TableSource | TableSink:
        if location is None:
            return self.store
        if location.startswith("jdbc:"):
            return self._database(location)
        store = TableStore(self.spark, location)
        return store if store.snapshot().version else TableFolder(self.spark, location)

    def _database(self, url: str) -> JdbcDatabase:
        options_path = self.args.jdbc_options
        return JdbcDatabase(
            self.spark,
            url,
            json.loads(options_path.read_text()) if options_path else None,
        )


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per `@cli_command` method of `Commands`."""
    parser = ArgumentParser(
        prog="forgesight", description="Analytics for code-hosting activity."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            help_text = method.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=help_text, description=help_text
            )
            subparser.set_defaults(run=method)
            for option in method.options:
                subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgesight").setLevel(logging.INFO)
    spark = get_session(dict(setting.split("=", 1) for setting in args.conf))
    try:
        with Scratch(spark) as scratch:
            result_df = args.run(Commands(spark, scratch, args))
            if result_df is not None:
                _write_or_show(result_df, args.output)
    except EXPECTED_ERRORS as error:
        print(f"forgesight: {error}", file=sys.stderr)
        return 1
    return 0


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
