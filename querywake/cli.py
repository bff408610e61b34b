"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.catalog import get_queries
from querywake.functions.dates import as_utc
from querywake.operators.statements import slowest_statements
from querywake.plans.adhoc import run_sql
from querywake.plans.buckets import write_bucketed_log
from querywake.plans.build import build_and_test, run_log_quality_checks
from querywake.plans.dashboard import export_dashboard, build_export_manifest
from querywake.plans.feed import append_feed, compact_archive, merge_feed, restore_feed
from querywake.plans.flow import run_flow, run_with_feed
from querywake.plans.incremental import refresh_daily_summary
from querywake.plans.load import import_log, load_log
from querywake.plans.marts import backfill_top_queries, refresh_daily_ctr
from querywake.plans.nightly import nightly_inventory, run_nightly
from querywake.plans.predictions import PREDICTORS, predict, train_model
from querywake.plans.reports import write_reports
from querywake.plans.serving import publish_marts
from querywake.plans.specs import FEED_LATEST_EVENTS
from querywake.plans.statistics import refresh_statistics
from querywake.plans.terms import ingest_top_terms, ingest_term_scores
from querywake.session import build_session
from querywake.sources.database import Database
from querywake.sources.event_logs import read_statement_stats
from querywake.sources.inputs import FILE_FORMATS, Tables, catalog_tables, read_tables
from querywake.sources.warehouse import Warehouse
from querywake.streaming import (
    click_attribution,
    daily_summary,
    feed_ingest,
    top_queries,
    user_visits,
    zero_result_monitor,
)
from querywake.streaming.runner import get_inbox_folder, read_inbox_stream

# Read the database password from the environment to keep it out of process listings.
PASSWORD_ENV_VAR = "QUERYWAKE_DB_PASSWORD"

_MAX_DISPLAY_ROWS = 50

# Maps each streaming job to its start function and input inbox tables.
_STREAMS = {
    "feed-ingest": (feed_ingest.start, ["query_feed"]),
    "daily-summary": (daily_summary.start, ["queries"]),
    "zero-result-monitor": (zero_result_monitor.start, ["queries"]),
    "click-attribution": (click_attribution.start, ["queries", "click_events"]),
    "user-visits": (user_visits.start, ["queries"]),
    "top-queries": (top_queries.start, ["queries"]),
}

# Tables stored as change logs, which compaction turns into plain tables.
_CHANGE_TABLES = (
    FEED_LATEST_EVENTS,
    feed_ingest.LATEST_QUERIES,
    click_attribution.ATTRIBUTED_QUERIES,
    user_visits.VISIT_CHANGES,
    top_queries.TEXT_COUNTS,
)

_OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder that holds the input tables as <table>.<format>",
    },
    "--format": {
        "choices": (*FILE_FORMATS, "catalog"),
        "default": "parquet",
        "help": "format of the input tables; with 'catalog' the source is a database in Spark's catalog",
    },
    "--warehouse": {"required": True, "help": "folder that holds the stored tables"},
    "--output": {"required": True, "help": "folder to write the files to"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the present, in ISO form and UTC (default: now)",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "work only on the searches from this date on",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "take in only rows received before this time",
    },
    "--max-rejected": {
        "type": float,
        "help": "load nothing if a table would lose more than this share, such as 0.05",
    },
    "--batch-id": {
        "required": True,
        "help": "name of this delivery; a retry must use the same",
    },
    "--downloads": {
        "required": True,
        "help": "folder of CSV files with a row per day and a column per term",
    },
    "--url": {
        "required": True,
        "help": f"JDBC address; the password is read from ${PASSWORD_ENV_VAR}",
    },
    "--user": {"help": "database user"},
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "parallel connections per table",
    },
    "--database": {
        "required": True,
        "help": "database in Spark's catalog to register the tables in",
    },
    "--buckets": {
        "type": int,
        "help": "buckets per table (default: the number of shuffle partitions)",
    },
    "--interval": {
        "help": "keep running with this pause, such as '1 minute' (default: stop when caught up)"
    },
    "--event-logs": {
        "required": True,
        "help": "the folder that the applications have as spark.eventLog.dir",
    },
    "--set": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "WHEN"),
        "help": "another date or time that the query takes, such as train_until 2025-02-01",
    },
    "--keep-in": {
        "help": "keep the tables, files or models that the query stores in this folder"
    },
    "--save-to": {
        "help": "write the whole result here as Parquet instead of printing its first rows"
    },
    "--explain": {
        "action": "store_true",
        "help": "print the plan of the result instead of its rows",
    },
    "job": {"choices": _STREAMS},
    "model": {"choices": PREDICTORS},
    "name": {
        "choices": get_queries(),
        "metavar": "name",
        "help": "one of the names that list-queries prints",
    },
    "statement": {"help": "a query in Spark SQL"},
}
_SOURCE_OPTIONS = ("--source", "--format")
_DATABASE_OPTIONS = ("--url", "--user", "--connections")


@dataclass
class Call:
    """Parsed arguments, lazily initialized resources and exit code for one CLI invocation."""

    arguments: argparse.Namespace
    session: SparkSession | None = None
    exit_code: int = 0

    @cached_property
    def spark(self) -> SparkSession:
        return self.session or build_session()

    @cached_property
    def as_of(self) -> datetime:
        return as_utc(self.arguments.as_of or datetime.now(UTC))

    @cached_property
    def source(self) -> Tables:
        if self.arguments.format == "catalog":
            return catalog_tables(self.spark, self.arguments.source)
        return read_tables(
            self.spark, self.arguments.source, self.arguments.format, verify=True
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.arguments.warehouse)

    @cached_property
    def database(self) -> Database:
        credentials = {
            "user": self.arguments.user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        options = {key: value for key, value in credentials.items() if value}
        return Database(self.arguments.url, options, self.arguments.connections)


Command = Callable[[Call], DataFrame | None]
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand, with its docstring as help text. It may return a DataFrame to print."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@command(*_SOURCE_OPTIONS, "--warehouse", "--as-of", "--max-rejected")
def run(call: Call) -> DataFrame:
    """Load the log, build the marts, write the reports and export the dashboard."""
    return run_flow(
        call.source, call.warehouse, call.as_of, call.arguments.max_rejected
    )


@command(*_SOURCE_OPTIONS, "--warehouse", "--max-rejected")
def load(call: Call) -> DataFrame:
    """Reload the five log tables, enforcing schemas and foreign keys."""
    return load_log(call.source, call.warehouse, call.arguments.max_rejected)


@command(*_DATABASE_OPTIONS, "--warehouse")
def import_database(call: Call) -> DataFrame:
    """Copy the five log tables from a database as one consistent snapshot."""
    return import_log(call.database, call.warehouse)


@command(*_SOURCE_OPTIONS, "--warehouse", "--batch-id")
def ingest_feed(call: Call) -> DataFrame:
    """Archive a batch of raw query events and merge it into the stored queries."""
    events_df = call.source.query_feed
    batch_id = call.arguments.batch_id
    append_feed(events_df, call.warehouse, batch_id)
    return (
        merge_feed(events_df, call.warehouse, batch_id).groupBy("merge_action").count()
    )


@command("--warehouse")
def reapply_feed(call: Call) -> None:
    """Reapply all merged feed events to the stored queries after a load has overwritten them."""
    restore_feed(call.warehouse)


@command(*_SOURCE_OPTIONS, "--warehouse", "--as-of", "--batch-id")
def reload_with_feed(call: Call) -> DataFrame:
    """Reload the log as is, merge the source's feed batch with all earlier batches, and update the marts."""
    run_with_feed(
        call.source,
        call.source.query_feed,
        call.warehouse,
        call.as_of.date(),
        call.arguments.batch_id,
    )
    return nightly_inventory(call.warehouse)


@command("--warehouse")
def compact(call: Call) -> DataFrame:
    """Compact small files in the raw event archive and the change-log tables; stop their writers first."""
    for spec in _CHANGE_TABLES:
        call.warehouse.batch_log(spec).compact()
    return compact_archive(call.warehouse)


@command(*_SOURCE_OPTIONS, "--warehouse", "--downloads")
def score_terms(call: Call) -> DataFrame:
    """Score the tracked terms using search-interest data downloaded from an external service."""
    return ingest_term_scores(
        call.arguments.downloads, call.source.tracked_terms, call.warehouse
    )


@command(*_SOURCE_OPTIONS, "--warehouse")
def profile(call: Call) -> DataFrame:
    """Refresh the stored statistics on every column of the four large log tables."""
    return refresh_statistics(call.source, call.warehouse)


@command(*_SOURCE_OPTIONS, "--warehouse")
def ingest_terms(call: Call) -> None:
    """Ingest top terms from an external service."""
    ingest_top_terms(call.source.top_terms, call.warehouse)


@command(*_SOURCE_OPTIONS, "--warehouse", "--database", "--buckets")
def bucket(call: Call) -> None:
    """Write a bucketed copy of the log that reports can join without a shuffle."""
    write_bucketed_log(
        call.source, call.warehouse, call.arguments.database, call.arguments.buckets
    )


@command(*_SOURCE_OPTIONS, "--warehouse", "--as-of", "--since")
def nightly(call: Call) -> DataFrame:
    """Rebuild staging, upsert the three marts and log the run."""
    run_nightly(
        call.source, call.warehouse, call.as_of.date(), since=call.arguments.since
    )
    return nightly_inventory(call.warehouse)


@command(*_SOURCE_OPTIONS, "--warehouse", "--until")
def catch_up(call: Call) -> None:
    """Recompute the daily summary for the days that have new rows."""
    refreshed_dates = refresh_daily_summary(
        call.source, call.warehouse, call.arguments.until
    )
    print(f"Refreshed {len(refreshed_dates)} dates:", *refreshed_dates)


@command(*_SOURCE_OPTIONS, "--warehouse")
def backfill(call: Call) -> None:
    """Backfill the top-queries mart for every past run date."""
    backfill_top_queries(call.source, call.warehouse)


@command(*_SOURCE_OPTIONS, "--warehouse")
def refresh_ctr(call: Call) -> None:
    """Recompute the stored click-through rates per day and query text."""
    refresh_daily_ctr(call.source, call.warehouse)


@command(*_SOURCE_OPTIONS)
def check(call: Call) -> DataFrame:
    """Run the column and foreign-key tests on the log; exits with 1 if any finds a violation."""
    check_results_df = run_log_quality_checks(call.source)
    call.exit_code = (
        0 if check_results_df.filter(F.col("row_count") > 0).isEmpty() else 1
    )
    return check_results_df


@command(*_SOURCE_OPTIONS, "--warehouse", "--as-of")
def build(call: Call) -> DataFrame:
    """Build the marts from cleaned inputs and run the data tests; exits with 1 if a model fails one."""
    test_results_df = build_and_test(call.source, call.warehouse, call.as_of.date())
    call.exit_code = (
        0 if test_results_df.filter(F.col("status") == "fail").isEmpty() else 1
    )
    return test_results_df


@command(*_SOURCE_OPTIONS, "--output", "--as-of")
def reports(call: Call) -> None:
    """Write the eight behaviour reports."""
    write_reports(call.source, call.arguments.output, call.as_of)


@command(*_SOURCE_OPTIONS, "--output", "--as-of")
def export(call: Call) -> DataFrame:
    """Write the seven dashboard CSV files."""
    export_dashboard(call.source, call.arguments.output, call.as_of)
    return build_export_manifest(call.spark, call.arguments.output)


@command(*_DATABASE_OPTIONS, "--warehouse")
def publish(call: Call) -> None:
    """Copy the three marts and the run log into a database, overwriting the target tables."""
    publish_marts(call.warehouse, call.database)


@command("model", *_SOURCE_OPTIONS, "--warehouse", "--since", "--as-of")
def train(call: Call) -> None:
    """Train a model on the searches up to the as-of time and save it."""
    train_model(
        call.arguments.model,
        call.source,
        call.warehouse,
        call.as_of,
        call.arguments.since,
    )


@command("model", *_SOURCE_OPTIONS, "--warehouse", "--since", "--save-to")
def score(call: Call) -> DataFrame:
    """Score the log with a saved model."""
    return predict(
        call.arguments.model, call.source, call.warehouse, call.arguments.since
    )


@command("job", "--warehouse", "--interval")
def stream(call: Call) -> None:
    """Run a streaming job on the Parquet files that appear in <warehouse>/inbox/<table>."""
    start, tables = _STREAMS[call.arguments.job]
    if start is daily_summary.start:
        start = partial(start, log=call.warehouse.as_source())
    streams = (
        read_inbox_stream(call.spark, get_inbox_folder(call.warehouse, table), table)
        for table in tables
    )
    start(*streams, call.warehouse, interval=call.arguments.interval).awaitTermination()


@command("--event-logs")
def slowest(call: Call) -> DataFrame:
    """List the ten statements on which Spark applications have spent the most time."""
    return slowest_statements(
        read_statement_stats(call.spark, call.arguments.event_logs)
    )


@command()
def list_queries(call: Call) -> None:
    """List the named queries."""
    for name, query_fn in get_queries().items():
        print(f"{name:<30}{query_fn.__doc__.splitlines()[0]}")


@command("name", "--source", "--as-of", "--set", "--keep-in", "--save-to", "--explain")
def query(call: Call) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    query_fn = get_queries()[call.arguments.name]
    parameters = inspect.signature(query_fn).parameters
    time_defaults = {"as_of": call.as_of, "run_date": call.as_of.date()}
    query_kwargs = {
        name: value for name, value in time_defaults.items() if name in parameters
    }
    for name, raw_value in call.arguments.set:
        if name not in parameters or parameters[name].annotation not in (
            date,
            datetime,
        ):
            raise SystemExit(f"{call.arguments.name} has no date or time called {name}")
        query_kwargs[name] = parameters[name].annotation.fromisoformat(raw_value)
    if call.arguments.keep_in:
        if "output" not in parameters:
            raise SystemExit(
                f"{call.arguments.name} stores nothing to keep; use --save-to for its result"
            )
        query_kwargs["output"] = call.arguments.keep_in
    return query_fn(call.spark, call.arguments.source, **query_kwargs)


@command("statement", "--source", "--save-to", "--explain")
def sql(call: Call) -> DataFrame:
    """Run Spark SQL on a folder of Parquet tables, such as a log or a warehouse."""
    return run_sql(call.spark, call.arguments.source, call.arguments.statement)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="querywake", description="Search-log analytics on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler, save_to=None, explain=False)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("querywake").setLevel(logging.INFO)

    call = Call(arguments, spark)
    if (result_df := arguments.command(call)) is not None:
        _output_result(result_df, arguments)
    return call.exit_code


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.explain:
        result_df.explain("formatted")
    elif arguments.save_to:
        result_df.write.parquet(arguments.save_to)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=80)
