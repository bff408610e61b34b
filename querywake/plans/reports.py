"""Compute and write the eight search behaviour reports."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from querywake.concurrency import run_concurrently
from querywake.operators.audience import cohort_retention
from querywake.operators.click_through import ctr_by_query
from querywake.operators.clicks import dwell_distribution
from querywake.operators.generic.shapes import cast_to_simple_types
from querywake.operators.positions import position_bias
from querywake.operators.reformulations import reformulation_chains
from querywake.operators.sessions import session_funnel
from querywake.operators.volume import top_queries
from querywake.operators.zero_results import zero_result_daily
from querywake.schemas import LOG_SCHEMAS
from querywake.session import named_step
from querywake.sources.inputs import Tables
from querywake.sources.tables import write_result_table

REPORTS: dict[str, Callable[[Tables, datetime], DataFrame]] = {
    "ctr_by_query": lambda log, _: ctr_by_query(log.queries, log.click_events),
    "zero_result_daily": lambda log, _: zero_result_daily(log.queries),
    "reformulation_chains": lambda log, _: reformulation_chains(log.queries),
    "session_funnel": lambda log, _: session_funnel(
        log.sessions, log.queries, log.click_events
    ),
    "top_queries": lambda log, as_of: top_queries(log.queries, as_of),
    "position_bias": lambda log, _: position_bias(log.search_results, log.click_events),
    "cohort_retention": lambda log, _: cohort_retention(log.users, log.queries),
    "dwell_distribution": lambda log, _: dwell_distribution(log.click_events),
}


def write_reports(log: Tables, folder: str, as_of: datetime) -> dict[str, DataFrame]:
    """Write each report to ``<folder>/<report>.parquet``, overwriting existing output, and return the written tables.

    All reports read the same snapshot of the log, so they stay consistent while new data is appended.
    """
    log = log.snapshot(*LOG_SCHEMAS)

    def write_report(name: str) -> DataFrame:
        with named_step(log.queries.sparkSession, f"Computing {name}"):
            return write_result_table(
                cast_to_simple_types(REPORTS[name](log, as_of)), folder, name
            )

    return dict(
        zip(
            REPORTS,
            run_concurrently(partial(write_report, name) for name in REPORTS),
            strict=True,
        )
    )
