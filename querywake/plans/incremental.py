"""Incrementally refresh the daily summary by recomputing only the dates affected by new rows.

Distinct counts and percentiles are not additive, so each affected date is recomputed in full. Watermarks use arrival
time, so late-arriving rows are picked up like any other. They are tracked per table, so one table may lag the other.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.dates import timestamp_literal
from querywake.operators.generic.id_ranges import filter_by_keys
from querywake.operators.marts import daily_summary
from querywake.operators.periods import filter_by_dates
from querywake.plans import marts, specs
from querywake.plans.stale_dates import mark_fresh, stale_dates
from querywake.sources.filesystem import FileSystem
from querywake.sources.inputs import Tables
from querywake.sources.scratch import temporary_table
from querywake.sources.warehouse import Warehouse

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_TRACKED_TABLES = ("queries", "click_events")


def refresh_daily_summary(
    log: Tables, warehouse: Warehouse, until: datetime | None = None
) -> list[date]:
    """Process the queries and clicks received since the last run and before ``until``; return the refreshed dates.

    Dates changed by a feed merge are also recomputed. By default there is no upper bound. While ingestion is still
    running, pass an ``until`` that is safely in the past. Watermarks are committed last, so the next run reprocesses
    the rows of a failed run.
    """
    corrected_dates = stale_dates(warehouse, specs.DAILY_SUMMARY)
    log = log.received_before(until) if until else log
    watermarks = {name: read_watermark(warehouse, name) for name in _TRACKED_TABLES}
    new_rows = {
        name: (
            log[name].filter(F.col("received_at") >= timestamp_literal(watermark))
            if watermark
            else log[name]
        )
        for name, watermark in watermarks.items()
    }
    next_watermarks = _compute_next_watermarks(new_rows)

    if watermarks["queries"] is None:
        with temporary_table(daily_summary(marts.stage(log))) as summary:
            dates = _collect_distinct_dates(summary, "summary_date")
            warehouse.table(specs.DAILY_SUMMARY).upsert(summary, are_stored=True)
        streamed_partitions = warehouse.batch_log(specs.STREAMED_QUERIES).partitions()
        recompute_summary_dates(
            log,
            warehouse,
            dates.intersection(map(date.fromisoformat, streamed_partitions))
            | (corrected_dates - dates),
        )
    else:
        dates = (
            _find_affected_dates(log, *new_rows.values()) if next_watermarks else set()
        )
        recompute_summary_dates(log, warehouse, dates | corrected_dates)

    for name, watermark in next_watermarks.items():
        FileSystem(warehouse.spark).write_line(
            _get_watermark_path(warehouse, name), watermark.isoformat()
        )
    mark_fresh(warehouse, specs.DAILY_SUMMARY, corrected_dates)
    return sorted(dates | corrected_dates)


def recompute_summary_dates(
    log: Tables, warehouse: Warehouse, dates: Collection[date]
) -> None:
    """Recompute the summary for ``dates``, deleting the row of any date that no longer has queries.

    The input is the queries in ``log`` plus any that have only arrived through the summary stream so far. The streaming
    and incremental jobs both write through this function, so neither can overwrite a date with partial data.
    """
    if not dates:
        return
    logged_queries = filter_by_dates(log.queries, dates).select(
        *specs.QUERIES.schema.names
    )
    streamed_queries = (
        warehouse.batch_log(specs.STREAMED_QUERIES)
        .read(dates)
        .dropDuplicates(["query_id"])
    )
    queries = logged_queries.unionByName(
        streamed_queries.join(logged_queries, "query_id", "left_anti")
    )
    marts.overwrite_dates(
        warehouse.table(specs.DAILY_SUMMARY),
        daily_summary(marts.stage_query_subset(log, queries)),
        dates,
    )


def read_watermark(warehouse: Warehouse, table_name: str) -> datetime | None:
    """Return the arrival time before which all of the table's rows are processed, or ``None`` if none are yet."""
    fs = FileSystem(warehouse.spark)
    path = _get_watermark_path(warehouse, table_name)
    return datetime.fromisoformat(fs.first_line(path)) if fs.exists(path) else None


def _get_watermark_path(warehouse: Warehouse, table_name: str) -> str:
    return warehouse.progress_path(f"{specs.DAILY_SUMMARY.name}.{table_name}")


def _compute_next_watermarks(tables: dict[str, DataFrame]) -> dict[str, datetime]:
    arrival_times = (
        df.select(F.lit(name).alias("name"), "received_at")
        for name, df in tables.items()
    )
    max_arrival_times = (
        reduce(DataFrame.union, arrival_times)
        .groupBy("name")
        .agg(F.unix_micros(F.max("received_at")))
        .dropna()
    )
    return {
        name: _EPOCH + timedelta(microseconds=micros + 1)
        for name, micros in max_arrival_times.collect()
    }


def _find_affected_dates(
    log: Tables, new_queries: DataFrame, new_clicks: DataFrame
) -> set[date]:
    """Return the dates of staged queries that are new or have a new click."""
    affected_queries = new_queries.unionByName(
        filter_by_keys(log.queries, new_clicks, "query_id")
    )
    return _collect_distinct_dates(
        marts.stage_query_subset(log, affected_queries), "query_date"
    )


def _collect_distinct_dates(df: DataFrame, date_col: str) -> set[date]:
    return {day for (day,) in df.select(date_col).distinct().collect()}
