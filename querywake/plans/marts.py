"""Build the staging table and update the marts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.dates import DAY
from querywake.operators import marts
from querywake.operators.cleaning import (
    validate_required_columns,
    filter_rejected_rows,
    filter_valid_rows,
)
from querywake.operators.click_through import daily_ctr
from querywake.operators.generic.id_ranges import build_id_range_filters
from querywake.operators.periods import filter_by_time_range, filter_by_dates
from querywake.operators.sketches import daily_user_sketches
from querywake.plans import specs
from querywake.sources.inputs import Tables
from querywake.sources.scratch import temporary_table
from querywake.sources.tables import Table
from querywake.sources.warehouse import Warehouse


def stage(log: Tables, by_date: bool = False) -> DataFrame:
    """Return the staging rows for the full log without writing them."""
    return marts.stage_query_events(
        log.queries, log.sessions, log.users, log.click_events, by_date
    )


def stage_query_subset(
    log: Tables, queries: DataFrame, by_date: bool = False
) -> DataFrame:
    """Return the staging rows for a small subset of queries, such as one day or one batch.

    The click and session scans are pruned to the ID ranges of those queries.
    """
    range_filters = build_id_range_filters(queries, "query_id", "session_id")
    clicks = log.click_events.filter(range_filters["query_id"])
    sessions = log.sessions.filter(range_filters["session_id"])
    return marts.stage_query_events(queries, sessions, log.users, clicks, by_date)


def stage_last_week(log: Tables, run_date: date) -> DataFrame:
    """Return the staging rows needed for the top queries of ``run_date``, without scanning older queries."""
    return stage_query_subset(
        log, filter_by_time_range(log.queries, run_date - marts.TOP_QUERIES_DAYS * DAY)
    )


def rebuild_staging(
    log: Tables,
    warehouse: Warehouse,
    since: date | None = None,
    earlier_dates: Collection[date] = (),
) -> DataFrame:
    """Rebuild the staging table and return its full contents.

    If ``since`` is set, overwrite only the partitions from that date onward and those in ``earlier_dates``.
    """
    table = warehouse.table(specs.STAGED_QUERIES)
    if since is None:
        table.replace(stage(log, by_date=True), are_arranged=True)
    else:
        earlier_dates = [day for day in earlier_dates if day < since]
        queries = filter_by_time_range(log.queries, since).unionByName(
            filter_by_dates(log.queries, earlier_dates)
        )
        recent_dates = [
            day for day in map(date.fromisoformat, table.partitions()) if day >= since
        ]
        staged_df = stage_query_subset(log, queries, by_date=True)
        table.replace_partitions(
            staged_df, covering=[*earlier_dates, *recent_dates], are_arranged=True
        )
    return table.read()


def upsert_daily_summary(
    staged_df: DataFrame, warehouse: Warehouse, stale_dates: Collection[date] = ()
) -> None:
    """Upsert the summary for each date in ``staged_df``, which must contain all rows for those dates.

    ``staged_df`` must also cover ``stale_dates``. A stale date with no remaining queries is deleted from the summary.
    """
    with temporary_table(marts.daily_summary(staged_df)) as summary:
        _upsert_dates(warehouse.table(specs.DAILY_SUMMARY), summary, stale_dates)


def upsert_device_breakdown(
    staged_df: DataFrame,
    warehouse: Warehouse,
    stale_dates: Collection[date] = (),
    replace_where: Column | None = None,
) -> None:
    """Upsert the device breakdown mart, replacing all existing groups for ``stale_dates``.

    Groups with a null device or platform have no valid key and are quarantined. If ``staged_df`` is not the full log,
    ``replace_where`` selects the ``summary_date`` values it covers, and quarantined groups for other dates are kept.
    """
    spec = specs.DEVICE_BREAKDOWN
    with temporary_table(
        validate_required_columns(marts.device_breakdown(staged_df), *spec.keys)
    ) as validated_df:
        warehouse.quarantine_part(
            spec.name,
            filter_rejected_rows(validated_df),
            F.lit(True) if replace_where is None else replace_where,
        )
        _upsert_dates(
            warehouse.table(spec), filter_valid_rows(validated_df), stale_dates
        )


def overwrite_dates(mart: Table, df: DataFrame, dates: Collection[date]) -> None:
    """Replace all of a daily mart's rows for ``dates`` with ``df``."""
    months = {day.replace(day=1) for day in dates}
    retained_df = mart.read(months).filter(~F.col("summary_date").isin(sorted(dates)))
    mart.replace_partitions(
        retained_df.unionByName(df.to(mart.spec.schema)), covering=months
    )


def _upsert_dates(
    mart: Table, materialized_df: DataFrame, stale_dates: Collection[date]
) -> None:
    mart.upsert(materialized_df, are_stored=True)
    if stale_dates:
        overwrite_dates(
            mart,
            materialized_df.filter(F.col("summary_date").isin(sorted(stale_dates))),
            stale_dates,
        )


def upsert_top_queries(
    staged_df: DataFrame, warehouse: Warehouse, run_date: date
) -> None:
    """Upsert the top queries for the week up to ``run_date``."""
    upsert_top_query_rows(marts.top_queries_window(staged_df, run_date), warehouse)


def backfill_top_queries(log: Tables, warehouse: Warehouse) -> None:
    """Upsert the top queries for every past run date, in one job rather than one per date."""
    with temporary_table(stage(log).select(*marts.TOP_QUERIES_INPUT)) as staged_df:
        upsert_top_query_rows(marts.top_queries_history(staged_df), warehouse)


def upsert_top_query_rows(df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert top query rows without updating ``window_end`` or deleting texts that left a window's ranking."""
    spec = specs.TOP_QUERIES
    update_cols = [
        name for name in spec.schema.names if name not in (*spec.keys, "window_end")
    ]
    warehouse.table(spec).upsert(df, update_cols)


def create_daily_ctr(log: Tables, warehouse: Warehouse) -> None:
    """Create the materialized view of click-through rate by date and query text, if it does not exist."""
    warehouse.view(specs.DAILY_CTR).create_if_absent(
        daily_ctr(log.queries, log.click_events)
    )


def refresh_daily_ctr(log: Tables, warehouse: Warehouse) -> None:
    """Refresh the daily CTR materialized view. Readers see the previous version until the refresh completes."""
    warehouse.view(specs.DAILY_CTR).refresh(daily_ctr(log.queries, log.click_events))


def upsert_user_sketches(queries: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a user sketch for each date in ``queries``, which must contain all rows for those dates."""
    warehouse.table(specs.DAILY_USER_SKETCHES).upsert(daily_user_sketches(queries))
