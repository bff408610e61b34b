"""Validate raw tables, write the valid rows and quarantine the rest with a rejection reason."""

from pyspark.sql import DataFrame

from querywake.concurrency import run_concurrently
from querywake.operators import cleaning
from querywake.operators.cleaning import filter_rejected_rows, filter_valid_rows
from querywake.operators.feed import parse_numbers
from querywake.plans import specs
from querywake.sources.inputs import Tables
from querywake.sources.layout import TableSpec
from querywake.sources.scratch import materialize
from querywake.sources.warehouse import Warehouse


def write_with_quarantine(
    warehouse: Warehouse, spec: TableSpec, valid_df: DataFrame, rejected_df: DataFrame
) -> None:
    """Overwrite a table with the valid rows and its quarantine table with the rejected rows."""
    writes = [
        lambda: warehouse.table(spec).replace(valid_df),
        lambda: warehouse.quarantine(spec.name, rejected_df),
    ]
    run_concurrently(writes)


def clean_query_feed(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the latest valid event per query, with numbers parsed. Return all distinct events with their status."""
    validated_df = materialize(cleaning.validate_query_feed(source.query_feed))
    write_with_quarantine(
        warehouse,
        specs.CLEAN_QUERY_FEED,
        parse_numbers(filter_valid_rows(validated_df)),
        filter_rejected_rows(validated_df),
    )
    return parse_numbers(validated_df)


def clean_sessions(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the valid, standardized sessions. Return all sessions with their status."""
    validated_df = materialize(
        cleaning.validate_sessions(source.sessions, source.users)
    )
    write_with_quarantine(
        warehouse,
        specs.CLEAN_SESSIONS,
        filter_valid_rows(validated_df),
        filter_rejected_rows(validated_df),
    )
    return validated_df


def clean_click_events(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the valid, deduplicated clicks. Return all distinct clicks with their status."""
    validated_df = materialize(
        cleaning.validate_clicks(
            source.click_events, source.queries, source.search_results
        )
    )
    write_with_quarantine(
        warehouse,
        specs.CLEAN_CLICK_EVENTS,
        filter_valid_rows(validated_df),
        filter_rejected_rows(validated_df),
    )
    return validated_df
