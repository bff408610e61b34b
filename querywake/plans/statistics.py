"""Maintain column statistics for the log tables, to detect unpopulated columns and skewed keys."""

from pyspark.sql import DataFrame

from querywake.operators.profiles import profile_columns
from querywake.plans.specs import COLUMN_STATISTICS
from querywake.sources.inputs import Tables
from querywake.sources.warehouse import Warehouse

PROFILED_TABLES = ("sessions", "queries", "search_results", "click_events")


def refresh_statistics(log: Tables, warehouse: Warehouse) -> DataFrame:
    """Profile the four large log tables, overwrite the stored statistics and return them."""
    table = warehouse.table(COLUMN_STATISTICS)
    table.replace(
        profile_columns({name: log[name] for name in PROFILED_TABLES}).hint("rebalance")
    )
    return table.read()
