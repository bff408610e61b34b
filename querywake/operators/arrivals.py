"""Metrics on late-arriving data, which determine the lookback window that each incremental run must reprocess."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.dates import utc_date
from querywake.schemas import EVENT_TIME_COLUMNS
from querywake.sources.inputs import Tables


def arrival_delays(tables: Tables) -> DataFrame:
    """Count total, late and early rows per event table and arrival date.

    ``late_rows`` have an event date before the arrival date; ``early_rows`` have one after it, due to clock skew.
    ``event_dates`` is the number of distinct event dates received that day. Redelivered rows are not deduplicated.
    """
    delay_dfs = (
        tables[name].select(
            F.lit(name).alias("table_name"),
            utc_date("received_at").alias("received_date"),
            F.datediff(utc_date("received_at"), utc_date(event_time_col)).alias(
                "days_late"
            ),
        )
        for name, event_time_col in EVENT_TIME_COLUMNS.items()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        reduce(DataFrame.unionByName, delay_dfs)
        .groupBy("table_name", "received_date", "days_late")
        .count()
        .groupBy("table_name", "received_date")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(F.col("days_late") > 0).alias("late_rows"),
            count_rows_where(F.col("days_late") < 0).alias("early_rows"),
            F.count("days_late").alias("event_dates"),
            F.max("days_late").alias("max_days_late"),
        )
    )
