"""Daily time series: date spines, gap filling and rolling windows."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querywake.functions.columns import ColumnOrName, as_column
from querywake.operators.generic.joins import lookup_join


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per date from ``start`` to ``end``; none if ``end`` is earlier or either is null."""
    start, end = as_column(start), as_column(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def date_spine(
    spark: SparkSession, start: date, end: date, date_col: str = "day"
) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, inclusive."""
    return spark.range(1).select(
        explode_date_range(F.lit(start), F.lit(end)).alias(date_col)
    )


def date_spine_per_group(
    daily_df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``by`` group and date, covering the full date range of ``daily_df``."""
    if by:
        min_date, max_date = (
            daily_df.agg(agg_func(date_col)).scalar() for agg_func in (F.min, F.max)
        )
        bounds = (
            daily_df.select(*by)
            .distinct()
            .withColumns({"_first": min_date, "_last": max_date})
        )
    else:
        bounds = daily_df.agg(
            F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
        )
    return bounds.select(*by, explode_date_range("_first", "_last").alias(date_col))


def fill_missing_days(
    daily_df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill date gaps so that every ``by`` group covers the full date range, with 0 for missing counts."""
    count_cols = [name for name in daily_df.columns if name not in (*by, date_col)]
    return lookup_join(
        date_spine_per_group(daily_df, date_col, by), daily_df, [*by, date_col], "left"
    ).fillna(0, count_cols)


def rolling_metric(
    value: ColumnOrName,
    date_col: str,
    days: int,
    agg_func: Callable[[Column], Column] = F.sum,
    by: Sequence[str] = (),
    include_current: bool = True,
) -> Column:
    """Apply ``agg_func`` to ``value`` over ``days`` calendar days, ending on the row's date or the day before.

    Intended for series with one row per date and ``by`` group, so partition size is bounded by the number of dates.
    """
    end_offset = 0 if include_current else -1
    window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(end_offset - days + 1, end_offset)
    )
    return agg_func(as_column(value)).over(window)


def rolling_distinct_count(
    df: DataFrame,
    id_col: str,
    date_col: str,
    windows: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact distinct counts of ``id_col`` over rolling ``windows``, a map of output name to length in days.

    Returns a row for each date whose longest window is non-empty, including dates after the last input row. Each
    occurrence of an id counts on every following date until that id's next occurrence, which avoids double
    counting. Occurrences are aggregated before being exploded over dates, so input rows are never multiplied by the
    window length.
    """
    max_window_days = max(windows.values())
    next_seen_date = F.lead(date_col).over(
        Window.partitionBy(*by, id_col).orderBy(date_col)
    )
    occurrences = (
        df.select(*by, id_col, date_col)
        .distinct()
        .withColumn(
            "_lasts",
            F.least(F.datediff(next_seen_date, date_col), F.lit(max_window_days)),
        )
        .groupBy(*by, date_col, "_lasts")
        .agg(F.count("*").alias("_members"))
    )
    count_exprs = (
        F.sum(F.when(F.col("_age") < days, F.col("_members")).otherwise(0)).alias(name)
        for name, days in windows.items()
    )
    return (
        occurrences.withColumn(
            "_age", F.explode(F.sequence(F.lit(0), F.col("_lasts") - 1))
        )
        .groupBy(*by, F.date_add(date_col, F.col("_age")).alias(date_col))
        .agg(*count_exprs)
    )
