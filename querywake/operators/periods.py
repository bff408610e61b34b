"""Time range filters for queries that support predicate pushdown and partition pruning."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.dates import DAY, as_utc, timestamp_literal, utc_date
from querywake.schemas import DATE_PARTITION


def filter_by_time_range(
    queries: DataFrame,
    start: datetime | date | None,
    end: datetime | date | None = None,
) -> DataFrame:
    """Return the queries submitted at or after ``start`` and before ``end``. Either bound may be ``None``.

    Timestamps are compared with literals, so Parquet statistics apply. Date-partitioned tables, as in a
    warehouse, also get partition pruning; a one-day margin keeps it correct for partition dates in any time zone.
    """
    is_partitioned = DATE_PARTITION in queries.columns
    if start is not None:
        queries = queries.filter(F.col("submitted_at") >= timestamp_literal(start))
        if is_partitioned:
            queries = queries.filter(
                F.col(DATE_PARTITION) >= as_utc(start).date() - DAY
            )
    if end is not None:
        queries = queries.filter(F.col("submitted_at") < timestamp_literal(end))
        if is_partitioned:
            queries = queries.filter(F.col(DATE_PARTITION) <= as_utc(end).date() + DAY)
    return queries


def filter_by_dates(queries: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the queries submitted on any of ``dates``, pruning date partitions more than a day from all of them."""
    if not dates:
        return queries.limit(0)
    if DATE_PARTITION in queries.columns:
        partition_dates = {day + offset * DAY for day in dates for offset in (-1, 0, 1)}
        queries = queries.filter(F.col(DATE_PARTITION).isin(sorted(partition_dates)))
    return filter_by_time_range(queries, min(dates), max(dates) + DAY).filter(
        utc_date("submitted_at").isin(sorted(dates))
    )


def filter_last_n_days(
    queries: DataFrame, as_of: datetime, days: int, until: datetime | None = None
) -> DataFrame:
    """Return the queries submitted no earlier than ``days`` days before ``as_of``.

    Queries after ``as_of`` are included to tolerate clock skew. For historical reports, pass ``until`` as an
    exclusive upper bound.
    """
    return filter_by_time_range(queries, as_utc(as_of) - days * DAY, until)
