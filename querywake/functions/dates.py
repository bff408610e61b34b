"""Date and time arithmetic in UTC, independent of the Spark session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from querywake.functions.columns import ColumnOrName

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def as_utc(value: datetime | date) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: datetime | date) -> Column:
    """Return a timestamp literal, interpreting ``value`` as in :func:`as_utc`."""
    return F.lit(as_utc(value))


def time_bucket(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the number of complete intervals between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / interval.total_seconds())


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of the date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * int(DAY.total_seconds()))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
