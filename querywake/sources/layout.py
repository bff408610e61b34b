"""Table specifications: schemas, keys and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from querywake.functions.dates import utc_date, utc_month
from querywake.schemas import DATE, INT


@dataclass(frozen=True)
class Partitioning:
    """A partition column called ``name``, derived from the non-null column ``source``.

    The number of partitions is bounded by the date range or by a constant, never by the number of rows.
    """

    name: str
    data_type: DataType
    source: str
    derive: Callable[[str], Column]

    def value(self) -> Column:
        return self.derive(self.source)


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table. ``keys`` is its primary key, and ``sort_by`` orders the rows within each file.

    A ``clustered`` table is also range-partitioned into files by those columns, so that lookups can skip most files.
    For a table stored as a changelog, ``combine`` reduces any set of changes to the smallest equivalent set.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    clustered: bool = False
    combine: Callable[[DataFrame], DataFrame] | None = None


def partition_by_date(column: str) -> Partitioning:
    """Partition by the value of a date column."""
    return Partitioning(column, DATE, column, F.col)


def partition_by_date_month(column: str, name: str) -> Partitioning:
    return Partitioning(name, DATE, column, lambda date_col: F.trunc(date_col, "month"))


def partition_by_timestamp_day(column: str, name: str) -> Partitioning:
    return Partitioning(name, DATE, column, utc_date)


def partition_by_timestamp_month(column: str, name: str) -> Partitioning:
    return Partitioning(name, DATE, column, utc_month)


def partition_by_id_range(
    column: str, name: str, range_bits: int = 26, num_buckets: int = 1024
) -> Partitioning:
    """Assign ranges of ``2 ** range_bits`` consecutive ids round-robin to a fixed number of buckets.

    When ids increase over time, a batch of new rows lands in few buckets, so little data has to be rewritten.
    """

    def compute_bucket(id_col: str) -> Column:
        return F.pmod(F.shiftright(id_col, range_bits), F.lit(num_buckets)).cast("int")

    return Partitioning(name, INT, column, compute_bucket)
