"""Small helpers for building conditional columns."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_null(*columns: ColumnOrName) -> Column:
    return reduce(or_, (F.isnull(column) for column in columns))


def first_match(
    cases: Iterable[tuple[object, Column]], otherwise: object = None
) -> Column:
    """Return the value of the first ``(value, condition)`` pair whose condition is true."""
    return F.coalesce(
        *(F.when(condition, F.lit(value)) for value, condition in cases),
        F.lit(otherwise)
    )
