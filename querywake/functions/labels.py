"""Display labels for dashboard metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from querywake.functions.arithmetic import ratio
from querywake.functions.columns import ColumnOrName, as_column


def count_label(count: ColumnOrName) -> Column:
    """Format a count like ``999`` below one thousand, and like ``1.2K`` otherwise."""
    count = as_column(count)
    thousands = F.concat(ratio(count, F.lit(1000), 1).cast("string"), F.lit("K"))
    return F.when(count < 1000, count.cast("string")).otherwise(thousands)


def percent_label(percentage: ColumnOrName) -> Column:
    """Format a percentage like ``4.9%``, or like ``64%`` for a whole number."""
    return F.concat(
        F.regexp_replace(as_column(percentage).cast("string"), r"\.0+$", ""), F.lit("%")
    )


def day_label(day: ColumnOrName) -> Column:
    """Format a date as month and day without leading zeros, e.g. ``2/9``."""
    return F.concat(
        F.month(day).cast("string"), F.lit("/"), F.dayofmonth(day).cast("string")
    )


def position_label(rank: ColumnOrName) -> Column:
    return F.concat(F.lit("#"), as_column(rank).cast("string"))


def depth_label(depth: ColumnOrName) -> Column:
    """Format a query count as ``1 query``, ``2 queries`` and so on."""
    depth = as_column(depth)
    return F.concat(
        depth.cast("string"), F.when(depth == 1, " query").otherwise(" queries")
    )


def fill_empty_text(text: ColumnOrName, placeholder: str) -> Column:
    """Replace null or empty text with ``placeholder``."""
    return F.coalesce(F.nullif(as_column(text), F.lit("")), F.lit(placeholder))
