"""Hash-based surrogate keys that tasks can compute independently, without a shared counter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from querywake.functions.columns import ColumnOrName


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return a deterministic, non-null 64-bit hash of the columns.

    Spark's hash skips nulls, which would make ``(null, 'a')`` and ``('a', null)`` collide, so each value
    is prefixed with a null flag.
    """
    return F.xxhash64(
        *(part for column in columns for part in (F.isnull(column), column))
    )
