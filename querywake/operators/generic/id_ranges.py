"""Id range predicates for data skipping on large tables.

Ids are sequential, so the ids of recent rows fall into a few ranges. As literals, those ranges are pushed down to the
scan, which can skip files if the table is sorted by that id. Results do not depend on the table's layout or size.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from querywake.operators.generic.joins import lookup_join

# Allow several ranges so that an outlier id does not force a scan of everything between it and the other ids.
MAX_RANGES = 8

# Ids are binned on a log scale, which maps all 64-bit integers to about 4,000 groups.
_GROUPS_PER_DOUBLING = 32


def build_id_range_filters(keys_df: DataFrame, *keys: str) -> dict[str, Column]:
    """Build a range predicate per integer column in ``keys``, covering its values in ``keys_df``. Runs one job."""
    value = F.col("value")
    log_bin = F.floor(
        F.signum(value) * F.log2(F.abs(value.cast("double")) + 1) * _GROUPS_PER_DOUBLING
    )
    key_values = keys_df.select(
        F.posexplode(F.array(*keys)).alias("key_no", "value")
    ).dropna()
    ranges = (
        key_values.groupBy("key_no", log_bin).agg(F.min(value), F.max(value)).collect()
    )
    return {
        key: _build_range_predicate(
            key,
            sorted(
                (low, high) for key_no, _, low, high in ranges if key_no == key_index
            ),
        )
        for key_index, key in enumerate(keys)
    }


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` occurs in ``keys_df``. Integer keys also enable data skipping."""
    if isinstance(df.schema[key].dataType, IntegralType):
        df = df.filter(build_id_range_filters(keys_df, key)[key])
    return lookup_join(df, keys_df.select(key).dropna().distinct(), key, "left_semi")


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate from sorted ranges, merged into at most ``MAX_RANGES`` by splitting at the widest gaps."""
    if not ranges:
        return F.lit(False)
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(gap_indices[: MAX_RANGES - 1]), len(ranges)]
    return reduce(
        or_,
        (
            F.col(key).between(ranges[start][0], ranges[stop - 1][1])
            for start, stop in pairwise(split_points)
        ),
    )
