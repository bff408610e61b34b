"""Top-k selection and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querywake.functions.columns import ColumnOrName
from querywake.sources.scratch import materialize


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column ``place``.

    No task receives a whole group, since Spark applies the group limit to each input partition before the shuffle.
    That still leaves ``k`` rows per input partition; for hundreds of rows per group use :func:`top_in_two_stages`.
    """
    return _top_k_per_group(rows, group, order, k, place)


def top_in_two_stages(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    place: str = "place",
    heats: int = 256,
) -> DataFrame:
    """Compute :func:`top_per_group` for any ``k``: take the top ``k`` in each of ``heats`` salt buckets, then overall.

    The final stage receives at most ``heats * k`` rows per group, regardless of the number of input partitions.
    """
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(heats))
    return _top_k_per_group(
        _top_k_per_group(rows, [*group, salt], order, k, place).drop(place),
        group,
        order,
        k,
        place,
    )


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_per_group(rows, group, order, 1, "_place").drop("_place")


def _top_k_per_group(
    rows: DataFrame,
    group: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    k: int,
    place: str,
) -> DataFrame:
    ranked_df = rows.withColumn(
        place, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked_df.filter(F.col(place) <= k)


def top_k_with_rank(
    rows: DataFrame, metric_col: str, tie_breaker: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col``, descending, with their rank in ``rank_col``. Ties share a rank.

    Ranking after the limit gives the same ranks as ranking before it, and moves only ``k`` rows to a single task.
    """
    order = [F.desc(metric_col), F.asc(tie_breaker)]
    top_df = rows.orderBy(*order).limit(k)
    return top_df.withColumn(
        rank_col, F.rank().over(Window.orderBy(F.desc(metric_col)))
    ).orderBy(*order)


def with_group_position(
    rows: DataFrame, group: str, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the order columns of the ``previous`` row.

    ``group`` must not be null, and ``order`` must be unique within a group. A window per group would sort
    a skewed group in a single task. Instead, the rows are range-partitioned evenly, materialized, and numbered
    per partition; a group that spans partitions is then offset by its row count in the earlier ones.
    """
    sort_key = [group, *order]
    range_df = (
        rows.repartitionByRange(num_partitions, *sort_key)
        if num_partitions
        else rows.repartitionByRange(*sort_key)
    )
    partitioned_df = materialize(range_df.withColumn("_slice", F.spark_partition_id()))

    # Only a partition's first and last group can span a boundary, so both broadcasts have at most two rows for it.
    boundary_groups = partitioned_df.groupBy("_slice").agg(
        F.array(F.min(group), F.max(group)).alias("_ends")
    )
    boundary_groups = boundary_groups.select("_slice", F.explode("_ends").alias(group))
    cross_partition_window = Window.partitionBy(group).orderBy("_slice")
    offsets_df = (
        partitioned_df.join(
            F.broadcast(boundary_groups), [group, "_slice"], "left_semi"
        )
        .groupBy(group, "_slice")
        .agg(F.count("*").alias("_rows"), F.max(F.struct(*order)).alias("_last"))
        .select(
            group,
            "_slice",
            (F.sum("_rows").over(cross_partition_window) - F.col("_rows")).alias(
                "_rows_before"
            ),
            F.lag("_last").over(cross_partition_window).alias("_last_before"),
        )
    )

    local_window = Window.partitionBy(group, "_slice").orderBy(*order)
    return partitioned_df.join(
        F.broadcast(offsets_df), [group, "_slice"], "left"
    ).select(
        *rows.columns,
        (
            F.row_number().over(local_window) + F.coalesce("_rows_before", F.lit(0))
        ).alias("position"),
        F.coalesce(F.lag(F.struct(*order)).over(local_window), "_last_before").alias(
            "previous"
        ),
    )
