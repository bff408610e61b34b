"""Profile every column of a table in a single scan, using sketches to avoid shuffling raw values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from querywake.operators.sketches import MERGE_TASKS, build_hll_sketch
from querywake.schemas import STRING

# With this many counters, the count error of a Misra-Gries sketch is below 0.35% of the row count.
_FREQUENT_ITEM_COUNTERS = 1000


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column of each table, including empty tables.

    ``row_count``, ``null_count`` and, for strings, ``avg_length`` are exact. ``approx_distinct`` estimates the
    cardinality. ``approx_top_count`` estimates the row count of the most frequent value, which reveals hot keys.
    """
    return reduce(
        DataFrame.unionByName,
        (_profile_table(table_name, df) for table_name, df in tables.items()),
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    num_counters = F.lit(_FREQUENT_ITEM_COUNTERS)
    unpivoted = df.select(
        (F.spark_partition_id() % MERGE_TASKS).alias("merger"),
        F.posexplode(F.array(*map(_build_cell_struct, df.schema))).alias(
            "place", "cell"
        ),
    ).select("merger", "place", "cell.*")
    partial_stats = unpivoted.groupBy("place", "merger").agg(
        F.count("*").alias("cells"),
        F.count("value").alias("filled"),
        F.sum("length").alias("length"),
        build_hll_sketch("value").alias("distinct"),
        F.call_function("approx_top_k_accumulate", F.col("value"), num_counters).alias(
            "frequent"
        ),
    )
    merged_stats = partial_stats.groupBy("place").agg(
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("cells", "filled", "length")
        ),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct"),
        F.call_function("approx_top_k_combine", F.col("frequent"), num_counters).alias(
            "frequent"
        ),
    )
    # The sketch counts null as a value, so fetch the top two to find the most frequent non-null value.
    top_items = F.call_function("approx_top_k_estimate", F.col("frequent"), F.lit(2))
    top_count = F.get(F.filter(top_items, lambda entry: entry["item"].isNotNull()), 0)[
        "count"
    ]

    indexed_names = F.posexplode(F.lit(df.columns)).alias("place", "column_name")
    column_names = df.sparkSession.range(0, 1, numPartitions=1).select(indexed_names)
    return column_names.join(
        merged_stats.withColumn("top_count", top_count), "place", "left"
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.zeroifnull("cells").alias("row_count"),
        F.zeroifnull(F.col("cells") - F.col("filled")).alias("null_count"),
        F.zeroifnull("distinct").alias("approx_distinct"),
        F.greatest("top_count", F.least(F.zeroifnull("filled"), F.lit(1))).alias(
            "approx_top_count"
        ),
        F.try_divide("length", "filled").alias("avg_length"),
    )


def _build_cell_struct(field: StructField) -> Column:
    value = F.col(field.name)
    length = F.length(value) if field.dataType == STRING else F.lit(None).cast("int")
    return F.struct(
        F.when(value.isNotNull(), F.xxhash64(value)).alias("value"),
        length.alias("length"),
    )
