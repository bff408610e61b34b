"""Lookup joins and upserts for large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column metadata keys for a table's bucketing column and for its hot keys (the few values that many rows reference).
BUCKET_KEY = "bucket_key"
HOT_KEYS = "hot_keys"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    Keys match null-safely, as they do in a ``groupBy``. That also keeps the join eligible for AQE skew
    handling: Spark only splits a skewed partition if the join owns the shuffles on both sides and nothing downstream
    relies on their partitioning, whereas a plain equi-join shares its shuffles with aggregations on the same key.
    See ``querywake.session`` for the settings that skew splitting needs on a large cluster.

    A lookup table that is bucketed by the join key is not shuffled, and its hot keys are salted explicitly.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if (
        len(keys) == 1
        and how in ("inner", "left")
        and lookup_df.schema[keys[0]].metadata.get(BUCKET_KEY) == keys[0]
    ):
        return _bucketed_lookup_join(df, lookup_df, keys[0], how)
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def merge(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``: update ``columns`` for matching keys and insert rows with new keys.

    Uses a left join and an anti join rather than a full outer join, so that a small set of updates can
    be applied without shuffling the target.
    """
    keys = list(keys)
    change = F.col("_change")
    changes_df = updates_df.select(*keys, F.struct(*columns).alias("_change"))
    updated_df = target_df.join(changes_df, keys, "left").withColumns(
        {
            name: F.when(change.isNotNull(), change[name]).otherwise(F.col(name))
            for name in columns
        }
    )
    inserts_df = updates_df.join(target_df.select(*keys), keys, "left_anti")
    return updated_df.select(*target_df.columns).unionByName(inserts_df)


def _bucketed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join to a bucketed table. Hot-key rows are salted across buckets and matched via a broadcast of those keys."""
    hot_keys = lookup_df.schema[key].metadata[HOT_KEYS]
    value_cols = [name for name in lookup_df.columns if name != key]
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)

    def prefix_columns(prefix: str, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            F.col(key).alias(f"{prefix}_key"),
            *(F.col(c).alias(f"{prefix}_{c}") for c in value_cols),
        )

    # Salt by the row's ids, plus its partition id to spread exact duplicates. Both are stable across task retries.
    salt = F.xxhash64(
        F.spark_partition_id(),
        *(name for name, dtype in df.dtypes if dtype == "bigint"),
    )
    salted_df = df.withColumn("_route", F.when(is_hot, salt).otherwise(F.col(key)))
    joined_df = salted_df.join(
        prefix_columns("_cold", lookup_df),
        F.col("_route") == F.col("_cold_key"),
        "left",
    ).join(
        F.broadcast(
            prefix_columns("_hot", lookup_df.filter(F.col(key).isin(hot_keys)))
        ),
        F.col(key) == F.col("_hot_key"),
        "left",
    )
    matched_key, *lookup_cols = (
        F.when(is_hot, F.col(f"_hot_{name}"))
        .otherwise(F.col(f"_cold_{name}"))
        .alias(name)
        for name in ["key", *value_cols]
    )
    return (
        joined_df.filter(matched_key.isNotNull()) if how == "inner" else joined_df
    ).select(*df.columns, *lookup_cols)
