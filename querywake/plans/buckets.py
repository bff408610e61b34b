"""Write a copy of the log tables bucketed by primary key, as a substitute for database indexes.

When a table is joined on its bucket key, only the referencing side is shuffled, so one shuffle at write time saves one
in every report. Primary keys are unique, so bucket sizes are even regardless of skew in the log. Hot keys are recorded
in each table's column metadata, because Spark cannot split skewed partitions in a join with a bucketed table.
"""

from functools import partial

from pyspark.sql import functions as F

from querywake.concurrency import run_concurrently
from querywake.operators.clicks import deduplicate_clicks
from querywake.operators.generic.joins import BUCKET_KEY, HOT_KEYS
from querywake.operators.quality import LOG_FOREIGN_KEYS
from querywake.schemas import LOG_SCHEMAS, get_id_column
from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.inputs import Tables, catalog_tables
from querywake.sources.warehouse import Warehouse

# Number of most frequent values recorded per foreign key. A value beyond this limit covers at most 0.1% of the rows.
MAX_HOT_VALUES_PER_KEY = 1000
_MIN_HOT_ROWS = 100


def write_bucketed_log(
    log: Tables, warehouse: Warehouse, database: str, num_buckets: int | None = None
) -> Tables:
    """Write the five log tables to ``database`` as bucketed tables, with clicks deduplicated, and return them.

    Spark stores bucketing metadata in the catalog, so other applications need a shared metastore to benefit.
    ``num_buckets`` defaults to the number of shuffle partitions.
    """
    spark = warehouse.spark
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database_path = FileSystem(spark).full_name(join_path(warehouse.root, "bucketed"))
    log = log.replacing(click_events=deduplicate_clicks(log.click_events)).snapshot(
        *LOG_SCHEMAS
    )

    def write_table(name: str) -> None:
        bucket_key = get_id_column(name)
        df = log[name].withMetadata(
            bucket_key, {BUCKET_KEY: bucket_key, HOT_KEYS: _find_hot_keys(log, name)}
        )
        # Repartition by the bucket key to write one file per bucket instead of one per task and bucket.
        writer = (
            df.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        writer.saveAsTable(
            f"{database}.{name}",
            "parquet",
            "overwrite",
            path=join_path(database_path, name),
        )

    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [database, database_path],
    )
    run_concurrently(partial(write_table, name) for name in LOG_SCHEMAS)
    return catalog_tables(spark, database)


def _find_hot_keys(log: Tables, table_name: str) -> list[int]:
    hot_keys = set()
    for foreign_key in (fk for fk in LOG_FOREIGN_KEYS if fk.parent == table_name):
        counts = (
            log[foreign_key.table]
            .groupBy(foreign_key.column)
            .count()
            .dropna()
            .filter(F.col("count") >= _MIN_HOT_ROWS)
        )
        hot_keys.update(
            value
            for value, _ in counts.orderBy(F.desc("count")).head(MAX_HOT_VALUES_PER_KEY)
        )
    return sorted(hot_keys)
