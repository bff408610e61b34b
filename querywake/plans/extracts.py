"""Query log extracts optimized for specific access patterns, as a substitute for database indexes."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.outcomes import has_zero_results, has_results
from querywake.plans import specs
from querywake.sources.csv_files import read_csv, write_csv
from querywake.sources.filesystem import join_path
from querywake.sources.tables import write_result_table
from querywake.sources.warehouse import Warehouse

CSV_COLUMNS = (
    "query_id",
    "query_text",
    "query_category",
    "submitted_at",
    "is_reformulation",
    "result_count",
)


def write_queries_by_day(queries: DataFrame, warehouse: Warehouse) -> None:
    """Write the queries partitioned by date and clustered by query text, to speed up lookups on either."""
    warehouse.table(replace(specs.QUERIES, clustered=True)).replace(queries)


def describe_query_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct text count and min/max text and timestamp for each date partition."""
    text_col = "query_text_normalized"
    return (
        warehouse.table(specs.QUERIES)
        .read_with_partitions()
        .groupBy("query_date", text_col)
        .agg(
            F.count("*").alias("row_count"),
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
        )
        .groupBy("query_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("distinct_texts"),
            F.min(text_col).alias("first_text"),
            F.max(text_col).alias("last_text"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def store_ctr_extract(queries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the CTR reporting columns for queries with results, sorted newest first within each file.

    The log is already roughly time-ordered, so filters on recent rows can skip most files without a global sort.
    """
    queries_with_results = queries.filter(has_results())
    extract = queries_with_results.select(
        "submitted_at", "result_count", "query_text_normalized", "query_id"
    )
    return write_result_table(
        extract.sortWithinPartitions(F.desc("submitted_at")),
        warehouse.root,
        "ctr_extract",
    )


def store_zero_result_extract(queries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the monitoring extract of zero-result queries, newest first.

    These rows are rare, so a global sort compacts them into a few files. Adding ``query_id`` to the sort key
    prevents skew when many rows share a timestamp, for example because of a stuck clock.
    """
    zero_result_queries = queries.filter(has_zero_results()).orderBy(
        F.desc("submitted_at"), F.desc("query_id")
    )
    return write_result_table(
        zero_result_queries.select("submitted_at", "session_id", "user_id"),
        warehouse.root,
        "zero_result_extract",
    )


def export_queries_csv(queries: DataFrame, folder: str) -> DataFrame:
    """Export the query log to ``<folder>/query_export`` as CSV files and read them back with the same schema."""
    export_df = queries.select(*CSV_COLUMNS)
    path = join_path(folder, "query_export")
    write_csv(export_df, path)
    return read_csv(queries.sparkSession, path, export_df.schema)
