"""Run ad hoc SQL queries against Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from querywake.sources.filesystem import FileSystem
from querywake.sources.inputs import table_path


def run_sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement, exposing each ``<name>.parquet`` in ``folder`` as the temporary view ``name``.

    Only tables named in the statement are registered, because file listing is expensive for large tables.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    for entry in FileSystem(spark).names_in(folder):
        table_name = entry.removesuffix(".parquet")
        if table_name != entry and table_name.lower() in tokens:
            spark.read.parquet(table_path(folder, table_name)).createOrReplaceTempView(
                table_name
            )
    return spark.sql(statement)
