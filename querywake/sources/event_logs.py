"""Derive statement statistics from Spark event logs, so that the slow-statement report can cover Spark itself."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.functions.keys import surrogate_key
from querywake.schemas import LONG, STATEMENT_STATS, STRING, build_schema

_EVENT_SCHEMA = build_schema(
    Event=STRING, executionId=LONG, rootExecutionId=LONG, description=STRING, time=LONG
)
_SQL_START_EVENT = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
_SQL_END_EVENT = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"

# An application logs to a single file, or to a folder of rolling log files that match this pattern.
_ROLLING_LOG_PATTERN = r"/events_\d+_[^/]*$"


def read_statement_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build a ``statement_stats`` table from the event logs in ``folder``, the applications' ``spark.eventLog.dir``.

    Executions with the same description count as calls of one statement. Unfinished executions are excluded, as are
    nested ones, whose time would be double-counted. The logs do not record how many rows a statement returned.
    """
    events_df = spark.read.option("recursiveFileLookup", True).json(
        folder, _EVENT_SCHEMA
    )
    application_path = F.regexp_replace(
        F.col("_metadata.file_path"), _ROLLING_LOG_PATTERN, ""
    )

    def get_event_time(event_type: str) -> Column:
        return F.max(F.when(F.col("Event") == event_type, F.col("time")))

    executions_df = (
        events_df.filter(F.col("Event").isin(_SQL_START_EVENT, _SQL_END_EVENT))
        .groupBy(application_path.alias("application"), "executionId")
        .agg(
            F.max("description").alias("query"),
            F.coalesce(F.max("rootExecutionId"), "executionId").alias("root"),
            (get_event_time(_SQL_END_EVENT) - get_event_time(_SQL_START_EVENT)).alias(
                "duration_ms"
            ),
        )
    )
    return (
        executions_df.filter(
            F.col("duration_ms").isNotNull() & (F.col("root") == F.col("executionId"))
        )
        .groupBy("query")
        .agg(F.count("*").alias("calls"), F.sum("duration_ms").alias("total_exec_time"))
        .withColumn("statement_id", surrogate_key("query"))
        .to(STATEMENT_STATS)
    )
