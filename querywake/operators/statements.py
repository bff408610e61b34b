"""Find the warehouse statements with the highest total execution time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.arithmetic import decimal_ratio, safe_divide

SNIPPET_LENGTH = 80

# At this magnitude and above, a double lacks the precision to represent two decimal places.
_MAX_EXACT_MS = 1e15


def slowest_statements(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` statements by total execution time, with a query snippet and the mean time per call."""
    total_ms = F.col("total_exec_time")
    exact_avg_ms = decimal_ratio(total_ms.try_cast("decimal(36,20)"), "calls", 2).cast(
        "double"
    )
    avg_ms = F.when(F.abs(total_ms) < _MAX_EXACT_MS, exact_avg_ms).otherwise(
        F.round(safe_divide(total_ms, "calls"), 2)
    )
    return (
        stats.orderBy(total_ms.desc(), "statement_id")
        .limit(k)
        .select(
            "statement_id",
            F.left("query", F.lit(SNIPPET_LENGTH)).alias("query_snippet"),
            "calls",
            avg_ms.alias("avg_ms"),
            F.round(total_ms).alias("total_ms"),
            "rows",
        )
    )
