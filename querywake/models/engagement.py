"""Click and abandonment prediction from features available at impression time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.outcomes import has_results
from querywake.models.propensity import PropensityModel
from querywake.operators.clicks import with_clicked_flag
from querywake.operators.generic.joins import lookup_join

# Numeric features are centered on a typical value, so a missing value is treated as typical.
_TYPICAL_LATENCY_MS = 200
_TYPICAL_RESULT_COUNT = 7
_TYPICAL_RELEVANCE = 0.7

CLICK_MODEL = PropensityModel(
    label="clicked",
    probability="click_probability",
    features=(
        "position",
        "log_rank",
        "relevance",
        "result_type",
        "query_category",
        "log_latency",
    ),
    entities=("user_id", "domain"),
)

ABANDONMENT_MODEL = PropensityModel(
    label="abandoned",
    probability="abandon_probability",
    features=(
        "log_latency",
        "log_result_count",
        "query_category",
        "device_type",
        "user_type",
        "platform",
    ),
    entities=("user_id", "query_text_normalized"),
)


def build_click_examples(
    queries: DataFrame, results: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return one row per result with a matching query, including ``submitted_at`` and the ``CLICK_MODEL`` columns."""
    query_features = queries.select(
        "query_id", "submitted_at", "user_id", "query_category", _log_latency()
    )
    return lookup_join(
        with_clicked_flag(results, clicks, "result_id"), query_features, "query_id"
    ).withColumns(
        {
            "position": F.col("rank").cast("string"),
            "log_rank": _log_ratio("rank", 1),
            "relevance": F.round((F.col("relevance_score") - _TYPICAL_RELEVANCE) * 40)
            / 4,
        }
    )


def build_abandonment_examples(
    users: DataFrame, sessions: DataFrame, queries: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return one row per query with results, including ``submitted_at`` and the ``ABANDONMENT_MODEL`` columns."""
    examples = with_clicked_flag(queries.filter(has_results()), clicks, "query_id")
    examples = lookup_join(
        examples, sessions.select("session_id", "platform"), "session_id", "left"
    )
    examples = lookup_join(
        examples, users.select("user_id", "device_type", "user_type"), "user_id", "left"
    )
    return examples.select(
        "*",
        (~F.col("clicked")).alias("abandoned"),
        _log_latency(),
        _log_ratio("result_count", _TYPICAL_RESULT_COUNT).alias("log_result_count"),
    )


def _log_latency() -> Column:
    return _log_ratio("response_time_ms", _TYPICAL_LATENCY_MS).alias("log_latency")


def _log_ratio(column: str, baseline: int) -> Column:
    """Return ``log2(column / baseline)`` rounded to the nearest 0.25, or null if the value is not positive."""
    return F.round(F.log2(F.col(column) / baseline) * 4) / 4
