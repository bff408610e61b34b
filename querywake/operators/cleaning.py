"""Row-level validation. Each validator keeps all rows and adds a ``status``: the first failed check, or ``valid``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.columns import any_null, first_match
from querywake.functions.text import is_blank, parse_count, standardize_code
from querywake.operators.feed import NUMBER_COLUMNS
from querywake.operators.generic.id_sets import with_membership_flag
from querywake.operators.generic.joins import lookup_join
from querywake.schemas import PLATFORMS, SESSION_SOURCES

VALID_STATUS = "valid"


def with_validation_status(rows: DataFrame, **error_conditions: Column) -> DataFrame:
    """Add ``status``: the name of the first error condition that is true. Null conditions are treated as false."""
    return rows.withColumn(
        "status", first_match(error_conditions.items(), otherwise=VALID_STATUS)
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("status") == VALID_STATUS).drop("status")


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the failed check in ``reason``."""
    return validated_df.filter(F.col("status") != VALID_STATUS).withColumnRenamed(
        "status", "reason"
    )


def validate_required_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Flag rows with a null in any of ``columns`` as ``missing_<column>``."""
    return with_validation_status(
        rows, **{f"missing_{name}": F.col(name).isNull() for name in columns}
    )


def validate_foreign_keys(
    rows: DataFrame, orphan_key_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Flag rows with a null or orphaned foreign key as ``unknown_<column>``.

    Each DataFrame in ``orphan_key_dfs`` has a single column of ``rows``, listing the values that have no parent row.
    """
    error_conditions = {}
    for orphan_keys in orphan_key_dfs:
        (column,) = orphan_keys.columns
        error_name = f"unknown_{column}"
        rows = with_membership_flag(rows, orphan_keys, column, error_name, skewed=True)
        error_conditions[error_name] = F.col(error_name) | F.col(column).isNull()
    return with_validation_status(rows, **error_conditions).drop(*error_conditions)


def validate_query_feed(feed: DataFrame) -> DataFrame:
    """Validate distinct events, keeping raw values. All but a query's latest valid event are marked ``superseded``."""
    malformed_checks = [
        F.col(name).isNotNull() & parse_count(name).isNull() for name in NUMBER_COLUMNS
    ]
    validated_df = with_validation_status(
        feed,
        missing_id=any_null("query_id", "session_id", "user_id"),
        missing_time=F.col("submitted_at").isNull(),
        missing_text=is_blank("query_text"),
        bad_number=F.greatest(*malformed_checks),
    )
    is_valid = F.col("status") == VALID_STATUS
    version = F.struct("received_at", "event_id")
    latest = (
        validated_df.filter(is_valid)
        .groupBy("query_id")
        .agg(F.max(version).alias("_latest"))
    )
    status = F.when(is_valid & (version < F.col("_latest")), "superseded").otherwise(
        F.col("status")
    )
    return (
        lookup_join(validated_df.distinct(), latest, "query_id", "left")
        .withColumn("status", status)
        .drop("_latest")
    )


def validate_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Standardize platform and source, then validate each session. A null ``ended_at`` is allowed."""
    standardized = sessions.withColumns(
        {name: standardize_code(name) for name in ("platform", "session_source")}
    )
    return with_validation_status(
        with_membership_flag(
            standardized, users, "user_id", "_known_user", skewed=True
        ),
        unknown_user=~F.col("_known_user"),
        ends_before_start=F.col("ended_at") < F.col("started_at"),
        bad_platform=~F.col("platform").isin(*PLATFORMS),
        bad_source=~F.col("session_source").isin(*SESSION_SOURCES),
    ).drop("_known_user")


def validate_clicks(
    clicks: DataFrame, queries: DataFrame, results: DataFrame
) -> DataFrame:
    """Deduplicate clicks, counting occurrences in ``copies``, and validate each against its query and result."""
    query_lookup = queries.select(
        "query_id", F.struct("user_id", "submitted_at").alias("_query")
    )
    result_lookup = results.select("result_id", F.struct("query_id").alias("_result"))
    distinct_clicks = clicks.groupBy(*clicks.columns).agg(F.count("*").alias("copies"))
    return with_validation_status(
        lookup_join(
            lookup_join(distinct_clicks, result_lookup, "result_id", "left"),
            query_lookup,
            "query_id",
            "left",
        ),
        unknown_query=F.col("_query").isNull(),
        unknown_result=F.col("_result").isNull(),
        wrong_result=F.col("_result.query_id") != F.col("query_id"),
        wrong_user=F.col("_query.user_id") != F.col("user_id"),
        before_query=F.col("clicked_at") < F.col("_query.submitted_at"),
        negative_dwell=F.col("dwell_time_ms") < 0,
    ).drop("_query", "_result")
