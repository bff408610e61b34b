"""Declared schemas and allowed values for the input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Allowed values for each enum column.
USER_TYPES = ("registered", "anonymous")
DEVICE_TYPES = ("desktop", "mobile", "tablet")
PLATFORMS = ("web", "ios", "android")
SESSION_SOURCES = ("organic", "direct", "referral")
QUERY_CATEGORIES = ("informational", "navigational", "transactional")
RESULT_TYPES = ("organic", "featured_snippet")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USERS = build_schema(
    user_id=LONG,
    user_type=STRING,
    country_code=STRING,
    device_type=STRING,
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
)

SESSIONS = build_schema(
    session_id=LONG,
    user_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    session_source=STRING,
    platform=STRING,
)

QUERIES = build_schema(
    query_id=LONG,
    session_id=LONG,
    user_id=LONG,
    query_text=STRING,
    query_text_normalized=STRING,
    submitted_at=TIMESTAMP,
    query_position=INT,
    is_reformulation=BOOLEAN,
    parent_query_id=LONG,
    result_count=INT,
    response_time_ms=INT,
    query_category=STRING,
    received_at=TIMESTAMP,
)

# Partition column for stored queries: the date of ``submitted_at``.
DATE_PARTITION = "query_date"

SEARCH_RESULTS = build_schema(
    result_id=LONG,
    query_id=LONG,
    url=STRING,
    domain=STRING,
    title=STRING,
    rank=INT,
    result_type=STRING,
    relevance_score=DecimalType(5, 4),
)

# One row per delivery: rows with the same click_id are duplicates.
CLICK_EVENTS = build_schema(
    click_id=LONG,
    query_id=LONG,
    result_id=LONG,
    user_id=LONG,
    clicked_at=TIMESTAMP,
    dwell_time_ms=INT,
    received_at=TIMESTAMP,
)

# Raw collector events. Rows with the same event_id are duplicates; events with the same query_id are corrections.
QUERY_FEED = build_schema(
    event_id=LONG,
    query_id=LONG,
    session_id=LONG,
    user_id=LONG,
    query_text=STRING,
    submitted_at=TIMESTAMP,
    result_count=STRING,
    response_time_ms=STRING,
    query_category=STRING,
    received_at=TIMESTAMP,
)

TRACKED_TERMS = build_schema(term=STRING, query_category=STRING)

TERM_INTEREST = build_schema(term=STRING, day=DATE, interest=INT)

TOP_TERMS = build_schema(
    market_id=LONG,
    market_name=STRING,
    term=STRING,
    week=DATE,
    score=INT,
    rank=INT,
    refresh_date=DATE,
)

STATEMENT_STATS = build_schema(
    statement_id=LONG, query=STRING, calls=LONG, total_exec_time=DOUBLE, rows=LONG
)

# The five search log tables, parents before children. The first column of each is its id.
LOG_SCHEMAS = {
    "users": USERS,
    "sessions": SESSIONS,
    "queries": QUERIES,
    "search_results": SEARCH_RESULTS,
    "click_events": CLICK_EVENTS,
}

INPUT_SCHEMAS = {
    **LOG_SCHEMAS,
    "query_feed": QUERY_FEED,
    "tracked_terms": TRACKED_TERMS,
    "term_interest": TERM_INTEREST,
    "top_terms": TOP_TERMS,
    "statement_stats": STATEMENT_STATS,
}

# The event time column of each table that has a ``received_at`` column.
EVENT_TIME_COLUMNS = {
    "queries": "submitted_at",
    "click_events": "clicked_at",
    "query_feed": "submitted_at",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaMismatchError` if a declared column is missing or mistyped. Extra columns are allowed."""
    errors = []
    for field in INPUT_SCHEMAS[table]:
        if field.name not in actual_schema.names:
            errors.append(f"{field.name} is missing")
        elif (actual_type := actual_schema[field.name].dataType) != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"Table {table}: {'; '.join(errors)}")


def get_id_column(table: str) -> str:
    """Return the name of a log table's id column."""
    return LOG_SCHEMAS[table].names[0]
