"""Specs for the warehouse tables maintained by the batch jobs.

Tables that grow with the log are partitioned by day. The marts have few rows per day and are partitioned by
month, which keeps upserts small without creating many small files.
"""

from pyspark.sql.types import DecimalType, StructField, StructType

from querywake import schemas
from querywake.operators.feed import NUMBER_COLUMNS, latest_events
from querywake.operators.terms import TOP_TERM_KEYS
from querywake.schemas import (
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from querywake.sources.layout import (
    TableSpec,
    partition_by_date,
    partition_by_timestamp_day,
    partition_by_id_range,
    partition_by_date_month,
    partition_by_timestamp_month,
)

RATE_TYPE = DecimalType(5, 4)
MILLISECONDS_TYPE = DecimalType(12, 2)

QUERIES = TableSpec(
    "queries",
    schemas.QUERIES,
    keys=("query_id",),
    partitioning=partition_by_timestamp_day("submitted_at", schemas.DATE_PARTITION),
    sort_by=("query_text_normalized",),
)

# Reports join clicks to queries regardless of click time, so cluster by query id to let them skip old clicks.
CLICK_EVENTS = TableSpec(
    "click_events",
    schemas.CLICK_EVENTS,
    keys=("click_id",),
    sort_by=("query_id",),
    clustered=True,
)

LOG_TABLES = {
    name: TableSpec(name, schema, keys=(schemas.get_id_column(name),))
    for name, schema in schemas.LOG_SCHEMAS.items()
} | {spec.name: spec for spec in (QUERIES, CLICK_EVENTS)}

# Queries ingested by the streaming summary job.
STREAMED_QUERIES = TableSpec(
    "stream_queries", schemas.QUERIES, partitioning=QUERIES.partitioning
)

RAW_QUERY_EVENTS = TableSpec(
    "raw_query_events",
    schemas.QUERY_FEED,
    partitioning=partition_by_timestamp_month("submitted_at", "event_month"),
)

# The latest event per query across all merged events, stored as a change log.
FEED_LATEST_EVENTS = TableSpec(
    "feed_winners",
    schemas.QUERY_FEED,
    keys=("query_id",),
    partitioning=partition_by_id_range("query_id", "id_bucket"),
    sort_by=("query_id",),
    combine=latest_events,
)

CLEAN_QUERY_FEED = TableSpec(
    "stg_query_feed",
    StructType(
        [
            StructField(f.name, INT) if f.name in NUMBER_COLUMNS else f
            for f in schemas.QUERY_FEED
        ]
    ),
    keys=("query_id",),
)
CLEAN_SESSIONS = TableSpec("stg_sessions", schemas.SESSIONS, keys=("session_id",))
CLEAN_CLICK_EVENTS = TableSpec(
    "stg_click_events", schemas.CLICK_EVENTS, keys=("click_id",)
)

STAGED_QUERIES = TableSpec(
    "stg_query_events",
    build_schema(
        query_id=LONG,
        session_id=LONG,
        user_id=LONG,
        query_text_normalized=STRING,
        submitted_at=TIMESTAMP,
        query_date=DATE,
        query_week=TIMESTAMP,
        query_month=TIMESTAMP,
        result_count=INT,
        response_time_ms=INT,
        is_reformulation=BOOLEAN,
        query_category=STRING,
        query_position=INT,
        country_code=STRING,
        device_type=STRING,
        user_type=STRING,
        platform=STRING,
        session_source=STRING,
        click_count=LONG,
        avg_dwell_ms=DOUBLE,
        max_dwell_ms=INT,
        is_zero_result=BOOLEAN,
        is_abandoned=BOOLEAN,
    ),
    keys=("query_id",),
    partitioning=partition_by_date("query_date"),
    sort_by=("user_id",),
)

DAILY_SUMMARY = TableSpec(
    "mart_daily_search_summary",
    build_schema(
        summary_date=DATE,
        total_queries=LONG,
        unique_users=LONG,
        unique_sessions=LONG,
        zero_result_queries=LONG,
        zero_result_rate=RATE_TYPE,
        abandoned_queries=LONG,
        abandonment_rate=RATE_TYPE,
        total_clicks=LONG,
        overall_ctr=RATE_TYPE,
        avg_response_time_ms=MILLISECONDS_TYPE,
        p95_response_time_ms=MILLISECONDS_TYPE,
        reformulation_queries=LONG,
        reformulation_rate=RATE_TYPE,
    ),
    keys=("summary_date",),
    partitioning=partition_by_date_month("summary_date", "summary_month"),
    sort_by=("summary_date",),
)

TOP_QUERIES = TableSpec(
    "mart_top_queries",
    build_schema(
        query_text_normalized=STRING,
        window_start=DATE,
        window_end=DATE,
        search_volume=LONG,
        unique_users=LONG,
        ctr=RATE_TYPE,
        avg_dwell_ms=MILLISECONDS_TYPE,
        zero_result_count=LONG,
        rank=INT,
    ),
    keys=("query_text_normalized", "window_start"),
    partitioning=partition_by_date_month("window_start", "window_month"),
    sort_by=("window_start", "rank"),
)

DEVICE_BREAKDOWN = TableSpec(
    "mart_daily_device_breakdown",
    build_schema(
        summary_date=DATE,
        device_type=STRING,
        platform=STRING,
        query_count=LONG,
        ctr=RATE_TYPE,
        zero_result_rate=RATE_TYPE,
    ),
    keys=("summary_date", "device_type", "platform"),
    partitioning=partition_by_date_month("summary_date", "summary_month"),
    sort_by=("summary_date",),
)

DAILY_CTR = TableSpec(
    "daily_ctr",
    build_schema(
        query_date=DATE,
        query_text_normalized=STRING,
        total_queries=LONG,
        clicked_queries=LONG,
        ctr=RATE_TYPE,
    ),
    keys=("query_date", "query_text_normalized"),
    partitioning=partition_by_date("query_date"),
    sort_by=("query_text_normalized",),
)

MARKET_TERMS = TableSpec(
    "market_terms",
    build_schema(
        term_key=LONG,
        market_id=LONG,
        term_normalized=STRING,
        week=DATE,
        refresh_date=DATE,
        rank=INT,
        score=INT,
    ),
    keys=TOP_TERM_KEYS,
    partitioning=partition_by_date_month("week", "week_month"),
)

TERM_SCORES = TableSpec(
    "term_scores",
    build_schema(
        query_category=STRING, term=STRING, days_read=LONG, peak_day=DATE, score=INT
    ),
    keys=("query_category", "term"),
)

COLUMN_STATISTICS = TableSpec(
    "column_statistics",
    build_schema(
        table_name=STRING,
        column_name=STRING,
        row_count=LONG,
        null_count=LONG,
        approx_distinct=LONG,
        approx_top_count=LONG,
        avg_length=DOUBLE,
    ),
    keys=("table_name", "column_name"),
)

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches",
    build_schema(summary_date=DATE, total_queries=LONG, user_sketch=BINARY),
    keys=("summary_date",),
    partitioning=partition_by_date_month("summary_date", "summary_month"),
)

BUILD_REPORT = TableSpec(
    "build_report",
    build_schema(step=INT, kind=STRING, name=STRING, row_count=LONG, status=STRING),
    keys=("name",),
)

RUN_LOG = TableSpec(
    "run_log",
    build_schema(
        run_id=LONG,
        run_at=TIMESTAMP,
        job_name=STRING,
        rows_processed=LONG,
        duration_ms=LONG,
        status=STRING,
        error_message=STRING,
        run_date=DATE,
    ),
    keys=("run_id",),
)
