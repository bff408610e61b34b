"""Builders for small test search logs. All users, texts and URLs are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from querywake import Tables
from querywake.schemas import INPUT_SCHEMAS


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = parse_utc("2025-02-25 12:00")


def user(user_id, **overrides):
    return {
        "user_id": user_id,
        "device_type": "desktop",
        "first_seen_at": NOON,
    } | overrides


def session(session_id, **overrides):
    return {
        "session_id": session_id,
        "user_id": 1,
        "started_at": NOON,
        "platform": "web",
    } | overrides


def make_query(query_id, text="red shoes", **overrides):
    submitted_at = overrides.get("submitted_at", NOON)
    return {
        "query_id": query_id,
        "session_id": 1,
        "user_id": 1,
        "query_text": text,
        "query_text_normalized": text.lower().strip(),
        "submitted_at": submitted_at,
        "query_position": 1,
        "result_count": 3,
        "received_at": submitted_at,
    } | overrides


def result(result_id, query_id, **overrides):
    return {
        "result_id": result_id,
        "query_id": query_id,
        "url": "https://a.example/",
        "rank": 1,
    } | overrides


def make_click(click_id, query_id, **overrides):
    clicked_at = overrides.get("clicked_at", NOON)
    return {
        "click_id": click_id,
        "query_id": query_id,
        "result_id": 1,
        "user_id": 1,
        "clicked_at": clicked_at,
        "received_at": clicked_at,
    } | overrides


def make_event(event_id, query_id, **overrides):
    return {
        "event_id": event_id,
        "query_id": query_id,
        "session_id": 1,
        "user_id": 1,
        "query_text": "red shoes",
        "submitted_at": NOON,
        "received_at": NOON,
    } | overrides


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame with the schema of an input table; omitted columns are null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_input_tables(spark, **rows):
    """Create input tables from lists of rows; omitted tables are empty."""
    return Tables(lambda name: create_input_df(spark, name, rows.get(name, [])))


def write_input_tables(folder, **rows):
    """Write all input tables to ``folder`` as Parquet; omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def _make_sample_query(
    query_id, session_id, user_id, text, day_and_time, latency_ms, **overrides
):
    overrides = {
        "is_reformulation": "parent_query_id" in overrides,
        "query_category": "transactional",
    } | overrides
    ids = {"session_id": session_id, "user_id": user_id}
    return make_query(
        query_id,
        text,
        submitted_at=parse_utc(f"2024-01-{day_and_time}"),
        response_time_ms=latency_ms,
        **ids,
        **overrides,
    )


# Four users: user 3 has no queries and user 4 has a query before first_seen_at. Session 10 has a three-query
# reformulation chain whose last query is timestamped before its parent. Each dwell time bucket has one click.
SAMPLE_LOG_AS_OF = parse_utc("2024-01-16 12:00")
SAMPLE_LOG = {
    "users": [
        user(1, device_type="desktop", first_seen_at=parse_utc("2024-01-01 09:00")),
        user(2, device_type="mobile", first_seen_at=parse_utc("2024-01-07 23:00")),
        user(3, device_type="tablet", first_seen_at=parse_utc("2024-01-03")),
        user(4, device_type="mobile", first_seen_at=parse_utc("2024-01-15")),
    ],
    "sessions": [
        session(10, user_id=1, platform="web"),
        session(11, user_id=1, platform="web"),
        session(12, user_id=2, platform="ios"),
        session(13, user_id=3, platform="android"),
        session(14, user_id=4, platform="android"),
    ],
    "queries": [
        _make_sample_query(100, 10, 1, "Red Shoes", "02 10:00:30", 100),
        _make_sample_query(
            101,
            10,
            1,
            "red shoes price",
            "02 10:01:40",
            200,
            query_position=2,
            parent_query_id=100,
        ),
        _make_sample_query(
            102,
            10,
            1,
            "red shoes review",
            "02 10:01",
            320,
            query_position=3,
            parent_query_id=101,
            result_count=0,
        ),
        _make_sample_query(103, 11, 1, "red shoes", "09 08:00:20", 80),
        _make_sample_query(
            104, 12, 2, "mail", "09 12:00", 120, query_category="navigational"
        ),
        _make_sample_query(105, 14, 4, "red shoes", "10 09:00:15", 91),
    ],
    "search_results": [
        result(10 * query_id + rank, query_id, rank=rank)
        for query_id in (100, 101, 103, 104, 105)
        for rank in (1, 2, 3)
    ],
    "click_events": [
        make_click(1, 100, result_id=1001, dwell_time_ms=4_999),
        make_click(2, 100, result_id=1002, dwell_time_ms=5_000),
        make_click(3, 100, result_id=1003, dwell_time_ms=30_000),
        make_click(4, 104, result_id=1041, dwell_time_ms=None, user_id=2),
        make_click(5, 105, result_id=1051, dwell_time_ms=120_000, user_id=4),
        make_click(6, 105, result_id=1052, dwell_time_ms=600_000, user_id=4),
    ],
}

# Edge-case texts: typos, non-Latin scripts, CSV metacharacters and very long strings.
_LONG_TEXT = "lorem ipsum dolor " * 30
EDGE_CASE_TEXTS = (
    *(
        "shoes",
        "shoe",
        "shoos",
        "sshoes",
        "hsoes",
        "Shoes Price",
        "shoes guide\t",
        "mail login",
        "guide",
    ),
    *(
        "",
        " ",
        "a",
        "b",
        "ab",
        "null",
        "0042",
        "true",
        "ΟΔΟΣ",
        "İstanbul",
        "\N{IDEOGRAPHIC SPACE}靴",
        "😀",
        "ｚ",
    ),
    *(
        'say "hi", twice',
        "back\\slash",
        "two\nlines",
        "one\rtwo\r\nthree",
        "#tag",
        _LONG_TEXT + "x",
        _LONG_TEXT + "y",
    ),
)

# Timestamps on window, batch, week and month boundaries.
_BOUNDARY_TIMESTAMPS = (
    *(
        "2024-12-30",
        "2025-01-01",
        "2025-01-30 12:00",
        "2025-02-01",
        "2025-02-09",
        "2025-02-15",
    ),
    *(
        "2025-02-22",
        "2025-02-22 12:00",
        "2025-02-24",
        "2025-02-26",
        "2025-03-01 12:00",
        "2025-03-02",
    ),
)


def generate_edge_case_log(seed):
    """Generate a random low-cardinality log with frequent ties, duplicates, cycles and dangling foreign keys."""
    rng = random.Random(seed)

    def one_of(*values):
        return rng.choice(values)

    def random_skewed_id(count):
        """Return the hot key 1 a third of the time, otherwise a random id that may be out of range."""
        return 1 if rng.random() < 1 / 3 else rng.randrange(-1, count + 1)

    def random_offset():
        minutes = one_of(0, 0, 15, 30, -30, 60, rng.randrange(-3000, 3000))
        return timedelta(minutes=minutes, microseconds=one_of(0, 0, -1, 1))

    def random_timestamp():
        return parse_utc(one_of(*_BOUNDARY_TIMESTAMPS)) + random_offset()

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 10
        return rng.sample(rows, len(rows))

    def random_category():
        return one_of(
            "informational", "navigational", "transactional", "Navigational", "", None
        )

    def random_numeric_string():
        return one_of(
            "7",
            "0",
            " 12 ",
            "007",
            "999999999",
            "7",
            "0",
            None,
            "",
            "+7",
            "7.0",
            "1234567890",
            "7\n",
            "٧",
        )

    def random_date():
        return date(2025, 2, 20) + timedelta(days=rng.randrange(8))

    users = [
        user(
            user_id,
            user_type=one_of("registered", "anonymous", "guest", None),
            country_code=one_of("US", "DE", "us", None),
            device_type=one_of(
                "desktop", "mobile", "Mobile", "", "007", "é" * 20, "é" * 21, None
            ),
            first_seen_at=random_timestamp(),
        )
        for user_id in range(25)
    ]
    sessions = [
        session(
            session_id,
            user_id=random_skewed_id(25),
            started_at=random_timestamp(),
            ended_at=one_of(random_timestamp(), None),
            session_source=one_of("organic", "direct", " Referral ", "paid", "", None),
            platform=one_of("web", "web", "ios", "iOS ", "\tweb", " ", None),
        )
        for session_id in range(70)
    ]
    queries = [
        make_query(
            query_id,
            one_of("shoes", one_of(*EDGE_CASE_TEXTS), one_of(*EDGE_CASE_TEXTS)),
            session_id=random_skewed_id(70),
            user_id=random_skewed_id(20),
            submitted_at=random_timestamp(),
            query_position=rng.randrange(1, 5),
            is_reformulation=one_of(True, False, None),
            parent_query_id=one_of(
                None,
                None,
                random_skewed_id(300),
                query_id - 1,
                query_id - 1,
                query_id + rng.randrange(3),
                999,
            ),
            result_count=one_of(3, 5, 10, 0, 0, -1, None),
            response_time_ms=one_of(
                rng.randrange(500), rng.randrange(500), 100, -5, 2**31 - 1, None
            ),
            query_category=random_category(),
            received_at=random_timestamp(),
        )
        for query_id in range(300)
    ]
    results = [
        result(
            result_id,
            random_skewed_id(300),
            url=one_of(
                "shoes",
                f"https://a.example/{rng.randrange(40)}",
                f"https://b.example/{result_id}",
            ),
            domain=one_of("a.example", "b.example", "B.example", "", None),
            rank=one_of(1, 1, 2, 3, 4, 10, 0),
            result_type=one_of("organic", "featured_snippet", "ad", None),
            relevance_score=one_of(Decimal("0.3"), Decimal("1.05"), None),
        )
        for result_id in range(500)
    ]
    clicks = []
    for click_id in range(400):
        clicked_result = one_of(results[0], *results[:150])
        source_query = queries[clicked_result["query_id"] % len(queries)]
        clicks.append(
            make_click(
                click_id,
                one_of(*[clicked_result["query_id"]] * 4, random_skewed_id(300)),
                result_id=one_of(*[clicked_result["result_id"]] * 9, 999),
                user_id=one_of(*[source_query["user_id"]] * 4, random_skewed_id(25)),
                clicked_at=source_query["submitted_at"] + random_offset(),
                dwell_time_ms=one_of(
                    None, -40, 0, 4999, 5000, 30000, 120000, 600000, rng.randrange(9000)
                ),
                received_at=random_timestamp(),
            )
        )
    feed_events = [
        make_event(
            event_id,
            one_of(None, *[random_skewed_id(400)] * 9),
            session_id=one_of(None, *[random_skewed_id(10)] * 9),
            user_id=one_of(None, *[random_skewed_id(25)] * 9),
            query_text=one_of(None, "x guide", "X App ", *EDGE_CASE_TEXTS),
            submitted_at=one_of(None, *[random_timestamp()] * 9),
            result_count=random_numeric_string(),
            response_time_ms=random_numeric_string(),
            query_category=random_category(),
            received_at=random_timestamp(),
        )
        for event_id in range(300)
    ]
    term_interest = [
        {
            "term": one_of(*EDGE_CASE_TEXTS[:20]),
            "day": random_date(),
            "interest": one_of(0, 1, 2, rng.randrange(101), None),
        }
        for _ in range(200)
    ]
    top_terms = [
        {
            "market_id": rng.randrange(3),
            "term": one_of(None, " SHOES ", *EDGE_CASE_TEXTS),
            "week": one_of(date(2025, 2, 2), date(2025, 1, 26), None),
            "score": one_of(1, 50, None),
            "rank": one_of(1, 2, None),
            "refresh_date": one_of(date(2025, 2, 17), date(2025, 2, 24)),
        }
        for _ in range(300)
    ]
    statement_stats = [
        {
            "statement_id": statement_id,
            "query": one_of(None, "😀" * 100, *EDGE_CASE_TEXTS),
            "calls": one_of(0, 1, 2, 8, 1000),
            "total_exec_time": one_of(
                0.0, 1.005, 2.5, 2.675, 1234.5, 1e-9, rng.random()
            ),
            "rows": rng.randrange(100),
        }
        for statement_id in range(16)
    ]
    return {
        "users": users,
        "sessions": sessions,
        "queries": queries,
        "search_results": results,
        "click_events": with_duplicates(clicks),
        "query_feed": with_duplicates(feed_events),
        "tracked_terms": with_duplicates(
            [
                {"term": term, "query_category": one_of("informational", "x")}
                for term in EDGE_CASE_TEXTS * 2
            ]
        ),
        "term_interest": with_duplicates(term_interest),
        "top_terms": with_duplicates(top_terms),
        "statement_stats": statement_stats,
    }
