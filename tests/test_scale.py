"""Scalability tests covering physical plans, data skew and task failures."""

import inspect
import re
import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from querywake import Tables, Warehouse, read_tables
from querywake.catalog import get_queries, get_sql_definitions
from querywake.operators.cleaning import validate_clicks
from querywake.operators.click_through import ctr_by_query, first_clicks
from querywake.operators.generic.id_ranges import build_id_range_filters, filter_by_keys
from querywake.operators.generic.id_sets import with_membership_flag
from querywake.operators.generic.joins import lookup_join
from querywake.operators.generic.ranking import with_group_position
from querywake.operators.generic.shapes import cast_to_simple_types
from querywake.operators.positions import position_bias
from querywake.plans import marts
from querywake.plans.buckets import write_bucketed_log
from querywake.schemas import DATE, LONG, SESSIONS, USERS, build_schema
from querywake.sources.layout import TableSpec, partition_by_date
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    get_physical_plan,
    collect_rows,
    settings,
)
from tests.logs import (
    parse_utc,
    make_click,
    create_input_df,
    create_input_tables,
    make_query,
    result,
    session,
    user,
)

QUERIES = get_queries()
SQL_DEFINITIONS = get_sql_definitions()

# Queries that return a report. Excludes those that run a job and summarize its output.
REPORT_NAMES = [
    name
    for name, query_fn in QUERIES.items()
    if not {"output", "run_date"} & set(inspect.signature(query_fn).parameters)
]

# Disable broadcast joins and lower the AQE thresholds so that a few megabytes are planned like terabytes.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
SKEWED_ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark.range(0, SKEWED_ROW_COUNT, numPartitions=12).select(
            F.xxhash64("id").alias("id"), key.alias("key")
        )


def max_partition_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    return max(size for _, size, _ in collect_rows(partition_sizes)) / SKEWED_ROW_COUNT


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_runs_in_jvm_and_supports_skew_join_optimization(
    spark, empty_folder, name
):
    report = QUERIES[name](spark, empty_folder)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(report, "simple")
    assert not re.search(
        "Python|InPandas|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    # AQE can only split a hot key in a lookup join if the join has a dedicated shuffle on both sides.
    assert plan.count("Exchange hashpartitioning(coalesce(") == 2 * plan.count(
        "SortMergeJoin [coalesce("
    )


@pytest.mark.parametrize("name", ["recent_ctr", "top_queries", "dash_daily"])
def test_time_filter_is_pushed_down_and_columns_are_pruned(spark, awkward_folder, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_folder))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(submitted_at", plan)
    assert not re.search(r"ReadSchema: .*(query_text:|received_at)", plan)


@pytest.mark.parametrize(
    "name", ["rising_queries", "top_urls_per_domain", "top_refinements"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_folder, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(QUERIES[name](spark, awkward_folder)),
    )


def test_lookup_join_splits_hot_key_when_joining_to_own_aggregate(skewed):
    key_counts = skewed.groupBy("key").count()
    assert max_partition_share(skewed.join(key_counts, "key")) > 1 / 3
    assert max_partition_share(lookup_join(skewed, key_counts, "key")) < 0.1


def test_membership_flag_distributes_hot_key_across_tasks(skewed):
    assert (
        max_partition_share(
            with_membership_flag(skewed, skewed, "key", "found", skewed=True)
        )
        < 0.1
    )


def test_skew_is_detected_with_thousands_of_shuffle_partitions(spark, skewed):
    lookup = spark.range(0, SKEWED_ROW_COUNT, numPartitions=1).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "2048"}):
        assert max_partition_share(lookup_join(skewed, lookup, "key")) < 0.1


def test_warns_when_session_config_prevents_skew_handling(spark, empty_folder, recwarn):
    with settings(spark, {"spark.sql.shuffle.partitions": "2048"}):
        read_tables(spark, empty_folder)
        assert not recwarn
        sql_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith("spark.sql.")
        }
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        read_tables(SimpleNamespace(conf=sql_conf), empty_folder)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.warns(
        UserWarning, match="adaptive.enabled"
    ):
        read_tables(spark, empty_folder)


def test_group_position_distributes_skewed_group_across_tasks(skewed):
    assert max_partition_share(with_group_position(skewed, "key", ["id"])) < 0.15


def test_skewed_partition_is_written_by_multiple_tasks(skewed, warehouse):
    table = warehouse.table(
        TableSpec(
            "rows",
            build_schema(id=LONG, day=DATE),
            partitioning=partition_by_date("day"),
        )
    )
    table.replace(
        skewed.withColumn("day", F.date_from_unix_date((F.col("key") % 20).cast("int")))
    )
    assert len(list_data_files(f"{table.path}/day=1970-01-01")) >= 5


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_key_filter_is_exact_at_any_size_and_outlier_ids_do_not_widen_scan(
    spark, broadcast_up_to
):
    clicks = create_input_df(
        spark,
        "click_events",
        [make_click(click_id, 1000 + click_id) for click_id in (1, 2, 3, 5000)],
    )
    queries = create_input_df(
        spark,
        "queries",
        [make_query(query_id) for query_id in (1001, 1003, 2**62, -(2**63))],
    )
    assert (
        clicks.filter(build_id_range_filters(queries, "query_id")["query_id"]).count()
        <= 3
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
        assert_same_rows(
            filter_by_keys(clicks, queries, "query_id").select("query_id"),
            [(1001,), (1003,)],
        )


@pytest.fixture(scope="module")
def bucketed(spark, awkward_folder, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("bucketed")))
    return write_bucketed_log(
        read_tables(spark, awkward_folder), warehouse, f"log_{uuid.uuid4().hex}"
    )


@pytest.mark.parametrize(
    ("report", "table"), [(position_bias, "search_results"), (ctr_by_query, "queries")]
)
def test_bucketed_log_produces_same_report_with_fewer_shuffles(
    spark, awkward_folder, bucketed, report, table
):
    unbucketed = read_tables(spark, awkward_folder)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unbucketed_df, bucketed_df = (
            report(log[table], log.click_events) for log in (unbucketed, bucketed)
        )
        assert get_physical_plan(bucketed_df).count(
            "hashpartitioning"
        ) < get_physical_plan(unbucketed_df).count("hashpartitioning")
        assert_matches_sql(
            cast_to_simple_types(bucketed_df),
            awkward_folder,
            SQL_DEFINITIONS[report.__name__],
        )


@pytest.mark.parametrize(
    ("join", "tables"),
    [
        (marts.stage, ["queries", "sessions", "users"]),
        (
            lambda log: first_clicks(log.queries, log.search_results, log.click_events),
            ["queries", "search_results"],
        ),
        (
            lambda log: validate_clicks(
                log.click_events, log.queries, log.search_results
            ),
            ["queries", "search_results"],
        ),
    ],
    ids=["staging", "first_clicks", "cleaning"],
)
def test_lookup_joins_do_not_shuffle_bucketed_tables(
    spark, awkward_folder, bucketed, join, tables
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(join(bucketed), "simple")
        assert all(re.search(rf"\.{table}\[.*Bucketed: true", plan) for table in tables)
        assert "coalesce(" not in "".join(re.findall("Exchange .*", plan))
        assert_same_rows(
            join(bucketed).drop("copies"),
            join(read_tables(spark, awkward_folder)).drop("copies"),
        )


def test_hot_key_is_distributed_across_buckets_of_lookup_table(
    spark, skewed, warehouse
):
    users = spark.range(SKEWED_ROW_COUNT).toDF("user_id").to(USERS)
    log = create_input_tables(spark).replacing(
        users=users, sessions=skewed.toDF("session_id", "user_id").to(SESSIONS)
    )
    bucketed = write_bucketed_log(log, warehouse, f"log_{uuid.uuid4().hex}")
    joined = lookup_join(log.sessions, bucketed.users, "user_id")
    assert joined.count() == SKEWED_ROW_COUNT
    assert max_partition_share(joined) < 0.1


def test_rerunning_bucketing_does_not_leak_databases(spark, empty_folder):
    database_counts = []
    for _ in range(2):
        QUERIES["bucket_search_log"](spark, empty_folder)
        database_counts.append(spark.sql("SHOW DATABASES").count())
    assert database_counts[0] == database_counts[1]


@pytest.fixture
def unreliable_log(spark, awkward_folder):
    """Yield the edge-case log with read tasks that fail on the first attempt and succeed on retry."""

    @F.udf("boolean", useArrow=False)
    def fail_on_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")
        return True

    log = read_tables(spark, awkward_folder)
    spark.sparkContext.setLogLevel("OFF")
    yield Tables(
        lambda name: log[name].filter(fail_on_first_attempt(log[name].columns[0]))
    )
    spark.sparkContext.setLogLevel("ERROR")
