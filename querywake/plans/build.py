"""Build the marts from cleaned inputs and run data quality tests on the results."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.concurrency import run_concurrently
from querywake.functions.dates import utc_date
from querywake.operators import quality
from querywake.operators.feed import apply_corrections
from querywake.operators.generic.joins import lookup_join
from querywake.operators.marts import daily_summary
from querywake.operators.zero_results import zero_result_spikes
from querywake.plans import cleaning, marts, specs
from querywake.schemas import PLATFORMS, SESSION_SOURCES
from querywake.sources.inputs import Tables
from querywake.sources.scratch import materialize
from querywake.sources.warehouse import Warehouse

VIEWS = (specs.CLEAN_QUERY_FEED, specs.CLEAN_SESSIONS, specs.CLEAN_CLICK_EVENTS)
MARTS = (specs.DAILY_SUMMARY, specs.TOP_QUERIES)

# Invariants guaranteed by cleaning and upserting. Unlike in the raw log, a violation here indicates a pipeline bug.
MODEL_TESTS = (
    *(
        quality.not_null(spec.name, key)
        for spec in (*VIEWS, *MARTS)
        for key in spec.keys
    ),
    *(quality.unique(spec.name, *spec.keys) for spec in (*VIEWS, specs.DAILY_SUMMARY)),
    quality.accepted_values(specs.CLEAN_SESSIONS.name, "platform", PLATFORMS),
    quality.accepted_values(
        specs.CLEAN_SESSIONS.name, "session_source", SESSION_SOURCES
    ),
)


def build_and_test(source: Tables, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Clean the query feed, sessions and clicks, update both marts, and run the data quality tests.

    Each model is also registered as a temporary view. Writes and returns a report with one row per model and
    test, containing ``step``, ``kind``, ``name``, ``row_count`` (the violation count for tests) and ``status``:
    ``built``, ``pass``, ``warn`` for raw log violations and spikes, or ``fail`` for model violations.
    """
    source = source.snapshot(*specs.LOG_TABLES, "query_feed")
    cleaning_jobs = (
        cleaning.clean_query_feed,
        cleaning.clean_sessions,
        cleaning.clean_click_events,
    )
    run_concurrently(partial(job, source, warehouse) for job in cleaning_jobs)
    views = {spec.name: warehouse.table(spec).read() for spec in VIEWS}

    feed, sessions, clicks = views.values()
    queries = apply_corrections(source.queries, feed)
    cleaned_log = source.replacing(
        queries=queries, sessions=sessions, click_events=clicks
    )
    # Late-arriving sessions or results can change the cleaned rows of any date, so fully refresh the summary too.
    warehouse.table(specs.DAILY_SUMMARY).replace(
        daily_summary(marts.stage(cleaned_log))
    )
    marts.upsert_top_queries(
        marts.stage_last_week(cleaned_log, run_date), warehouse, run_date
    )
    stored_marts = {spec.name: warehouse.table(spec).read() for spec in MARTS}

    models = {**views, **stored_marts}
    for name, df in models.items():
        df.createOrReplaceTempView(name)

    summary = stored_marts[specs.DAILY_SUMMARY.name].withColumnRenamed(
        "summary_date", "query_date"
    )
    spike_counts = quality.table_counts(
        {"zero_result_spikes": zero_result_spikes(summary)}, "name"
    )
    unreconciled = {
        f"{specs.DAILY_SUMMARY.name}.total_queries.matches_views": _find_unreconciled_dates(
            summary, cleaned_log
        )
    }
    model_violations = _select_violation_counts(
        quality.run_column_tests(Tables.of(**models), MODEL_TESTS)
    )
    steps = {
        "view": (quality.table_counts(views, "name"), F.lit("built")),
        "mart": (quality.table_counts(stored_marts, "name"), F.lit("built")),
        "source_test": (
            _select_violation_counts(quality.run_column_tests(source)),
            _get_check_status("warn"),
        ),
        "model_test": (
            model_violations.union(quality.table_counts(unreconciled, "name")),
            _get_check_status("fail"),
        ),
        "spike_test": (spike_counts, _get_check_status("warn")),
    }
    step_results = (
        df.select(
            F.lit(step).alias("step"),
            F.lit(kind).alias("kind"),
            "*",
            status.alias("status"),
        )
        for step, (kind, (df, status)) in enumerate(steps.items(), start=1)
    )
    report_table = warehouse.table(specs.BUILD_REPORT)
    report_table.replace(reduce(DataFrame.unionByName, step_results).hint("rebalance"))
    return report_table.read().orderBy("step", "name")


def run_log_quality_checks(log: Tables) -> DataFrame:
    """Eagerly run the log's column and foreign key tests, returning each ``name`` and violating ``row_count``."""
    foreign_key_results = quality.run_foreign_key_tests(log).withColumn(
        "rule", F.lit("foreign_key")
    )
    return materialize(
        _select_violation_counts(quality.run_column_tests(log)).union(
            _select_violation_counts(foreign_key_results)
        )
    ).orderBy("name")


def _find_unreconciled_dates(summary: DataFrame, cleaned_log: Tables) -> DataFrame:
    """Return the dates whose query count differs between the stored summary and the cleaned log."""
    queries = lookup_join(
        cleaned_log.queries, cleaned_log.sessions, "session_id", "left_semi"
    )
    queries = lookup_join(queries, cleaned_log.users, "user_id", "left_semi")
    daily_counts = queries.groupBy(utc_date("submitted_at").alias("query_date")).count()
    return daily_counts.join(summary, "query_date", "full").filter(
        ~F.equal_null("count", "total_queries")
    )


def _select_violation_counts(test_results: DataFrame) -> DataFrame:
    test_name = F.concat_ws(".", "table_name", "column_name", "rule")
    return test_results.select(
        test_name.alias("name"), F.col("violations").alias("row_count")
    )


def _get_check_status(severity: str) -> Column:
    return F.when(F.col("row_count") == 0, "pass").otherwise(severity)
