"""Low-cost approximate aggregations for very large logs."""

from pyspark.sql import DataFrame, SparkSession

from querywake.catalog.defaults import create_warehouse
from querywake.operators import sketches
from querywake.plans.marts import upsert_user_sketches
from querywake.plans.specs import DAILY_USER_SKETCHES
from querywake.sources.inputs import read_tables


def approx_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct users, distinct sessions and latency percentiles per day."""
    return sketches.approx_daily_summary(read_tables(spark, source).queries)


def approx_period_users(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert daily user sketches and estimate weekly, monthly and all-time users from the sketches alone."""
    warehouse = create_warehouse(spark, output)
    upsert_user_sketches(read_tables(spark, source).queries, warehouse)
    return sketches.approx_users_by_period(warehouse.table(DAILY_USER_SKETCHES).read())


def approx_frequent_queries(spark: SparkSession, source: str) -> DataFrame:
    """Find query texts that account for roughly 0.2% or more of searches, without counting the full long tail."""
    return sketches.frequent_queries(read_tables(spark, source).queries)


def approx_domain_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct users, query texts and URLs across each domain's impressions."""
    tables = read_tables(spark, source)
    return sketches.domain_reach(tables.queries, tables.search_results)
