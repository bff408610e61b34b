"""Dashboard datasets, their CSV export, and the KPI cards, charts and leaderboard derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.catalog.defaults import AS_OF, resolve_output_dir
from querywake.operators import dashboard, presentation
from querywake.operators.generic.shapes import cast_to_simple_types
from querywake.plans.dashboard import (
    export_dashboard,
    build_export_manifest,
    read_dataset,
)
from querywake.sources.inputs import read_tables


def dash_top_queries(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten (query text, category) pairs by search volume, with clicks per 100 searches."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        dashboard.top_queries(tables.queries, tables.click_events)
    )


def dash_daily(spark: SparkSession, source: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute daily search volume and zero-result percentage over the last 30 days."""
    return cast_to_simple_types(
        dashboard.daily_search_metrics(read_tables(spark, source).queries, as_of)
    )


def dash_position_bias(spark: SparkSession, source: str) -> DataFrame:
    """Compute impressions, clicks and CTR per result position."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        dashboard.ctr_by_position(tables.search_results, tables.click_events)
    )


def dash_position_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Assign a CTR tier to each result position."""
    return presentation.with_ctr_tier(dash_position_bias(spark, source))


def dash_dwell(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per dwell-time bucket."""
    return dashboard.dwell_time_histogram(read_tables(spark, source).click_events)


def dash_depth(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions that reach each search depth."""
    return dashboard.session_depth_histogram(read_tables(spark, source).queries)


def dash_devices(spark: SparkSession, source: str) -> DataFrame:
    """Count searches per device type."""
    tables = read_tables(spark, source)
    return dashboard.searches_by_device(tables.queries, tables.users)


def dash_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the four headline KPIs, weighting each search by its clicks."""
    tables = read_tables(spark, source)
    return cast_to_simple_types(
        dashboard.headline_kpis(tables.queries, tables.click_events)
    )


def dash_kpi_cards(spark: SparkSession, source: str) -> DataFrame:
    """Compute the four headline KPIs, counting each search once, and add display labels."""
    tables = read_tables(spark, source)
    return presentation.build_kpi_cards(
        dashboard.headline_kpis(tables.queries, tables.click_events, per_query=True)
    )


def dashboard_export(
    spark: SparkSession, source: str, output: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the seven datasets to CSV and return a manifest of each file's header and records."""
    output_dir = resolve_output_dir(spark, output)
    export_dashboard(read_tables(spark, source), output_dir, as_of)
    return build_export_manifest(spark, output_dir)


def dash_leaderboard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the top queries and build a leaderboard with ranks, bars, tiers and tags from the exported file."""
    output_dir = resolve_output_dir(spark, output)
    export_dashboard(read_tables(spark, source), output_dir, AS_OF, ["top_queries"])
    exported_df = read_dataset(spark, output_dir, "top_queries")
    numeric_casts = {
        "searches": F.col("searches").cast("long"),
        "ctr_pct": F.col("ctr_pct").cast("double"),
    }
    return presentation.build_leaderboard(exported_df.withColumns(numeric_casts))


def dash_chart_series(
    spark: SparkSession, source: str, output: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Export four chart datasets and build labelled data points from the exported files."""
    output_dir = resolve_output_dir(spark, output)
    chart_datasets = ["daily", "position_bias", "depth", "devices"]
    export_dashboard(read_tables(spark, source), output_dir, as_of, chart_datasets)
    return presentation.build_chart_series(
        *(read_dataset(spark, output_dir, dataset) for dataset in chart_datasets)
    )
