"""Format the small dashboard datasets for display as KPI cards, chart series and table rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querywake.functions import labels
from querywake.functions.columns import first_match
from querywake.operators.dashboard import leaderboard_sort_order

# Lower CTR bound of each tier, in percent: inclusive for leaderboard rows, exclusive for result positions.
QUERY_TIERS = {"high": 70, "medium": 50}
POSITION_TIERS = {"high": 35, "medium": 15}
LOWEST_TIER = "low"

# Short display tag for each category. Any other value falls back to the informational tag.
CATEGORY_TAGS = {
    "informational": "info",
    "navigational": "nav",
    "transactional": "trans",
}


def build_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Unpivot the KPIs to one row per metric, with its ``value`` and display ``label``."""

    def build_card(metric: str) -> Column:
        format_label = (
            labels.count_label if metric == "total_queries" else labels.percent_label
        )
        value = F.col(metric).cast("double")
        return F.struct(
            F.lit(metric).alias("metric"),
            value.alias("value"),
            format_label(metric).alias("label"),
        )

    return kpis.select(F.inline(F.array(*map(build_card, kpis.columns))))


def build_leaderboard(top_queries: DataFrame) -> DataFrame:
    """Return the top queries with their rank, volume bar length, CTR tier and category tag."""
    tier_rules = [
        (tier, F.col("ctr_pct") >= threshold) for tier, threshold in QUERY_TIERS.items()
    ]
    tag_rules = [
        (tag, F.col("query_category") == category)
        for category, tag in CATEGORY_TAGS.items()
    ]
    rank_window = Window.orderBy(*leaderboard_sort_order())
    row_no = F.row_number().over(rank_window)
    return top_queries.select(
        row_no.alias("row_no"),
        "query_text_normalized",
        "searches",
        "ctr_pct",
        (row_no <= 3).alias("is_top3"),
        (100 * F.col("searches") / F.first("searches").over(rank_window)).alias(
            "volume_pct_of_max"
        ),
        first_match(tier_rules, LOWEST_TIER).alias("ctr_tier"),
        first_match(tag_rules, CATEGORY_TAGS["informational"]).alias("category_tag"),
        labels.fill_empty_text("query_category", "—").alias("category_label"),
    ).orderBy("row_no")


def with_ctr_tier(positions: DataFrame) -> DataFrame:
    """Add each rank's ``ctr_tier`` to the position dataset."""
    tier_rules = [
        (tier, F.col("ctr_pct") > threshold)
        for tier, threshold in POSITION_TIERS.items()
    ]
    return positions.withColumn("ctr_tier", first_match(tier_rules, LOWEST_TIER))


def build_chart_series(
    daily: DataFrame, positions: DataFrame, depth: DataFrame, devices: DataFrame
) -> DataFrame:
    """Union the four chart series into one table: ``chart``, ``label``, ``value`` and, for positions, ``tier``."""

    def to_series(
        df: DataFrame,
        chart: str,
        label: Column,
        value_col: str,
        tier: Column | None = None,
    ) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            label.alias("label"),
            F.col(value_col).cast("double").alias("value"),
            F.lit(tier).cast("string").alias("tier"),
        )

    tiered_positions = with_ctr_tier(positions)
    charts = [
        to_series(daily, "daily", labels.day_label("day"), "queries"),
        to_series(
            tiered_positions,
            "position",
            labels.position_label("position"),
            "ctr_pct",
            F.col("ctr_tier"),
        ),
        to_series(depth, "depth", labels.depth_label("depth"), "sessions"),
        to_series(
            devices,
            "devices",
            labels.fill_empty_text("device_type", "unknown"),
            "queries",
        ),
    ]
    return reduce(DataFrame.unionByName, charts)
