"""Click and bounce metrics for the domains in search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.outcomes import BOUNCE_THRESHOLD_MS
from querywake.operators.clicks import deduplicate_clicks, with_click_count
from querywake.operators.generic.joins import lookup_join
from querywake.operators.generic.ranking import top_per_group
from querywake.operators.positions import click_lift
from querywake.sources.scratch import materialize


def domain_click_lift(results: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each domain's clicks relative to the expected clicks of an average result at the same ranks."""
    return click_lift(results, clicks, "domain")


def top_urls_per_domain(results: DataFrame, clicks: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most clicked URLs per domain, with their share of the domain's clicks.

    Materializes the per-URL counts so that the results are joined only once for both the ranking and the totals.
    """
    url_counts = materialize(
        with_click_count(
            results.filter(F.col("domain").isNotNull()), clicks, "result_id"
        )
        .groupBy("domain", "url")
        .agg(
            F.count("*").alias("impressions"),
            F.sum("click_count").alias("total_clicks"),
        )
        .filter(F.col("total_clicks") > 0)
    )
    domain_totals = url_counts.groupBy("domain").agg(
        F.sum("total_clicks").alias("site_clicks")
    )
    return (
        top_per_group(url_counts, ["domain"], [F.desc("total_clicks"), "url"], k)
        .join(domain_totals, "domain")
        .withColumn("click_share", F.col("total_clicks") / F.col("site_clicks"))
        .select("domain", "place", "url", "impressions", "total_clicks", "click_share")
    )


def pogo_sticking(
    results: DataFrame, clicks: DataFrame, bounce_ms: int = BOUNCE_THRESHOLD_MS
) -> DataFrame:
    """Return, per domain, how often users bounced and then clicked another result of the same query.

    For any click, the latest click on a different result is on one of the query's two most recently
    clicked results. Looking up only those two avoids a self-join of each query's clicks.
    """
    last_click_per_result = clicks.groupBy("query_id", "result_id").agg(
        F.max("clicked_at").alias("last_at")
    )
    latest_two_results = (
        top_per_group(
            last_click_per_result, ["query_id"], [F.desc("last_at"), "result_id"], 2
        )
        .groupBy("query_id")
        .agg(
            F.min_by("result_id", "place").alias("latest_result_id"),
            F.max("last_at").alias("latest_at"),
            F.max(F.when(F.col("place") == 2, F.col("last_at"))).alias("runner_up_at"),
        )
    )
    is_latest_result = F.col("result_id") == F.col("latest_result_id")
    last_other_click_at = F.when(is_latest_result, F.col("runner_up_at")).otherwise(
        F.col("latest_at")
    )
    is_bounce = F.col("dwell_time_ms") < bounce_ms
    count_exprs = {
        "total_clicks": F.count("*"),
        "bounces": F.count_if(is_bounce),
        "pogo_clicks": F.count_if(
            is_bounce & (last_other_click_at > F.col("clicked_at"))
        ),
    }
    return (
        lookup_join(deduplicate_clicks(clicks), latest_two_results, "query_id")
        .groupBy("result_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(results.select("result_id", "domain"), "result_id")
        .groupBy("domain")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("pogo_rate", F.col("pogo_clicks") / F.col("total_clicks"))
    )
