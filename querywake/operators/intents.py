"""Clustering query texts into intents by co-clicked URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.operators.clicks import deduplicate_clicks
from querywake.operators.generic.graphs import connected_components
from querywake.operators.generic.joins import lookup_join
from querywake.sources.scratch import materialize


def build_coclick_edges(
    queries: DataFrame, results: DataFrame, clicks: DataFrame, min_clicks: int = 2
) -> DataFrame:
    """Return the pairs of query ``text`` and ``url`` that have at least ``min_clicks`` distinct clicks."""
    query_texts = queries.select(
        "query_id", F.col("query_text_normalized").alias("text")
    )
    clicks_with_url = lookup_join(
        deduplicate_clicks(clicks), results.select("result_id", "url"), "result_id"
    )
    return (
        lookup_join(clicks_with_url, query_texts, "query_id")
        .groupBy("text", "url")
        .agg(F.count("*").alias("clicks"))
        .filter(F.col("clicks") >= min_clicks)
    )


def coclick_clusters(coclick_edges: DataFrame) -> DataFrame:
    """Cluster the query texts from :func:`build_coclick_edges` that share URLs, directly or transitively.

    Each cluster is labeled with its minimum text. A URL's texts are linked to their minimum rather than
    pairwise, so a popular URL adds only one edge per text. Materializes the edges and each iteration.
    """
    coclick_edges = materialize(coclick_edges.select("text", "url"))
    min_text_per_url = coclick_edges.groupBy("url").agg(F.min("text").alias("b"))
    text_edges = lookup_join(coclick_edges, min_text_per_url, "url").select(
        F.col("text").alias("a"), "b"
    )
    clustered_texts = materialize(
        coclick_edges.groupBy("text")
        .agg(F.count("*").alias("linked_urls"))
        .join(
            connected_components(text_edges).withColumnRenamed("node", "text"),
            "text",
            "left",
        )
        .select(
            F.col("text").alias("query_text_normalized"),
            "linked_urls",
            F.coalesce("component", "text").alias("cluster_text"),
        )
    )
    cluster_sizes = clustered_texts.groupBy("cluster_text").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(clustered_texts, cluster_sizes, "cluster_text")
