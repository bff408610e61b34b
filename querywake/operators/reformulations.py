"""Reformulation chains: how users refine a query, traced through ``parent_query_id``.

Chains depend only on parent links. A parent may be in another session, have a later timestamp or have several children.
The chain operators materialize each iteration of the ancestor traversal in the scratch directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.outcomes import has_zero_results
from querywake.operators.clicks import with_clicked_flag
from querywake.operators.generic.graphs import (
    PathAggregate,
    resolve_ancestors,
    find_cycles,
)
from querywake.operators.generic.id_sets import with_membership_flag
from querywake.operators.generic.joins import lookup_join
from querywake.operators.generic.ranking import top_per_group
from querywake.sources.scratch import materialize


def reformulation_chains(queries: DataFrame) -> DataFrame:
    """Return every root query and its descendants, each with its ``depth`` and path of ids from the root.

    Root queries have no parent and have depth 1. Queries whose links lead to a missing parent or a cycle are
    excluded; :func:`find_broken_chains` lists them.
    """
    ancestor_path = PathAggregate(
        F.array("parent"), lambda lower, upper: F.concat(upper, lower)
    )
    paths = _find_descendants(queries, above=ancestor_path).select("query_id", "above")
    is_root = F.col("parent_query_id").isNull()
    path = F.array_append("above", F.col("query_id"))
    return (
        queries.filter(~is_root)
        .join(paths, "query_id")
        .unionByName(queries.filter(is_root).withColumn("above", F.array()))
        .select(
            "session_id",
            F.size(path).alias("depth"),
            "query_id",
            "query_text",
            "submitted_at",
            path.alias("reformulation_path"),
        )
        .orderBy("session_id", "submitted_at", "query_id")
    )


def chain_outcomes(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Summarize each reformulated root query: chain size and depth, final query and depth of the first click."""
    descendants = materialize(
        _find_descendants(
            queries, hops=PathAggregate(F.lit(1), lambda lower, upper: lower + upper)
        )
    )
    roots = descendants.select("root_query_id").distinct()
    chain_nodes = descendants.unionByName(
        roots.withColumns({"query_id": F.col("root_query_id"), "hops": F.lit(0)})
    )

    depth = F.col("hops") + 1
    final_query = F.max(
        F.struct("hops", "submitted_at", "query_id", "query_text_normalized")
    )
    return (
        with_clicked_flag(chain_nodes.join(queries, "query_id"), clicks, "query_id")
        .groupBy("root_query_id")
        .agg(
            F.min_by("query_text_normalized", "hops").alias("root_text"),
            F.count("*").alias("chain_size"),
            F.max(depth).alias("max_depth"),
            F.count_if(has_zero_results()).alias("zero_result_queries"),
            F.min(F.when(F.col("clicked"), depth)).alias("first_click_depth"),
            final_query["query_id"].alias("final_query_id"),
            final_query["query_text_normalized"].alias("final_text"),
        )
    )


def find_broken_chains(queries: DataFrame) -> DataFrame:
    """Return the queries that do not resolve to a root query, with the ``cause`` and the query to repair.

    An ``orphan`` references a parent missing from the log, and a ``cycle`` member is its own ancestor. Their
    descendants are labeled ``below_orphan`` and ``below_cycle``. ``anchor_query_id`` is the id of the
    orphan, or the smallest id in the cycle.
    """
    ancestors = resolve_ancestors(
        _build_parent_edges(queries),
        highest=PathAggregate(F.col("node"), lambda lower, upper: upper),
    )
    cause = F.when(F.col("node") == F.col("highest"), "orphan").otherwise(
        "below_orphan"
    )
    orphaned = (
        _with_root_flag(ancestors, queries)
        .filter(~F.col("has_root"))
        .select("node", cause, "highest")
    )

    unresolved_edges = _build_parent_edges(queries).join(
        ancestors.filter(~F.col("at_top")), "node", "left_semi"
    )
    cause = F.when(F.col("on_cycle"), "cycle").otherwise("below_cycle")
    cyclic = find_cycles(materialize(unresolved_edges)).select("node", cause, "cycle")
    return orphaned.union(cyclic).toDF("query_id", "cause", "anchor_query_id")


def top_refinements(queries: DataFrame, clicks: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most common refinements of each query text, with their share and how often they were clicked.

    Materializes the counts per text pair so that the joins run only once for both the ranking and the totals.
    """
    query_text = F.col("query_text_normalized")
    parents = queries.select(
        F.col("query_id").alias("parent_query_id"), query_text.alias("from_text")
    )
    children = queries.filter(F.col("parent_query_id").isNotNull()).withColumn(
        "to_text", query_text
    )
    pair_counts = materialize(
        lookup_join(
            with_clicked_flag(children, clicks, "query_id"), parents, "parent_query_id"
        )
        .filter(F.col("from_text") != F.col("to_text"))
        .groupBy("from_text", "to_text")
        .agg(
            F.count("*").alias("refinements"),
            F.count_if("clicked").alias("clicked_refinements"),
        )
    )
    totals = pair_counts.groupBy("from_text").agg(
        F.sum("refinements").alias("all_refinements")
    )
    return (
        top_per_group(pair_counts, ["from_text"], [F.desc("refinements"), "to_text"], k)
        .join(totals, "from_text")
        .withColumn("share", F.col("refinements") / F.col("all_refinements"))
        .select(
            "from_text",
            "place",
            "to_text",
            "refinements",
            "clicked_refinements",
            "share",
        )
    )


def _build_parent_edges(queries: DataFrame) -> DataFrame:
    children = queries.filter(F.col("parent_query_id").isNotNull())
    return children.select(
        F.col("query_id").alias("node"), F.col("parent_query_id").alias("parent")
    )


def _with_root_flag(ancestors: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep the nodes whose traversal terminated and add ``has_root``: whether the topmost ancestor is in the log."""
    known_ids = queries.select(F.col("query_id").alias("ancestor"))
    return with_membership_flag(
        ancestors.filter("at_top"), known_ids, "ancestor", "has_root", skewed=True
    )


def _find_descendants(queries: DataFrame, **aggregates: PathAggregate) -> DataFrame:
    """Return ``query_id``, ``root_query_id`` and the path aggregates for every descendant of a root query."""
    rooted = _with_root_flag(
        resolve_ancestors(_build_parent_edges(queries), **aggregates), queries
    ).filter("has_root")
    return rooted.select(
        F.col("node").alias("query_id"),
        F.col("ancestor").alias("root_query_id"),
        *aggregates
    )
