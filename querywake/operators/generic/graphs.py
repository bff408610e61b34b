"""Ancestor resolution and connected components in a logarithmic number of joins.

A *links* table has the columns ``node`` and ``parent``, with one row per node that has a parent. Traversal uses
pointer jumping: each iteration moves every node's pointer to its ancestor's ancestor, doubling the distance covered,
so a chain of a million links takes twenty iterations. Each iteration is materialized in the scratch directory.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.operators.generic.id_sets import with_membership_flag
from querywake.operators.generic.joins import lookup_join
from querywake.sources.scratch import materialize, materialize_by_flag


@dataclass(frozen=True)
class PathAggregate:
    """An aggregate over a path: the value of one link, and a function combining a lower and an upper path segment."""

    of_link: Column
    combine: Callable[[Column, Column], Column]


def resolve_ancestors(links: DataFrame, **aggregates: PathAggregate) -> DataFrame:
    """Resolve each node's root ancestor by following parent links to any depth.

    Returns ``node``, ``ancestor``, ``at_top`` and the ``aggregates`` over the path from node to ancestor. Where
    ``at_top`` is true, the ancestor is a root. All other nodes are on a cycle or descend from one.
    """
    state = links.select(
        "node",
        F.col("parent").alias("ancestor"),
        *(agg.of_link.alias(name) for name, agg in aggregates.items()),
    )
    state = with_membership_flag(
        state,
        links.select(F.col("node").alias("ancestor")),
        "ancestor",
        "has_link",
        skewed=True,
    )
    state = state.withColumn("at_top", ~F.col("has_link")).drop("has_link")

    resolved = state.limit(0)
    cleanup_stack = ExitStack()
    while True:
        # Release the previous iteration's unresolved nodes as soon as this iteration is materialized.
        with cleanup_stack.pop_all():
            state_by_flag = materialize_by_flag(state, "at_top", cleanup_stack)
        all_nodes = reduce(DataFrame.unionByName, state_by_flag.values(), resolved)
        # Stop if all remaining nodes reached a root, or none did. Depths are contiguous, so then none ever will.
        if len(state_by_flag) < 2:
            return all_nodes
        resolved = resolved.unionByName(state_by_flag[True])
        state = _jump_pointers(state_by_flag[False], all_nodes, aggregates)


def find_cycles(links: DataFrame) -> DataFrame:
    """Return ``node``, ``cycle`` (the cycle's minimum node) and ``on_cycle`` for links that never reach a root.

    Nodes must be integers, and every parent must have a link of its own.
    """
    aggregates = {"least": PathAggregate(F.col("node"), F.least)}
    state = links.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.col("node").alias("least"),
        F.lit(False).alias("at_top"),
    )
    # Both metrics are non-increasing. They converge once every ancestor is on a cycle and has traversed all of it.
    convergence_metrics = [
        F.count_distinct("ancestor"),
        F.sum(F.col("least").cast("decimal(28,0)")),
    ]
    previous_metrics = None
    while True:
        state = materialize(_jump_pointers(state, state, aggregates))
        current_metrics = state.agg(*convergence_metrics).first()
        if current_metrics == previous_metrics:
            break
        previous_metrics = current_metrics

    cycle_labels = state.select(
        F.col("node").alias("ancestor"), F.col("least").alias("cycle")
    )
    cycle_members = state.select(F.col("ancestor").alias("node"))
    labeled_nodes = lookup_join(state, cycle_labels, "ancestor").select("node", "cycle")
    return with_membership_flag(labeled_nodes, cycle_members, "node", "on_cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the minimum node of its ``component``.

    The minimum node itself is omitted from the output. Each iteration links every node to its smallest neighbour,
    contracts the resulting trees to their roots, and repeats on the edges left between roots. Every two iterations
    at least halve the node count.
    """
    labels = None
    while True:
        oriented_edges = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = materialize(oriented_edges.filter(F.col("a") != F.col("b")).distinct())
        if edges.isEmpty():
            return edges.toDF("node", "component") if labels is None else labels

        parent_links = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = resolve_ancestors(parent_links).select(
            "node", F.col("ancestor").alias("component")
        )
        labels = (
            roots
            if labels is None
            else _relabel_with_roots(labels, "component", roots).unionByName(roots)
        )
        edges = _relabel_with_roots(_relabel_with_roots(edges, "a", roots), "b", roots)


def _jump_pointers(
    unresolved: DataFrame, all_nodes: DataFrame, aggregates: Mapping[str, PathAggregate]
) -> DataFrame:
    path_segments = all_nodes.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "at_top", *aggregates).alias("_upper"),
    )
    upper_segment = F.col("_upper")
    return lookup_join(unresolved, path_segments, "ancestor").select(
        "node",
        upper_segment["ancestor"].alias("ancestor"),
        *(
            agg.combine(F.col(name), upper_segment[name]).alias(name)
            for name, agg in aggregates.items()
        ),
        upper_segment["at_top"].alias("at_top"),
    )


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, roots.toDF(column, "_root"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")
