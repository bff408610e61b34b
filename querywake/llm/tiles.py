"""Candidate verification for a similarity join, in tiles of bounded size.

``members_df`` has one row per ``hub`` and ``set_id``, with the inverted lists that the set probes (``probed``) and is
indexed in (``posted``). ``sets_df`` has each set's ``doc_id``, ``n_shingles`` and ``text``. Two sets are a candidate
pair if one probes a list that contains the other. A hub's members are hash-partitioned into slices, and a tile is one
slice or a pair of slices, so each text is shuffled once per tile rather than once per candidate pair.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.llm.arrays import RaggedArray
from querywake.llm.tasks import ship_library, checkpoint_and_cleanup
from querywake.llm.words import compute_shingle_ids
from querywake.operators.generic.graphs import connected_components
from querywake.operators.generic.joins import lookup_join


def find_all_edges(
    members_df: DataFrame,
    sets_df: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    capacity: int,
) -> DataFrame:
    """Return every similar candidate pair ``a``, ``b`` with its ``jaccard`` similarity. Pairs are not deduplicated."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        empty_ids = np.empty(0, np.int64)
        edges = [(empty_ids, empty_ids, np.empty(0))]
        for row, matches, scores in _iter_similar_rows(
            tile, shingle_size, threshold, groups=doc_ids
        ):
            edges.append(
                (np.full(len(matches), doc_ids[row]), doc_ids[matches], scores)
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*edges, strict=True)],
            ["a", "b", "jaccard"],
        )

    sliced_df = _assign_slices(members_df, sets_df, capacity).withColumn(
        "open_slices", F.col("slices")
    )
    return _map_tiles(
        sliced_df, sets_df, find_tile_edges, "a long, b long, jaccard double"
    )


def find_spanning_edges(
    members_df: DataFrame,
    sets_df: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    capacity: int,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as :func:`find_all_edges`, at most one per tile row."""

    def merge_components(tile: pa.Table) -> pa.Table:
        initial_groups = tile["group"].to_numpy()
        groups = initial_groups.copy()
        for row, matches, _ in _iter_similar_rows(
            tile, shingle_size, threshold, groups
        ):
            groups_to_merge = np.append(groups[matches], groups[row])
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
        return pa.table({"a": initial_groups, "b": groups}).filter(
            initial_groups != groups
        )

    sliced_df = _assign_slices(members_df, sets_df, capacity)
    first_pass_df = sliced_df.withColumns(
        {"open_slices": F.lit(1), "group": F.col("doc_id")}
    )
    edges_df = checkpoint_and_cleanup(
        _map_tiles(first_pass_df, sets_df, merge_components, "a long, b long")
    )
    remaining_df = sliced_df.filter(F.col("slices") > 2).drop("slice", "slices")
    if remaining_df.isEmpty():
        return edges_df

    components_df = connected_components(edges_df).toDF("doc_id", "group")
    grouped_df = lookup_join(remaining_df, components_df, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    return edges_df.unionByName(
        _map_tiles(
            _assign_slices_isolating_outliers(
                checkpoint_and_cleanup(grouped_df), capacity
            ),
            sets_df,
            merge_components,
            "a long, b long",
        )
    )


def _assign_slices(
    members_df: DataFrame, sets_df: DataFrame, capacity: int
) -> DataFrame:
    """Add each hub's slice count (``slices``) and hash each member to a ``slice``."""
    sized_df = checkpoint_and_cleanup(
        lookup_join(
            members_df, sets_df.select("set_id", "doc_id", "n_shingles"), "set_id"
        )
    )
    slice_counts_df = sized_df.groupBy("hub").agg(
        _required_slice_count(F.lit(True), capacity).alias("slices")
    )
    return lookup_join(sized_df, slice_counts_df, "hub").withColumn(
        "slice", F.pmod(F.xxhash64("set_id"), F.col("slices"))
    )


def _assign_slices_isolating_outliers(
    members_df: DataFrame, capacity: int
) -> DataFrame:
    """Assign members outside each hub's largest group to the first slices, and count only those in ``open_slices``."""
    largest_groups = members_df.groupBy("hub", "group").count().groupBy("hub")
    largest_groups = largest_groups.agg(
        F.max_by("group", F.struct("count", "group")).alias("main")
    )
    flagged_df = lookup_join(members_df, largest_groups, "hub").withColumn(
        "stray", F.col("group") != F.col("main")
    )
    is_outlier = F.col("stray")
    set_hash = F.xxhash64("set_id")
    open_slices = F.col("open_slices")
    main_slices = F.col("main_slices")
    slice_counts_df = flagged_df.groupBy("hub").agg(
        _required_slice_count(is_outlier, capacity).alias("open_slices"),
        _required_slice_count(~is_outlier, capacity).alias("main_slices"),
    )
    slice_id = F.when(is_outlier, F.pmod(set_hash, open_slices)).otherwise(
        open_slices + F.pmod(set_hash, main_slices)
    )
    return lookup_join(
        flagged_df, slice_counts_df.filter(open_slices > 0), "hub"
    ).withColumns({"slices": open_slices + main_slices, "slice": slice_id})


def _required_slice_count(condition: Column, capacity: int) -> Column:
    total_size = F.sum(
        F.when(condition, F.least("n_shingles", F.lit(capacity))).otherwise(0)
    )
    return F.ceil(total_size / capacity)


def _map_tiles(
    sliced_df: DataFrame,
    sets_df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice, and to each pair of slices that includes one of the first ``open_slices``."""
    ship_library(sets_df.sparkSession)
    slice_id = F.col("slice")
    other_slice_id = F.col("other")
    open_slices = F.col("open_slices")
    num_paired_slices = F.when(slice_id < open_slices, F.col("slices")).otherwise(
        open_slices
    )
    return (
        lookup_join(sliced_df, sets_df.select("set_id", "text"), "set_id")
        .withColumn(
            "other",
            F.explode(
                F.array_union(
                    F.sequence(F.lit(0), num_paired_slices - 1), F.array(slice_id)
                )
            ),
        )
        .withColumns(
            {
                "low": F.least(slice_id, other_slice_id),
                "high": F.greatest(slice_id, other_slice_id),
            }
        )
        .groupBy("hub", "low", "high")
        .applyInArrow(func, schema)
    )


def _iter_similar_rows(
    tile: pa.Table, shingle_size: int, threshold: Fraction, groups: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, matching rows, Jaccard scores)`` for each row that has similar candidates in other groups.

    The caller may update ``groups`` in place during iteration.
    """
    probed, posted = (
        RaggedArray.from_lists(tile[name].combine_chunks())
        for name in ("probed", "posted")
    )
    inverted_index = defaultdict(list)
    for list_id, row in zip(
        posted.values.tolist(), posted.owners.tolist(), strict=True
    ):
        inverted_index[list_id].append(row)
    join_sides = (
        tile["slice"].to_numpy()
        if tile["low"][0] != tile["high"][0]
        else np.arange(len(tile))
    )
    shingles = compute_shingle_ids(tile["text"].combine_chunks(), shingle_size)
    sizes = shingles.lengths
    in_probe = np.zeros(shingles.values.max() + 1, bool)

    for row, list_ids in enumerate(probed):
        candidates = np.fromiter(
            set().union(
                *(inverted_index.get(list_id, ()) for list_id in list_ids.tolist())
            ),
            np.int64,
        )
        passes_size_filter = (
            sizes[candidates] * threshold.denominator
            >= sizes[row] * threshold.numerator
        )
        candidates = candidates[
            passes_size_filter
            & (groups[candidates] != groups[row])
            & (join_sides[candidates] != join_sides[row])
        ]
        if not len(candidates):
            continue
        in_probe[shingles[row]] = True
        candidate_shingles = shingles.take(candidates)
        intersection_sizes = candidate_shingles.sums(
            in_probe[candidate_shingles.values]
        )
        in_probe[shingles[row]] = False
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        is_similar = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        if is_similar.any():
            yield row, candidates[is_similar], (intersection_sizes / union_sizes)[
                is_similar
            ]
