"""Check the generic operators against brute-force Python implementations."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from querywake.operators.generic import (
    graphs,
    id_ranges,
    id_sets,
    joins,
    ranking,
    series,
)
from querywake.operators.periods import filter_last_n_days
from tests.compare import assert_same_rows, collect_rows, settings, create_df
from tests.logs import parse_utc

FIRST_DAY = date(2025, 1, 1)


def date_at_offset(offset):
    return FIRST_DAY + timedelta(days=offset)


def test_lookup_join_matches_null_keys_and_keeps_unmatched_rows(spark):
    df = create_df(spark, "key string, n int", [("a", 1), (None, 2), ("b", 3)])
    lookup_df = create_df(
        spark, "key string, name string", [("a", "first"), (None, "nobody")]
    )
    assert_same_rows(
        joins.lookup_join(df, lookup_df, "key", "left"),
        [("a", 1, "first"), (None, 2, "nobody"), ("b", 3, None)],
    )


@pytest.mark.parametrize("trim_up_to", ["1000", "1"])
def test_top_per_group_with_and_without_salting(spark, trim_up_to):
    df = spark.range(100).select(
        "id", F.least(F.col("id") % 7, F.lit(1)).alias("group")
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trim_up_to}):
        for top_n_fn in (ranking.top_per_group, ranking.top_in_two_stages):
            assert_same_rows(
                top_n_fn(df, ["group"], [F.desc("id")], 2),
                [(98, 0, 1), (91, 0, 2), (99, 1, 1), (97, 1, 2)],
            )


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_group_position_is_continuous_across_partitions(spark, slices):
    rng = random.Random(slices)
    rows = [
        (rng.choice([5, rng.randrange(30)]), rng.randrange(3), row_id)
        for row_id in range(400)
    ]
    expected, ids_by_group = [], defaultdict(list)
    for group, time, row_id in sorted(rows):
        expected.append(
            (
                row_id,
                len(ids_by_group[group]) + 1,
                ids_by_group[group][-1] if ids_by_group[group] else None,
            )
        )
        ids_by_group[group].append(row_id)

    numbered_df = ranking.with_group_position(
        create_df(spark, "g int, time int, n int", rows), "g", ["time", "n"], slices
    )
    assert_same_rows(numbered_df.select("n", "position", "previous.n"), expected)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_id_sets_are_exact_at_block_boundaries_and_int64_limits(spark, key_type):
    ids = [*range(-130, 130), -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1, None]
    member_ids = [
        *random.Random(0).choices(ids, k=200),
        -1,
        63,
        -(2**63),
        2**63 - 1,
        None,
    ]
    df, members_df = (
        create_df(spark, "id bigint", zip(values)).selectExpr(
            "id", f"CAST(id AS {key_type}) AS key"
        )
        for values in (ids, member_ids)
    )
    non_null_ids = [value for value in member_ids if value is not None]

    for skewed in (False, True):
        flagged_df = id_sets.with_membership_flag(
            df, members_df, "key", "found", skewed
        ).drop("key")
        assert_same_rows(flagged_df, [(value, value in non_null_ids) for value in ids])
    assert_same_rows(
        id_ranges.filter_by_keys(df, members_df, "key").select("id"),
        list(zip(set(non_null_ids))),
    )
    totals_df = (
        id_sets.compute_partial_id_counts(members_df, "key")
        .groupBy()
        .sum("id_rows", "distinct_ids")
    )
    assert collect_rows(totals_df) == [(len(non_null_ids), len(set(non_null_ids)))]


def test_missing_ids_are_deduplicated(spark):
    ids = [*range(-70, 200), -(2**63), 2**63 - 1]
    known_ids = [*random.Random(0).sample(range(-100, 100), 100), None]
    df, members_df = (
        create_df(spark, "id bigint", zip(values))
        for values in ([*ids, *ids, None], known_ids)
    )
    assert_same_rows(
        id_sets.find_missing_ids(df, members_df, "id"),
        list(zip(set(ids) - set(known_ids))),
    )


def test_trailing_window_has_inclusive_start_and_optional_exclusive_end(spark):
    timestamps = [
        (parse_utc(text),)
        for text in (
            "2025-02-22 11:59:59.999999",
            "2025-02-22 12:00",
            "2025-03-01 12:00",
        )
    ]
    queries_df = create_df(spark, "submitted_at timestamp", timestamps)
    naive_noon = datetime(2025, 3, 1, 12)
    assert collect_rows(filter_last_n_days(queries_df, naive_noon, 7)) == timestamps[1:]
    assert (
        collect_rows(filter_last_n_days(queries_df, naive_noon, 7, until=naive_noon))
        == timestamps[1:2]
    )


def test_date_spine_is_inclusive_and_empty_for_reversed_range(spark):
    assert collect_rows(
        series.date_spine(spark, date_at_offset(0), date_at_offset(2))
    ) == [(date_at_offset(0),), (date_at_offset(1),), (date_at_offset(2),)]
    assert (
        collect_rows(series.date_spine(spark, date_at_offset(2), date_at_offset(0)))
        == []
    )


def test_rolling_metric_counts_calendar_days_rather_than_rows(spark):
    daily_df = create_df(
        spark,
        "day date, n int",
        [
            (date_at_offset(0), 1),
            (date_at_offset(1), 10),
            (date_at_offset(3), 100),
            (date_at_offset(9), 1000),
        ],
    )
    rolling_df = daily_df.select(
        series.rolling_metric("n", "day", 3),
        series.rolling_metric("n", "day", 3, F.max, include_current=False),
    )
    assert_same_rows(rolling_df, [(1, None), (11, 1), (110, 10), (1000, None)])


def test_rolling_distinct_counts_each_member_once(spark):
    rng = random.Random(0)
    events = [(rng.randrange(12), rng.randrange(25)) for _ in range(90)]
    df = create_df(
        spark,
        "member int, day date",
        [(member, date_at_offset(offset)) for member, offset in events],
    )

    def count_distinct(end, window_days):
        return len(
            {member for member, offset in events if end - window_days < offset <= end}
        )

    expected = [
        (date_at_offset(end), count_distinct(end, 2), count_distinct(end, 5))
        for end in range(40)
        if count_distinct(end, 5)
    ]
    assert_same_rows(
        series.rolling_distinct_count(df, "member", "day", {"two": 2, "five": 5}),
        expected,
    )


def test_resolve_ancestors_reaches_root_of_deep_chain(spark):
    edges_df = spark.range(1, 3000).select(
        F.col("id").alias("node"), (F.col("id") - 1).alias("parent")
    )
    ancestors_df = graphs.resolve_ancestors(
        edges_df,
        hops=graphs.PathAggregate(F.lit(1), lambda lower, upper: lower + upper),
    )
    expected = [(node, 0, node, True) for node in range(1, 3000)]
    assert_same_rows(
        ancestors_df.select("node", "ancestor", "hops", "at_top"), expected
    )


@pytest.mark.parametrize("seed", range(3))
def test_find_cycles_handles_varying_cycle_and_tail_lengths(spark, seed):
    rng = random.Random(seed)
    ids = iter(range(1000) if seed == 0 else rng.sample(range(-500, 500), 1000))
    edges, expected = [], []
    for cycle_length, tail_length in [
        (1, 0),
        (1, 70),
        (2, 1),
        (8, 3),
        (37, 0),
        (64, 20),
    ]:
        tail = [next(ids) for _ in range(tail_length)]
        cycle = [next(ids) for _ in range(cycle_length)]
        edges += zip(tail + cycle, (tail + cycle)[1:] + cycle[:1], strict=True)
        expected += [(node, min(cycle), node in cycle) for node in tail + cycle]
    assert_same_rows(
        graphs.find_cycles(create_df(spark, "node long, parent long", edges)), expected
    )


@pytest.mark.parametrize("shape", ["path", "sparse"])
def test_connected_components_are_labelled_with_min_node_id(spark, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(200), 200)
    edges = {
        "path": list(zip(nodes, nodes[1:], strict=False)),
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(130)],
    }[shape]
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(create_df(spark, "a int, b int", edges)), expected
    )
