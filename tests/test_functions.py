"""Tests that compare column expressions with Python's exact arithmetic, date and string handling."""

import sys
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from querywake.functions import arithmetic, dates, labels
from querywake.functions.keys import surrogate_key
from tests.compare import collect_rows
from tests.logs import parse_utc

HYPOTHESIS_SETTINGS = settings(max_examples=15, deadline=None, database=None)


def evaluate_expression(spark, expression, **columns):
    """Evaluate the expression over the given columns and return one value per row."""
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame(pa.table(columns)).select(expression)
        )
    ]


def round_half_away(value, places):
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def test_percent_is_exact_for_all_small_counts(spark):
    pairs = [(part, total) for total in range(1, 400) for part in range(total + 1)]
    parts, totals = zip(*pairs, strict=True)
    actual = evaluate_expression(
        spark, arithmetic.percent("part", "whole", 2), part=parts, whole=totals
    )
    assert actual == [
        round_half_away(Fraction(100 * part, total), 2) for part, total in pairs
    ]


@HYPOTHESIS_SETTINGS
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(-(2**63), 2**63 - 1)),
        min_size=20,
    ),
    places=st.integers(0, 4),
)
def test_ratio_rounds_half_away_from_zero(spark, pairs, places):
    numerators, denominators = zip(*pairs, (-1, 2), (1, 0), strict=True)
    actual = evaluate_expression(
        spark, arithmetic.ratio("n", "d", places), n=numerators, d=denominators
    )
    fractions = zip(numerators, denominators, strict=True)
    expected = [
        round_half_away(Fraction(n, d), places) if d else None for n, d in fractions
    ]
    assert actual == expected


def test_decimal_ratio_uses_full_numerator_precision(spark):
    amounts = [
        Decimal(value)
        for value in ("1.005", "1.00499999999999999", "-1.005", "0.04", "-0.039999")
    ]
    actual = evaluate_expression(
        spark, arithmetic.decimal_ratio("n", "d", 2), n=amounts, d=[1, 1, 1, 8, 8]
    )
    assert actual == [
        Decimal(value) for value in ("1.01", "1.00", "-1.01", "0.01", "0.00")
    ]


def test_sum_as_decimal_avoids_64_bit_overflow(spark):
    assert evaluate_expression(
        spark, arithmetic.sum_as_decimal("n"), n=[2**63 - 1] * 3
    ) == [3 * (2**63 - 1)]


def test_safe_divide_handles_zero_and_null(spark):
    columns = {"n": [1, 1, 1], "d": [4, 0, None]}
    assert evaluate_expression(spark, arithmetic.safe_divide("n", "d"), **columns) == [
        0.25,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, arithmetic.safe_divide("n", "d", default=0), **columns
    ) == [0.25, 0, 0]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.datetimes(
            datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
        ),
        min_size=20,
    )
)
def test_date_parts_are_extracted_in_utc(spark, timestamps):
    timestamps = [
        *timestamps,
        parse_utc("1969-12-31 23:59:59.999999"),
        parse_utc("2025-03-02 23:59:59.999999"),
    ]
    parts = F.struct(
        dates.utc_date("t").alias("day"),
        dates.utc_hour("t").alias("hour"),
        dates.utc_week_start("t").alias("week"),
        dates.utc_midnight(dates.utc_month("t")).alias("month"),
    )
    assert evaluate_expression(spark, parts, t=timestamps) == [
        {
            "day": timestamp.date(),
            "hour": timestamp.hour,
            "week": timestamp.date() - timedelta(days=timestamp.weekday()),
            "month": datetime(timestamp.year, timestamp.month, 1, tzinfo=UTC),
        }
        for timestamp in timestamps
    ]


def test_surrogate_keys_distinguish_nulls_and_column_boundaries(spark):
    columns = {
        "a": [None, "x", "", None, "ab", "a", "ab"],
        "b": ["x", None, "x", None, "c", "bc", "c"],
    }
    keys = evaluate_expression(spark, surrogate_key("a", "b"), **columns)
    assert None not in keys
    assert len(set(keys)) == 6
    assert keys[4] == keys[6]


@pytest.mark.parametrize(
    ("label", "cases"),
    [
        (
            labels.count_label,
            {0: "0", 999: "999", 1000: "1.0K", 1250: "1.3K", 1_234_567: "1234.6K"},
        ),
        (
            labels.percent_label,
            {
                Decimal("64.0"): "64%",
                Decimal("100.0"): "100%",
                Decimal("4.9"): "4.9%",
                None: None,
            },
        ),
        (labels.depth_label, {1: "1 query", 2: "2 queries"}),
        (labels.day_label, {parse_utc("2025-02-09").date(): "2/9"}),
        (labels.position_label, {10: "#10"}),
    ],
)
def test_labels(spark, label, cases):
    assert evaluate_expression(spark, label("value"), value=list(cases)) == list(
        cases.values()
    )
