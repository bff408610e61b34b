"""Test suffix sorting and repeated substring removal against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from querywake.llm import queries
from querywake.llm.anchors import compute_anchor_runs
from querywake.llm.arrays import RaggedArray
from querywake.llm.repeats import remove_repeated_spans
from querywake.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_words,
    generate_text,
    sample_rows,
)

REPEAT_UNITS = st.sampled_from([b"a", b"ab", b"\0", b"\xffa", b"abc"])
REPEAT_PATTERNS = st.lists(st.tuples(REPEAT_UNITS, st.integers(1, 150)), max_size=6)


def brute_force_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[pos : pos + length])
        for _, data in texts
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                repeat_mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_repeated in zip(data, repeat_mask, strict=True)
            if not is_repeated
        )


def assert_equals_brute_force(spark, rows, length, **options):
    result_rows = collect_rows(
        remove_repeated_spans(documents(spark, rows), length, **options)
    )
    actual = [
        (*head, [tuple(span.values()) for span in spans], kept_bytes)
        for *head, spans, kept_bytes in result_rows
    ]
    assert_same_rows(actual, list(brute_force_repeats(rows, length)))


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(REPEAT_PATTERNS, st.integers(1, 3), st.integers(1, 500))
def test_buckets_form_suffix_array_with_long_common_prefixes(
    parts, num_copies, bucket_size
):
    text = b"".join(part * count for part, count in parts) * num_copies
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("anchor_bytes", [1, 5, 32, 50])
def test_equal_windows_have_equal_anchors_regardless_of_position(anchor_bytes):
    texts = [
        generate_text(0, 6000).encode(),
        b"",
        b"short",
        b"ab" * 3000,
        generate_text(0, 6000).encode()[777:],
    ]
    runs = compute_anchor_runs(
        RaggedArray.from_binary(pa.array(texts)), 50, anchor_bytes
    )
    anchor_by_window, seen_positions = {}, []
    for row, start, num_windows, anchor in zip(
        runs.row, runs.start, runs.windows, runs.anchor, strict=True
    ):
        for pos in range(start, start + num_windows):
            seen_positions.append((row, pos))
            assert (
                anchor_by_window.setdefault(texts[row][pos : pos + 50], anchor)
                == anchor
            )
    assert seen_positions == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 49)
    ]


def test_boundaries_and_edge_case_rows(spark):
    passage, other_passage = (
        hashlib.shake_128(seed).hexdigest(100) for seed in (b"1", b"2")
    )
    long_text = generate_text(1, 160_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"<{passage}>",
            f"[{passage}]",
            f"<{other_passage[:199]}>",
            f"[{other_passage[:199]}]",
        ),
        # A passage split across adjacent documents must not match.
        *(passage[:100], passage[100:]),
        *(
            "z" * 200,
            "y" * 201,
            "é" * 3000,
            f"{generate_text(2, 60)} - {generate_text(2, 60)}",
            f"({passage}{passage})",
        ),
        *(long_text, long_text[500_000:500_300]),
    ]
    duplicate_rows = [(90, generate_text(3, 50))] * 2
    assert_equals_brute_force(
        spark,
        [
            *enumerate(texts),
            *duplicate_rows,
            (90, generate_text(4, 50)),
            (None, generate_text(5, 50)),
        ],
        200,
    )


@pytest.mark.parametrize(("length", "max_bucket"), [(60, 3), (3, 1024)])
def test_oversized_buckets_and_short_substrings_match_brute_force(
    spark, length, max_bucket
):
    rng = random.Random(0)
    passage = generate_text(0, 30)
    texts_with_passage = [
        f"{generate_text(seed, 12)} {passage[rng.randrange(40) :]} {generate_text(-seed, 12)}"
        for seed in range(1, 60)
    ]
    edited_texts = [edit_words(generate_text(99, 80), seed, 2) for seed in range(30)]
    rows = list(
        enumerate(
            [
                *texts_with_passage,
                *edited_texts,
                *[passage] * 20,
                *("k" * size for size in range(55, 70)),
                "qwq",
            ]
        )
    )
    assert_equals_brute_force(spark, rows, length, max_bucket=max_bucket)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_spans(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_folder):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, kept_bytes in brute_force_repeats(
            sample_rows(sample_folder, "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(queries.repeated_spans(spark, sample_folder), expected)
