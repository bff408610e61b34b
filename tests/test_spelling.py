"""Tests for spelling suggestions, checked against a brute-force pairwise comparison."""

import random
from itertools import count

import pytest

from querywake.operators.spelling import suggest_spelling_corrections
from tests.compare import assert_same_rows
from tests.logs import make_click, create_input_df, make_query


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def run_spelling_suggestions(spark, zero_result_texts, click_counts, **options):
    """Run the operator on one query per ``zero_result_texts`` entry and ``click_counts[text]`` clicked queries per text."""
    ids = count()
    clicked_queries = [
        make_query(next(ids), text)
        for text, click_count in click_counts.items()
        for _ in range(click_count)
    ]
    zero_result_queries = [
        make_query(next(ids), text, result_count=0) for text in zero_result_texts
    ]
    clicks = [
        make_click(query["query_id"], query["query_id"]) for query in clicked_queries
    ]
    queries_df = create_input_df(
        spark, "queries", clicked_queries + zero_result_queries
    )
    return suggest_spelling_corrections(
        queries_df, create_input_df(spark, "click_events", clicks), **options
    )


@pytest.mark.parametrize(
    "block_lengths", [[1], [2], [3], [64], [4, 2], [3, 2, 1]], ids=str
)
def test_blocking_finds_each_candidate_exactly_once(spark, block_lengths):
    rng = random.Random(sum(block_lengths))
    texts = sorted(
        {"".join(rng.choices("aab😀", k=rng.randint(1, 7))) for _ in range(500)}
    )
    zero_result_texts = rng.sample(texts, len(texts) // 2)
    click_counts = {text: rng.randrange(4) for text in texts}

    expected = []
    for text in zero_result_texts:
        candidates = [
            other
            for other in texts
            if click_counts[other] >= 2 and is_one_edit_apart(text, other)
        ]
        if candidates:
            best = min(
                candidates, key=lambda candidate: (-click_counts[candidate], candidate)
            )
            expected.append((text, 1, best, click_counts[best], len(candidates)))
    assert_same_rows(
        run_spelling_suggestions(
            spark, zero_result_texts, click_counts, block_lengths=block_lengths
        ),
        expected,
    )


def test_long_texts_are_compared_without_truncation(spark):
    long_text = "".join(random.Random(0).choices("abcdefgh", k=200_000))
    typos = [
        long_text[:-1],
        long_text + "x",
        long_text[:12_345] + "x" + long_text[12_346:],
    ]
    two_typos = "x" + long_text[1:-1] + "x"
    actual_df = run_spelling_suggestions(spark, [*typos, two_typos], {long_text: 2})
    assert_same_rows(actual_df, [(typo, 1, long_text, 2, 1) for typo in typos])
