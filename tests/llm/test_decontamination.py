"""Test fuzzy matching of benchmark items against a dynamic-programming edit distance reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from querywake.llm import queries
from querywake.llm.decontamination import (
    MatchConfig,
    FuzzyMatchIndex,
    drop_contaminated,
    find_matches,
    flag_contaminated,
    normalize_text,
)
from querywake.llm.edit_distance import substring_distance
from tests.compare import assert_same_rows, collect_rows, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample_rows

# Synthetic benchmark item. It has 50 characters, so five edits are allowed.
BENCHMARK_TEXT = "which river runs through the old town of vorzin ba"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


@settings(deadline=None)
@given(st.text("abé", max_size=150), st.text("abé", max_size=150))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_percent", [0, 1, 10, 30])
@pytest.mark.parametrize("alphabet", ["ab", "abcdeá😀"])
def test_index_finds_all_matches_within_max_edit_distance(error_percent, alphabet):
    rng = random.Random(error_percent)

    def random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    def mutate(item):
        for _ in range(rng.randint(0, 2) + len(item) * error_percent // 100):
            pos = rng.choice([0, len(item) - 1, *[rng.randrange(len(item))] * 4])
            item = (
                item[:pos]
                + random_string(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        return (
            random_string(rng.choice([0, 15]))
            + item
            + random_string(rng.choice([0, 15]))
        )

    items = [random_string(length) for length in (9, 20, 41, 70, 130)]
    texts = ["", *items, *(mutate(item) for item in items for _ in range(8))]
    candidates = (
        (text_idx, item_idx, reference_edit_distance(item, text))
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
    )
    expected = {
        candidate
        for candidate in candidates
        if candidate[2] <= len(items[candidate[1]]) * error_percent // 100
    }
    assert set(FuzzyMatchIndex(items, error_percent).search(texts)) == expected


def test_edit_threshold_normalization_ties_and_edge_case_rows(spark):
    def text_with_errors(count):
        return "".join(
            "#" if pos % 8 == 3 and pos < 8 * count else char
            for pos, char in enumerate(BENCHMARK_TEXT)
        )

    benchmark_df = create_benchmark_df(
        spark,
        [
            (2, BENCHMARK_TEXT),
            (1, BENCHMARK_TEXT.title()),
            (1, BENCHMARK_TEXT),
            (3, None),
            (4, ""),
            (5, "two words"),
        ],
    )
    contaminated_rows = [
        (1, BENCHMARK_TEXT.upper().replace(" ", " \n "), 0),
        (2, f"{generate_text(0, 150_000)} {text_with_errors(5)}", 5),
        (None, BENCHMARK_TEXT, 0),
        (None, BENCHMARK_TEXT, 0),
    ]
    clean_rows = [
        (1, text_with_errors(6)),
        (3, BENCHMARK_TEXT[:25]),
        (4, BENCHMARK_TEXT[25:]),
        (None, "x"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    short_match_row = (10 + EDGE_CASE_TEXTS.index("two words"), "two words")
    clean_rows.remove(short_match_row)
    docs = documents(
        spark, [*(row[:2] for row in contaminated_rows), short_match_row, *clean_rows]
    )
    expected_flags = [
        *((doc_id, True, 2, 1, distance) for doc_id, _, distance in contaminated_rows),
        (short_match_row[0], True, 1, 5, 0),
    ]
    assert_same_rows(
        flag_contaminated(docs, benchmark_df),
        [
            *expected_flags,
            *((doc_id, False, 0, None, None) for doc_id, _ in clean_rows),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark_df), documents(spark, clean_rows)
    )


@pytest.mark.parametrize("long_items", [[], [(9, BENCHMARK_TEXT)]])
def test_short_items_require_exact_whole_word_match(spark, long_items):
    # Synthetic questions and texts.
    chinese_question = "请问流经沃尔津老城的那条河叫什么名字呢"
    items = [
        (1, "Who built Vorzin?"),
        (2, chinese_question),
        (3, "cat"),
        (None, "CAT"),
        (4, " \n"),
        (5, "แมว"),
        (6, "42"),
    ]
    cases = [
        ("Quiz:WHO  built\nVorzin?Nobody knows.", [1]),
        ("Who built Vorzim?", []),
        (f"他说{chinese_question}我不知道", [2]),
        ("concat cats cat\u0301 cat9 1420", []),
        ("concatenate the (cat)", [3, None]),
        ("cat", [3, None]),
        ("我的cat有42岁", [3, None, 6]),
        ("ฉันรักแมวมาก", [5]),
        (f"{BENCHMARK_TEXT} 42", [6, *(item_id for item_id, _ in long_items)]),
        (" ", []),
        (None, []),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    expected = [
        (doc_id, item_id, 0)
        for doc_id, (_, item_ids) in enumerate(cases)
        for item_id in item_ids
    ]
    assert_same_rows(
        find_matches(docs, create_benchmark_df(spark, [*items, *long_items])), expected
    )


def test_splitting_benchmark_into_blocks_preserves_matches(spark):
    items = [(seed or None, generate_text(seed, 12)) for seed in range(6)]
    docs = documents(
        spark,
        [(doc_id, f"Before. {text} After.") for doc_id, (_, text) in enumerate(items)],
    )
    matches_df = find_matches(
        docs, create_benchmark_df(spark, items), MatchConfig(block_chars=200)
    )
    assert_same_rows(
        matches_df, [(doc_id, item_id, 0) for doc_id, (item_id, _) in enumerate(items)]
    )


def test_empty_tables(spark):
    assert (
        collect_rows(
            flag_contaminated(
                documents(spark, []), create_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
            )
        )
        == []
    )
    flags_df = flag_contaminated(
        documents(spark, [(1, BENCHMARK_TEXT)]), create_benchmark_df(spark, [])
    )
    assert collect_rows(flags_df) == [(1, False, 0, None, None)]


def test_query_finds_all_exact_matches_and_respects_max_edit_distance(
    spark, sample_folder
):
    items = {
        item_id: normalize_text(text)
        for item_id, text in sample_rows(sample_folder, "benchmark", "item_id", "text")
    }
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in sample_rows(sample_folder, "documents", "doc_id", "text")
    }
    flags = collect_rows(queries.contaminated_documents(spark, sample_folder))
    assert len(flags) == len(texts) and any(
        contaminated for _, contaminated, *_ in flags
    )
    for doc_id, contaminated, _, item_id, distance in flags:
        assert (distance == 0) == any(item in texts[doc_id] for item in items.values())
        if contaminated and distance:
            assert (
                distance
                == reference_edit_distance(items[item_id], texts[doc_id])
                <= len(items[item_id]) // 10
            )
