"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from querywake.llm import queries
from querywake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from querywake.llm.segments import SegmentScheme
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_words,
    generate_text,
    sample_rows,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(rows, config):
    shingle_sets = sorted(
        (doc_id, shingles(text, config.shingle_words)) for doc_id, text in rows
    )
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingle_sets, 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= config.fraction * (
            union := len(shingles_a) + len(shingles_b) - overlap
        ):
            yield id_a, id_b, overlap / union


def brute_force_groups(rows, config):
    group_by_doc = {doc_id: doc_id for doc_id, _ in rows}
    for id_a, id_b, _ in brute_force_pairs(rows, config):
        low, high = sorted((group_by_doc[id_a], group_by_doc[id_b]))
        if low != high:
            group_by_doc = {
                doc_id: low if label == high else label
                for doc_id, label in group_by_doc.items()
            }
    return [
        (doc_id, len(shingles(text, config.shingle_words)), group_by_doc[doc_id])
        for doc_id, text in rows
    ]


def generate_near_duplicates(seed):
    """Generate edited and truncated copies of texts of varying length, with similarities around the thresholds."""
    rng, texts = random.Random(seed), []
    for cluster_idx, num_words in enumerate(
        [2, 5, 7, 10, 16, 24, 37, 55, 80, 120, 190]
    ):
        original = generate_text(100 * seed + cluster_idx, num_words)
        texts += [
            edit_words(original, edit_seed, rng.randint(0, 1 + num_words // 25))
            for edit_seed in range(12)
        ]
        texts += [
            " ".join(original.split()[: num_words - step * (1 + num_words // 30)])
            for step in range(8)
        ]
    rng.shuffle(texts)
    return list(enumerate(dict.fromkeys(texts)))


@pytest.mark.parametrize("threshold", ["0.1", "0.5", "0.8", "0.85", "1"])
def test_similar_sizes_share_a_band_with_enough_segments(threshold):
    scheme = SegmentScheme(Fraction(threshold))
    sizes = np.arange(1, 5000)
    max_match_sizes = np.array(
        [int(size / scheme.threshold) for size in sizes.tolist()]
    )
    bands = scheme.own_band(max_match_sizes)
    assert (bands == scheme.own_band(sizes) + scheme.visits(sizes)).all()
    assert (
        scheme.max_difference(sizes, scheme.tops[bands]) >= max_match_sizes - sizes
    ).all()
    assert (
        scheme.segment_count(bands)
        > scheme.max_difference(max_match_sizes, scheme.tops[bands])
    ).all()


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85), SimilarityConfig(1, 0.5, slice_shingles=400)],
)
def test_finds_all_similar_pairs_of_distinct_texts(spark, similarity):
    rows = generate_near_duplicates(similarity.shingle_words)
    expected = list(brute_force_pairs(rows, similarity))
    assert len(expected) > 100
    assert_same_rows(find_similar_pairs(documents(spark, rows), similarity), expected)


def test_large_cluster_spanning_many_tiles_keeps_all_members(spark):
    config = SimilarityConfig(slice_shingles=700)
    original = generate_text(0, 110)
    variants = [edit_words(original, seed, seed % 7) for seed in range(90)]
    texts = [
        *variants,
        *(edit_words(text, 1, 1) for text in variants),
        *[variants[6]] * 50,
    ]
    rows = [*generate_near_duplicates(3), *enumerate(texts, start=1000)]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), config),
        brute_force_groups(rows, config),
    )


def test_threshold_boundary_transitive_matches_and_edge_case_rows(spark):
    words = [f"w{number}" for number in range(40)]
    long_text = generate_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        # 17 of 20 shingles is exactly 0.85. The third text matches the first only transitively; the last has no match.
        *(" ".join(words[:count]) for count in (23, 20, 18, 14)),
        *(
            "Two\tWORDS ",
            "words two",
            "Élan",
            "élan",
            "la la la la la la",
            "la la la la",
        ),
        *(long_text, edit_words(long_text, 0, 500)),
    ]
    rows = list(enumerate(texts, start=-5))
    config = SimilarityConfig(4, 0.85)
    null_id_rows = [(None, "two words")] * 2
    duplicate_id_rows = [(500, "p q"), (500, "p q"), (500, "r s"), (501, "r s")]
    expected = [
        *brute_force_groups(rows, config),
        *[(None, 1, None)] * 2,
        *[(500, 1, 500)] * 3,
        (501, 1, 500),
    ]
    assert_same_rows(
        near_duplicate_groups(
            documents(spark, [*rows, *null_id_rows, *duplicate_id_rows]), config
        ),
        expected,
    )


def test_deduplication_keeps_first_document_per_group_with_all_columns(spark):
    text = generate_text(0, 200)
    expected_rows = [(2, edit_words(text, 1, 1)), (4, generate_text(1, 200))]
    expected_rows += [(5, None), (6, None), (7, ""), (None, text), (None, "x")]
    docs = documents(
        spark, [*expected_rows, (3, text), (9, text), expected_rows[1], (None, "x")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, documents(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize(
    "options",
    [{"threshold": 0}, {"threshold": 1.1}, {"threshold": 1 / 3}, {"shingle_words": 0}],
)
def test_rejects_invalid_or_inexact_config(options):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(**options)


def test_query_matches_brute_force(spark, sample_folder):
    expected = brute_force_groups(
        sample_rows(sample_folder, "documents", "doc_id", "text"),
        SimilarityConfig(4, 0.85),
    )
    assert_same_rows(queries.near_duplicate_groups(spark, sample_folder), expected)
