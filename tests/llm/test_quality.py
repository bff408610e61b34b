"""Test quality metrics against a pure-Python reference, and filter decisions against labels."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece

from querywake.llm import queries
from querywake.llm.quality import evaluate_quality, filter_by_quality
from querywake.llm.vocabularies import tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample_rows

TOKENIZER_FILE = tokenizer_path(queries.SENTENCEPIECE_BPE_FILE)
SENTENCEPIECE_MODEL = sentencepiece.SentencePieceProcessor(model_file=TOKENIZER_FILE)


def expected_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    tokens = [
        token
        for ids in SENTENCEPIECE_MODEL.encode(words, num_threads=1)
        for token in ids
    ]
    num_chars = sum(map(len, words))
    num_tokens = max(len(tokens), 1)
    return (
        *(
            doc_id,
            len(words),
            num_chars,
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            num_repeated_words,
        ),
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
        *(
            len(tokens),
            (num_chars + len(words)) / num_tokens,
            sum(map(SENTENCEPIECE_MODEL.is_byte, tokens)) / num_tokens,
        ),
        float(
            sum(
                count / num_tokens * math.log2(num_tokens / count)
                for count in Counter(tokens).values()
            )
        ),
    )


def drop_verdict_columns(quality_df):
    return quality_df.drop("kept", "reason", "script")


def add_symbol_spam(text):
    # Synthetic, deliberately corrupted text.
    rng = random.Random(0)
    return " ".join(word + 3 * rng.choice("#*$%&") for word in text.split())


def get_rejected_ids(spark, rows):
    quality_df = evaluate_quality(documents(spark, rows), TOKENIZER_FILE)
    return {
        doc_id
        for doc_id, is_kept in collect_rows(quality_df.select("doc_id", "kept"))
        if not is_kept
    }


def test_metrics_for_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "a b a",
        "b a b",
        "x\nx\n x\n\n\nx\r\nx",
        "#*$%&|<>@",
        generate_text(0, 700_000),
    ]
    rows = [*enumerate(texts), (None, "one two"), (1, ""), (1, "other")]
    quality_df = evaluate_quality(documents(spark, rows, partitions=1), TOKENIZER_FILE)
    assert_same_rows(
        drop_verdict_columns(quality_df),
        [expected_quality_metrics(*row) for row in rows],
    )
    assert collect_rows(evaluate_quality(documents(spark, []), TOKENIZER_FILE)) == []


def test_rejection_rules_and_boundary_values(spark):
    rng = random.Random(0)
    repeated_text = generate_text(1, 25)

    def generate_words(alphabet, length):
        return " ".join("".join(rng.choices(alphabet, k=length)) for _ in range(80))

    # Deliberately corrupted texts, mixed with valid texts in three scripts.
    cases = [
        (generate_text(0, 50), None),
        (generate_text(0, 49), "too_short"),
        (None, "too_short"),
        (f"{repeated_text} {generate_text(2, 50)} {repeated_text}", None),
        (f"{repeated_text} {generate_text(2, 49)} {repeated_text}", "repetitive"),
        (generate_words("a\ue123\ue456", 4), "byte_fallback"),
        (generate_words("0123456789abcdef", 16), "few_chars_per_token"),
        (
            generate_words(["the", "of", "and", "to", "in", "is", "it"], 1),
            "low_token_entropy",
        ),
        (generate_words(["ра", "но", "сто", "ви", "ка", "ле", "при", "до"], 3), None),
        (generate_words("的一是不了人我在有他这中大来上国个到说们", 6), None),
    ]
    docs = documents(
        spark, [(doc_id, text, None) for doc_id, (text, _) in enumerate(cases)]
    )
    expected = [
        (doc_id, reason is None, reason) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_same_rows(
        evaluate_quality(docs, TOKENIZER_FILE).select("doc_id", "kept", "reason"),
        expected,
    )


def test_rejects_spam_in_common_rare_and_null_languages(spark):
    # Synthetic, deliberately corrupted text.
    spam = " ".join(f"{word}#$%" for word in generate_text(0, 70).split())
    common_lang_rows = [(seed, generate_text(seed, 130), "xx") for seed in range(1, 41)]
    valid_rows = [
        *common_lang_rows,
        common_lang_rows[0],
        *((None, generate_text(50, 130), lang) for lang in ("xx", "yy", None)),
    ]
    docs = documents(
        spark,
        [
            *valid_rows,
            *((None, spam, lang) for lang in ("xx", "yy", None)),
            (1, "too short", "xx"),
        ],
    )
    filtered_df = filter_by_quality(docs, TOKENIZER_FILE)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, documents(spark, valid_rows))


def test_rejects_long_spam_in_single_document_language(spark):
    spam = add_symbol_spam(generate_text(0, 5_000))
    assert get_rejected_ids(
        spark, [(1, spam, "en"), (2, spam, "yy"), (3, spam, None)]
    ) == {1, 2, 3}


def test_rejects_spam_in_200_row_table(spark):
    rows = [
        (seed, generate_text(seed, 100 << seed % 5), ("en", "de")[seed % 2])
        for seed in range(200)
    ]
    spam_rows = [(seed, add_symbol_spam(text), lang) for seed, text, lang in rows[:10]]
    assert get_rejected_ids(spark, [*spam_rows, *rows[10:]]) == set(range(10))


def test_rejects_only_spam_and_tables_in_smallest_sample(spark, sample_folder):
    quality_df = queries.document_quality(
        spark, str(Path(sample_folder).with_name("sf0.001"))
    ).filter("NOT base_failed")
    verdicts_df = quality_df.selectExpr(
        "n_symbols > 0.3 * n_words AS junk", "kept"
    ).distinct()
    assert_same_rows(verdicts_df, [(True, False), (False, True)])


def test_outlier_thresholds_without_floors_fall_back_to_nearest_length_language_or_script(
    spark,
):
    def generate_cyrillic_text(seed, num_words):
        return generate_text(seed, num_words).translate(
            str.maketrans("bakelimonurésthvz", "бакелимонурястхвз")
        )

    # Synthetic, deliberately corrupted text.
    spam = " ".join(f"{word}#$%" for word in generate_cyrillic_text(0, 3_000).split())
    same_length_rows = [
        (seed, generate_cyrillic_text(seed, 800), "ru") for seed in range(40)
    ]
    mixed_length_rows = [
        (seed, generate_cyrillic_text(seed, 400 << seed % 3), "bg")
        for seed in range(40, 76)
    ]
    singleton_rows = [
        (80, generate_cyrillic_text(80, 50), "ru"),
        (81, generate_cyrillic_text(81, 9_000), "ru"),
        (82, generate_cyrillic_text(82, 50), "uk"),
    ]
    spam_rows = [(90, spam, "ru"), (91, spam, "bg"), (92, spam, "uk")]
    assert get_rejected_ids(
        spark, [*same_length_rows, *mixed_length_rows, *singleton_rows, *spam_rows]
    ) == {90, 91, 92}


@pytest.mark.parametrize(("lang", "ending"), [("xx", ""), ("xx", " {}"), ("en", " {}")])
def test_heavily_duplicated_spam_does_not_skew_outlier_thresholds(spark, lang, ending):
    def generate_text_with_numbers(seed):
        # Synthetic, deliberately corrupted text that still passes the per-script minimum threshold.
        return f"{generate_text(seed, 200)} {' '.join(map(str, random.Random(seed).sample(range(10_000, 99_999), 25)))}"

    valid_rows = [(seed, generate_text(seed, 260), lang) for seed in range(60)]
    duplicated_spam = (
        add_symbol_spam(generate_text(100, 170))
        if ending
        else generate_text_with_numbers(100)
    )
    spam_rows = [
        (99, generate_text_with_numbers(99), lang),
        *(
            (doc_id, duplicated_spam + ending.format(doc_id), lang)
            for doc_id in range(100, 200)
        ),
    ]
    assert get_rejected_ids(spark, [*valid_rows, *spam_rows]) == set(range(99, 200))


def test_query_matches_python_reference(spark, sample_folder):
    expected = [
        expected_quality_metrics(*row)
        for row in sample_rows(sample_folder, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        drop_verdict_columns(queries.document_quality(spark, sample_folder)), expected
    )


def test_token_fertility_keeps_good_documents_and_rejects_most_others(
    spark, large_sample_folder
):
    quality_df = queries.document_quality(spark, large_sample_folder).filter(
        "NOT base_failed"
    )
    labelled_df = quality_df.join(
        queries.read_table(spark, large_sample_folder, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        collect_rows(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rate_by_label[1] > 0.995
    assert pass_rate_by_label[0] < 0.35
