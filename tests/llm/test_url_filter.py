"""URL rules and the URL classifier. All URLs are synthetic."""

import random

import pytest

from querywake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_rows, create_df
from tests.llm.corpus import generate_text

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "a.test", "/"),
    UrlRule(BLOCK, "test", "/x/"),
]


def create_pages_df(spark, rows):
    return (
        create_df(spark, "page_id long, url string", rows)
        .selectExpr("*", "1 AS host", "2 AS verdict")
        .coalesce(2)
    )


def create_labelled_urls_df(spark, rows):
    return create_df(spark, "url string, blocked boolean", rows)


def generate_synthetic_urls(seed, count):
    """Yield (url, blocked) pairs. About 20% have a blocked keyword appended to a random word in the host or path."""
    rng = random.Random(seed)
    for _ in range(count):
        parts = generate_text(rng.random(), 4).split()
        blocked = rng.random() < 0.2
        keywords = (
            ["casino", "pills", "jackpot"]
            if blocked
            else ["news", "wiki", "garden", "school"]
        )
        parts[rng.randrange(4)] += rng.choice(keywords)
        yield "https://{}-{}.example/{}/{}".format(*parts), blocked


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_labelled_urls_df(
            spark, [*generate_synthetic_urls(0, 2000), (None, True), ("x", None)]
        ),
        max_examples=800,
    )


def test_classifier_is_accurate_on_held_out_urls(spark, model):
    urls, labels = zip(*generate_synthetic_urls(1, 1000), strict=True)
    verdicts = collect_rows(
        classify_urls(create_pages_df(spark, enumerate(urls)), model).select(
            "page_id", "verdict"
        )
    )
    for label, expected_verdict in ((True, BLOCK), (False, ALLOW)):
        is_correct = [
            verdict == expected_verdict
            for page_id, verdict in verdicts
            if labels[page_id] == label
        ]
        assert sum(is_correct) > 0.95 * len(is_correct)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "p" * 300_000
    cases = [
        (
            "HTTP://Blog.Example.COM/en/A?x=/1#y",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("https://example.com?/en/", "example.com", "", None, ALLOW),
        ("https://a.test/x/", "a.test", "/x/", "test/x/", BLOCK),
        ("x://É.Test:80/a\nb://c#d", "É.test:80", "/a\nb://c", None, ALLOW),
        (f"https://com{long_path}", "com", long_path, "com/", ALLOW),
        *(
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "example.com/en/", "://")
        ),
    ]
    untrained_model = train_url_model(create_labelled_urls_df(spark, []))
    classified_df = classify_urls(
        create_pages_df(spark, [(None, url) for url, *_ in cases]),
        untrained_model,
        RULES,
    )
    assert "Exchange" not in get_physical_plan(classified_df)
    assert_same_rows(classified_df, [(None, *expected, 0.0) for _, *expected in cases])


def test_rule_overrides_classifier(spark, model):
    rows = [
        (1, "https://casino-jackpot.com/pills"),
        (1, "https://casino-jackpot.example/pills"),
    ]
    classified_df = classify_urls(create_pages_df(spark, rows), model, RULES)
    assert_same_rows(
        classified_df.select("rule", "verdict"), [("com/", ALLOW), (None, BLOCK)]
    )
    assert collect_rows(classify_urls(create_pages_df(spark, []), model, RULES)) == []
    with pytest.raises(ValueError, match="maybe"):
        UrlRule("maybe", "com")
