"""Tests for removing boilerplate lines repeated across a site's pages."""

import re

from querywake.llm import queries
from querywake.llm.boilerplate import boilerplate_report, remove_boilerplate
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql

SQL = queries.load_sql_definition("documents_without_boilerplate")


def test_removes_only_lines_exceeding_max_share_per_site(spark):
    def make_pages(site, texts):
        return [(None if text is None else 1, text, "en", site) for text in texts]

    input_rows = [
        # The menu is on 4 of 6 pages. The footer is on exactly half, as repeats within a page count once.
        *make_pages(
            "a",
            [
                "menu\none\n\nfooter\nfooter",
                " menu\t\r\n\nfooter",
                "menu",
                "menu",
                "\nfooter",
                None,
            ],
        ),
        *make_pages("b", ["menu\ntwo", "menu\nthree"]),
        *make_pages(None, ["menu\nfour\nmenu", "five\nmenu\n", "menu\n \nMenu"]),
    ]
    expected_texts = [
        *("one\n\nfooter\nfooter", "\nfooter", "", "", "\nfooter", None),
        *("menu\ntwo", "menu\nthree"),
        *("four", "five\n", " \nMenu"),
    ]
    docs = documents(spark, input_rows)
    cleaned_df = remove_boilerplate(docs, max_share=0.5)
    assert cleaned_df.columns == docs.columns
    expected = [
        (row[0], text, *row[2:])
        for row, text in zip(collect_rows(docs), expected_texts, strict=True)
    ]
    assert_same_rows(cleaned_df, expected)


def test_edge_case_and_long_texts_match_sql(spark):
    long_text = "\n".join(f"line {number}" for number in range(40_000))
    texts = [
        *EDGE_CASE_TEXTS * 3,
        long_text,
        f"{long_text}\nend",
        f"start\n{long_text[:200_000]}",
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert_same_rows(
        boilerplate_report(docs),
        run_sql(SQL, documents=docs.select("doc_id", "text", "source")),
    )
    suffix_match_df = remove_boilerplate(docs).filter("text LIKE '%line 39999_end'")
    assert collect_rows(suffix_match_df.select("doc_id")) == [(len(texts) - 2,)]
    assert collect_rows(remove_boilerplate(documents(spark, []))) == []


def test_query_matches_sql_and_runs_in_jvm(spark, sample_folder):
    result = queries.documents_without_boilerplate(spark, sample_folder)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
        get_physical_plan(result),
    )
    assert_same_rows(
        result,
        run_sql(SQL, documents=queries.read_table(spark, sample_folder, "documents")),
    )
