"""Tests for scoring tracked terms and ingesting external terms."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from querywake import read_tables
from querywake.catalog import ingest
from querywake.operators import terms
from querywake.plans.terms import ingest_top_terms, ingest_term_scores
from querywake.sources.downloads import read_interest_downloads
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.logs import create_input_df

DAY = date(2025, 1, 5)


def test_scores_are_truncated_clamped_to_minimum_and_defaulted(spark):
    interest_by_term = {
        "steady": [7] + [8] * 9,
        "faint": [2],
        "blank": [None],
        "popular": [44, 45],
    }
    interest_rows = [
        {"term": term, "day": DAY, "interest": value}
        for term in interest_by_term
        for value in interest_by_term[term]
    ]
    tracked_rows = [
        {"term": term, "query_category": "informational"}
        for term in [*interest_by_term, "Steady", "faint"]
    ]
    scores_df = terms.term_scores(
        create_input_df(spark, "tracked_terms", tracked_rows),
        create_input_df(spark, "term_interest", interest_rows),
    )
    assert_same_rows(
        terms.expand_by_score(scores_df).groupBy("term", "score").count(),
        [
            ("steady", 7, 1),
            ("faint", 5, 1),
            ("blank", 50, 3),
            ("popular", 44, 2),
            ("Steady", 50, 3),
        ],
    )


def test_downloads_are_parsed_with_per_file_headers_and_line_endings(
    spark, tmp_path, warehouse
):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    header = b'date,node.js,"say ""hi"",\r\nthere"\n'
    (downloads_dir / "a.csv").write_bytes(
        header + b"2025-01-06,9,\n2025-01-05,9,\n2025-01-07,2,\n"
    )
    (downloads_dir / "b.csv").write_bytes(b"day, Tea,tea\r\n2025-01-05,1,100\r\n,,\r\n")
    expected = {
        "node.js": (3, DAY, 6),
        'say "hi",\r\nthere': (0, None, 50),
        " Tea": (1, DAY, 5),
        "tea": (1, DAY, 100),
    }
    assert_same_rows(
        read_interest_downloads(spark, str(downloads_dir)).select("term").distinct(),
        list(zip(expected)),
    )
    tracked_df = create_input_df(
        spark,
        "tracked_terms",
        [{"term": term, "query_category": "any"} for term in [*expected, "tea"]],
    )
    scores_df = ingest_term_scores(str(downloads_dir), tracked_df, warehouse)
    assert_same_rows(
        scores_df, [("any", term, *metrics) for term, metrics in expected.items()]
    )

    (downloads_dir / "c.csv").write_bytes(b"day,a,b\n2025-01-05,1\n")
    with pytest.raises(SparkRuntimeException, match="c.csv is not as wide"):
        ingest_term_scores(str(downloads_dir), tracked_df, warehouse)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_ingest_keeps_latest_top_ranked_row_per_market_term_and_week(
    spark, request, tables
):
    folder = request.getfixturevalue(f"{tables}_folder")
    rows_by_key = {}
    source_rows = run_sql(
        folder, "SELECT market_id, term, week, refresh_date, rank, score FROM top_terms"
    )
    for market, term, week, *row in collect_rows(source_rows):
        if week and term and term.strip():
            rows_by_key.setdefault((market, term.lower().strip(), week), []).append(row)

    def sort_key(row):
        refresh_date, rank, score = row
        return (
            refresh_date,
            rank is not None,
            -(rank or 0),
            score is not None,
            score or 0,
        )

    actual_df = ingest.ingest_top_terms(spark, folder)
    assert_same_rows(
        actual_df.drop("term_key"),
        [(*key, *max(rows, key=sort_key)) for key, rows in rows_by_key.items()],
    )
    assert actual_df.select("term_key").dropna().distinct().count() == len(rows_by_key)


def test_reingesting_with_column_mapping_is_idempotent(
    spark, awkward_folder, warehouse
):
    source_df = read_tables(spark, awkward_folder).top_terms
    first_run_rows = collect_rows(ingest_top_terms(source_df, warehouse))
    renamed_df = source_df.withColumnsRenamed({"market_id": "region", "term": "phrase"})
    assert_same_rows(
        ingest_top_terms(
            renamed_df, warehouse, {"market_id": "region", "term": "phrase"}
        ),
        first_run_rows,
    )
    reasons_df = warehouse.quarantined("market_terms").select("reason").distinct()
    assert_same_rows(reasons_df, [("missing_week",), ("missing_term",)])
