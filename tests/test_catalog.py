"""Check every named query against its SQL definition on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from querywake.catalog import get_queries, get_sql_definitions
from tests.compare import assert_matches_sql

QUERIES = get_queries()
SQL_DEFINITIONS = get_sql_definitions()


@pytest.fixture(scope="module")
def running(spark, request):
    """Yield futures for the selected queries, run concurrently because each is mostly idle on small tables."""

    def run_query(name, folder):
        return QUERIES[name](spark.newSession(), folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    folders = {
        case["tables"]: request.getfixturevalue(f"{case['tables']}_folder")
        for case in cases
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (c["name"], c["tables"]): pool.submit(
            run_query, c["name"], folders[c["tables"]]
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(running, request, tables, name):
    folder = request.getfixturevalue(f"{tables}_folder")
    assert_matches_sql(running[name, tables].result(), folder, SQL_DEFINITIONS[name])


def test_query_docs_match_docstrings():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", text, re.MULTILINE))
    assert descriptions == {
        name: query_fn.__doc__.splitlines()[0] for name, query_fn in QUERIES.items()
    }
