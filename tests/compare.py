"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from querywake.schemas import INPUT_SCHEMAS


def run_sql(folder, sql):
    """Run a DuckDB query over the input tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, preserving row order, with timestamps in UTC."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns), strict=True)
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, folder, sql):
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = _to_arrow(result)
    expected = run_sql(folder, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def list_data_files(folder):
    """List Parquet part files recursively. Spark generates unique names, so equal lists mean no rewrite."""
    return sorted(Path(folder).rglob("part-*.parquet"))


def get_physical_plan(df, mode="formatted"):
    """Return the physical plan as text without executing the query."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df):
    """Execute the query and return its physical plan as text, including adaptive execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted


def _sort_key(row):
    values = (round(value, 8) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in values]
