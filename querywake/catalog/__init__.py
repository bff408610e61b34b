"""Every report and job, exposed as a function that takes a SparkSession and input directory and returns a DataFrame.

These are the quickest way to try the library: dates have defaults, and jobs write to a scratch directory
when no output path is given. Scheduled jobs should use ``plans``, ``streaming`` or the CLI.

Where a result can be expressed in SQL, ``sql/<name>.sql`` provides a DuckDB reference implementation, written
for clarity rather than scale. The tests compare each function against its reference SQL.
"""

from collections.abc import Callable
from importlib import resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from querywake.catalog import (
    behaviour,
    dashboard,
    estimates,
    ingest,
    learning,
    preparation,
    streams,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public catalog functions, keyed by name."""
    return {
        name: function
        for module in (
            behaviour,
            dashboard,
            estimates,
            ingest,
            learning,
            preparation,
            streams,
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_definitions() -> dict[str, str]:
    """Return the SQL definitions, keyed by query name. The SQL references input tables by their original names."""
    files = (resources.files(__name__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(files, key=str)
    }
