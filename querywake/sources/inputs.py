"""Load the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from querywake.functions.dates import timestamp_literal
from querywake.schemas import DATE, DATE_PARTITION, INPUT_SCHEMAS, validate_schema
from querywake.session import warn_if_skew_join_disabled
from querywake.sources.csv_files import read_csv
from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.scratch import materialize

_TEXT_FORMATS = ("json", "csv")
FILE_FORMATS = ("parquet", "orc", *_TEXT_FORMATS)

# Reading a schema triggers a Spark job, so each version of a table is validated only once.
_verified_schema_cache: set[tuple[str, int, int]] = set()


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The ``{name}`` table.")


class Tables:
    """Input tables by name, each loaded lazily and then reused.

    Spark lists a table's files when it is loaded, so all jobs that share one ``Tables`` see the same
    snapshot, even if new files arrive in the meantime. ``folder`` is the tables' location, if they are file-based.
    """

    users = _table("users")
    sessions = _table("sessions")
    queries = _table("queries")
    search_results = _table("search_results")
    click_events = _table("click_events")
    query_feed = _table("query_feed")
    tracked_terms = _table("tracked_terms")
    term_interest = _table("term_interest")
    top_terms = _table("top_terms")
    statement_stats = _table("statement_stats")

    def __init__(
        self, load_table: Callable[[str], DataFrame], folder: str | None = None
    ) -> None:
        self.folder = folder
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **tables: DataFrame) -> Tables:
        """Create an instance from existing DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def snapshot(self, *names: str) -> Tables:
        """Eagerly load the named tables and return an instance containing only those."""
        return Tables({name: self[name] for name in names}.__getitem__, self.folder)

    def reopened(self) -> Tables:
        """Return a new instance that reloads the tables, picking up files added since they were loaded."""
        return Tables(self._open_table, self.folder)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a new instance with the named tables overridden by the given DataFrames."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self[name],
            self.folder,
        )

    def received_before(self, cutoff: datetime) -> Tables:
        """Filter the tables to rows received before ``cutoff``. Tables without ``received_at`` are not filtered."""

        def load_before_cutoff(name: str) -> DataFrame:
            df = self[name]
            if "received_at" not in df.columns:
                return df
            return df.filter(F.col("received_at") < timestamp_literal(cutoff))

        return Tables(load_before_cutoff, self.folder)


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table's file or folder."""
    return join_path(folder, f"{name}.{file_format}")


def read_tables(
    spark: SparkSession, folder: str, file_format: str = "parquet", verify: bool = False
) -> Tables:
    """Return the tables in ``folder``, each stored as a file or folder named ``<table>.<file_format>``.

    Loading a table fails if a column is missing (Spark would otherwise fill it with nulls) or, in Parquet and ORC, has
    a different type. JSON and CSV are untyped, so a bad value fails only the job that reads it. With ``verify`` they
    are parsed eagerly into a scratch table, which is also faster to scan. In JSON a missing field is read as null.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; expected one of {FILE_FORMATS}"
        )
    warn_if_skew_join_disabled(spark)

    def load_columnar_table(name: str) -> DataFrame:
        path = table_path(folder, name, file_format)
        declared_schema = INPUT_SCHEMAS[name]
        df = spark.read.load(path, file_format, declared_schema)
        version = FileSystem(spark).version(path)
        # An empty partitioned table has no files to infer a schema from.
        if version not in _verified_schema_cache and df._jdf.inputFiles():
            validate_schema(name, spark.read.load(path, file_format).schema)
            _verified_schema_cache.add(version)
        return _select_declared_columns(name, df)

    def load_text_table(name: str) -> DataFrame:
        path = table_path(folder, name, file_format)
        declared_schema = INPUT_SCHEMAS[name]
        if file_format == "csv":
            df = read_csv(spark, path, declared_schema, keep_empty_texts=True)
        else:
            df = (
                spark.read.options(mode="FAILFAST", timeZone="UTC")
                .json(path, declared_schema)
                .to(declared_schema)
            )
        return materialize(df) if verify else df

    return Tables(
        load_text_table if file_format in _TEXT_FORMATS else load_columnar_table, folder
    )


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Return the tables of a Spark catalog database, in any storage format. Schemas are validated on load."""
    warn_if_skew_join_disabled(spark)

    def load_table(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        validate_schema(name, df.schema)
        return _select_declared_columns(name, df)

    return Tables(load_table)


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    """Drop undeclared columns, except the queries' date partition column, which enables partition pruning."""
    partition_fields = [
        f
        for f in df.schema
        if name == "queries" and f.name == DATE_PARTITION and f.dataType == DATE
    ]
    return df.to(StructType([*INPUT_SCHEMAS[name], *partition_fields]))
