"""Lossless reading and writing of RFC 4180 CSV.

Fields with commas, quotes or line breaks are quoted, and embedded quotes are doubled. Null is an unquoted
empty field, and the empty string is a quoted empty field.
"""

import posixpath
import re
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from querywake.schemas import STRING, SchemaMismatchError
from querywake.session import named_step
from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.scratch import temporary_folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable, so capping the file size bounds the work per read task.
ROWS_PER_FILE = 2_000_000

_HEADER_BYTES = 1 << 16
_CRLF_HEADER_PATTERN = re.compile(rb'(?:"[^"]*+"|[^"\r\n]++)*+\r\n')


def write_csv(rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a table of any size as a folder of CSV files with headers, overwriting existing content."""
    options = {
        "lineSep": "\n",
        "timestampFormat": _TIMESTAMP_FORMAT,
        "maxRecordsPerFile": rows_per_file,
    }
    rows.write.mode("overwrite").options(**_CSV_OPTIONS, **options).csv(folder)


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a small report as a single CSV file, preserving row order. Use :func:`write_csv` for tables."""
    spark = rows.sparkSession
    fs = FileSystem(spark)
    with named_step(spark, f"Exporting {posixpath.basename(path)}"), temporary_folder(
        spark, "csv"
    ) as folder:
        write_csv(rows.coalesce(1), folder, rows_per_file=0)
        (part_file,) = (
            name for name in fs.names_in(folder) if name.startswith("part-")
        )
        fs.copy(join_path(folder, part_file), path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    text_columns: Collection[str] = (),
    keep_empty_texts: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, matching columns by header name and dropping records whose fields are all empty.

    Without a ``schema`` the types are inferred, except for ``text_columns``: a search for ``0042`` must
    not be parsed as a number. A missing file, missing column or malformed record raises an error.
    With ``keep_empty_texts``, only records whose fields are all null are dropped.

    Lines may end in LF or CRLF. Large files are split across tasks unless a field contains a line break; in that case
    each file is read by one task, and all files must use the same line ending.
    """
    if not FileSystem(spark).exists(path):
        raise FileNotFoundError(f"There is no CSV file at {path}")
    line_options = _detect_line_options(spark, path)
    file_schema = (
        _create_csv_reader(spark)
        .options(**line_options, inferSchema=schema is None)
        .csv(path)
        .schema
    )
    if schema is None:
        schema = StructType(
            [
                StructField(f.name, STRING) if f.name in text_columns else f
                for f in file_schema
            ]
        )
    if missing_columns := [
        name for name in schema.names if name not in file_schema.names
    ]:
        raise SchemaMismatchError(
            f"The header of {path} lacks {', '.join(missing_columns)}"
        )

    read_schema = StructType(
        [schema[f.name] if f.name in schema.names else f for f in file_schema]
    )
    df = (
        _create_csv_reader(spark)
        .options(**line_options)
        .schema(read_schema)
        .csv(path)
        .select(*schema.names)
    )
    non_empty_conditions = [
        (
            df[f.name] != ""
            if f.dataType == STRING and not keep_empty_texts
            else df[f.name].isNotNull()
        )
        for f in schema
    ]
    return df.filter(F.array_contains(F.array(*non_empty_conditions), True))


def _detect_line_options(spark: SparkSession, path: str) -> dict[str, object]:
    """Return multiline options if a line ends inside quotes or is whitespace-only (single-line mode skips those)."""
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    needs_multiline = (quote_count % 2 == 1) | F.col("value").rlike(r"\A[\x00- ]+\z")
    first_match = (
        spark.read.text(path)
        .filter(needs_multiline)
        .select("_metadata.file_path")
        .first()
    )
    if first_match is None:
        return {}
    uses_crlf = _CRLF_HEADER_PATTERN.match(
        FileSystem(spark).head(unquote(first_match.file_path), _HEADER_BYTES)
    )
    return {"multiLine": True, "lineSep": "\r\n" if uses_crlf else "\n"}


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    # The parser returns ``nullValue`` for an unquoted empty field. It defaults to the empty string, which
    # would make quoted empty fields null too, so use a random sentinel that does not occur in the data.
    return spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, enforceSchema=False, mode="FAILFAST"
    )
