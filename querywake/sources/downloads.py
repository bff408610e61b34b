"""Read search interest downloads from an external service: small CSV files with a row per day and a column per term."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Match the header record (whose quoted fields may contain line breaks) and a single field with its leading comma.
_HEADER_PATTERN = r'\A(?:"[^"]*+"|[^"\r\n]++)*+'
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def read_interest_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read all files at or under ``path`` and unpivot them to ``term``, ``day`` and ``interest`` (null if empty).

    Each file has its own header, which Spark's CSV reader does not support, and may use LF or CRLF. With one row per
    day the files are small, so each is read whole and parsed with column expressions, all in a single scan.
    A row with the wrong number of fields, or with a malformed date or number, raises an error.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    header = F.regexp_extract("value", _HEADER_PATTERN, 0)
    lines_df = files_df.select(
        F.col("_metadata.file_path").alias("file"),
        _split_csv_fields(header).alias("names"),
        F.split(F.regexp_replace("value", _HEADER_PATTERN, ""), r"[\r\n]+").alias(
            "lines"
        ),
    ).select("file", "names", F.explode("lines").alias("line"))
    records_df = lines_df.filter(F.col("line").rlike("[^,]")).withColumn(
        "cells", _split_csv_fields(F.col("line"))
    )

    field_count_error = F.raise_error(
        F.format_string("A row of %s is not as wide as its header", "file")
    )
    name_value_pairs = F.when(
        F.size("names") == F.size("cells"), F.arrays_zip("names", "cells")
    ).otherwise(field_count_error)
    cells_df = records_df.select(
        F.col("cells")[0].cast("date").alias("day"),
        F.posexplode(name_value_pairs).alias("place", "pair"),
    )
    interest = F.nullif(F.col("pair.cells"), F.lit("")).cast("int")
    return cells_df.filter(F.col("place") > 0).select(
        F.col("pair.names").alias("term"), "day", interest.alias("interest")
    )


def _split_csv_fields(record: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1),
        unquote_field,
    )
