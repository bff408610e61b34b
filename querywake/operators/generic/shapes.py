"""Casting output columns to simple types that all downstream consumers support."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructField


def cast_to_simple_types(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles and arrays to comma-separated strings."""

    def cast_field(field: StructField) -> Column:
        column = F.col(field.name)
        if isinstance(field.dataType, DecimalType):
            return column.cast("double")
        if isinstance(field.dataType, ArrayType):
            return F.array_join(column.cast("array<string>"), ",").alias(field.name)
        return column

    return df.select(*map(cast_field, df.schema))
