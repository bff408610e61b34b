"""Exact id sets, encoded as bitmaps to reduce shuffle size.

Ids are sequential and stored roughly in order, so a task can pack a block of 64 consecutive ids into one row, with one
bit per id. Correctness does not depend on that order: sparse ids and non-integer keys simply take one row each, as
they would in a ``distinct``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from querywake.functions.columns import ColumnOrName, is_true
from querywake.operators.generic.joins import BUCKET_KEY, lookup_join

_BLOCK_SHIFT = 6
_BLOCK_SIZE = 2**_BLOCK_SHIFT


def compute_partial_id_counts(df: DataFrame, key: str, *by: ColumnOrName) -> DataFrame:
    """Return partial counts to sum per ``by`` group: ``id_rows`` (rows with non-null ``key``) and ``distinct_ids``."""
    block, bit = _get_bitmap_position(df.schema[key])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(block.alias("_block"), *by)
        .agg(
            F.count("*").alias("id_rows"),
            F.bit_count(F.bit_or(bit)).alias("distinct_ids"),
        )
        .drop("_block")
    )


def with_membership_flag(
    df: DataFrame, members: DataFrame, key: str, flag_col: str, skewed: bool = False
) -> DataFrame:
    """Add the boolean ``flag_col``: whether the row's ``key`` is non-null and occurs at least once in ``members``.

    Set ``skewed`` if ``df`` can have hot keys too. This enables skew join splitting, at the cost of one small shuffle.
    """
    block, bit = _get_bitmap_position(df.schema[key])
    keyed_df = df.withColumn("_block", block)
    bitmaps = _masks(members, block, bit)
    joined_df = (
        lookup_join(keyed_df, bitmaps, "_block", "left")
        if skewed
        else keyed_df.join(bitmaps, "_block", "left")
    )
    return joined_df.withColumn(flag_col, is_true(_is_bit_set(bit))).drop(
        "_block", "_bits"
    )


def find_missing_ids(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the integer column ``key`` that occur in ``df`` but not in ``members``."""
    block, bit = _pack_id(F.col(key))
    member_bitmaps = _masks(members, block, bit).withColumnRenamed("_bits", "_known")
    return (
        _masks(df, block, bit)
        .join(member_bitmaps, "_block", "left")
        .withColumn(
            "_bits", F.col("_bits").bitwiseAND(F.bitwise_not(F.zeroifnull("_known")))
        )
        .filter(F.col("_bits") != 0)
        .withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_SIZE - 1))))
        .filter(F.bit_get("_bits", "_place") == 1)
        .select((F.shiftleft("_block", _BLOCK_SHIFT) + F.col("_place")).alias(key))
    )


def _masks(df: DataFrame, block: Column, bit: Column) -> DataFrame:
    return df.groupBy(block.alias("_block")).agg(F.bit_or(bit).alias("_bits"))


def _is_bit_set(bit: Column) -> Column:
    return F.col("_bits").bitwiseAND(bit) != 0


def _get_bitmap_position(key_field: StructField) -> tuple[Column, Column]:
    """Return a key's block and its bit within that block's bitmap. Each unpacked key is its own block.

    Bucket keys are not packed: the table is already partitioned by them, so grouping by block would add a shuffle.
    """
    value = F.col(key_field.name)
    if isinstance(key_field.dataType, IntegralType) and not key_field.metadata.get(
        BUCKET_KEY
    ):
        return _pack_id(value)
    return value, F.when(value.isNotNull(), 1)


def _pack_id(value: Column) -> tuple[Column, Column]:
    bit_offset = value.bitwiseAND(_BLOCK_SIZE - 1).cast("int")
    return F.shiftright(value, _BLOCK_SHIFT), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_offset
    )
