"""Suggest spelling corrections for zero-result queries from clicked queries at edit distance 1.

Matching on deletion variants avoids pairwise comparison. Two texts differ by one insertion exactly when deleting
a character from the longer gives the shorter, and by one substitution exactly when deleting the same
position from both gives the same variant. Both are equi-joins on deletion variants, so no candidate is missed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querywake.functions.outcomes import has_zero_results
from querywake.operators.clicks import with_clicked_flag
from querywake.operators.generic.joins import lookup_join
from querywake.sources.scratch import materialize

# Generating every deletion variant of a long text would take quadratic space. Only the block containing
# the edit is stored verbatim; the text before and after it is represented by a hash. Splitting in two
# levels also keeps the hashing cost low.
BLOCK_LENGTHS = (4096, 64)


def suggest_spelling_corrections(
    queries: DataFrame,
    clicks: DataFrame,
    min_clicked: int = 2,
    block_lengths: Sequence[int] = BLOCK_LENGTHS,
) -> DataFrame:
    """For each text with a zero-result query, return the most clicked text at edit distance 1, if any.

    Candidates need at least ``min_clicked`` clicked queries, and ties are broken by ascending text.
    Materializes the counts per text.
    """
    texts = materialize(_rank_candidate_texts(queries, clicks, min_clicked))
    variants = _generate_deletion_variants(_split_into_blocks(texts, block_lengths))

    matches = (
        _find_substitution_matches(variants)
        .unionByName(
            _find_indel_matches(
                variants, _split_into_blocks(texts, block_lengths, lacking=1)
            )
        )
        .groupBy("text_id")
        .agg(F.min("best_id").alias("best_id"), F.sum("candidates").alias("candidates"))
    )
    failed_texts = texts.select(
        "text_id", F.col("text").alias("failed_text"), "failed_queries"
    )
    suggestions = texts.select(
        F.col("text_id").alias("best_id"),
        F.col("text").alias("suggestion"),
        F.col("clicked_queries").alias("suggestion_clicked_queries"),
    )
    return lookup_join(
        matches.join(failed_texts, "text_id"), suggestions, "best_id"
    ).select(
        "failed_text",
        "failed_queries",
        "suggestion",
        "suggestion_clicked_queries",
        "candidates",
    )


def _rank_candidate_texts(
    queries: DataFrame, clicks: DataFrame, min_clicked: int
) -> DataFrame:
    """Return the zero-result texts and correction candidates, ranked so a better suggestion has a lower ``text_id``."""
    return (
        with_clicked_flag(
            queries.filter(F.col("query_text_normalized") != ""), clicks, "query_id"
        )
        .groupBy(F.col("query_text_normalized").alias("text"))
        .agg(
            F.count_if(has_zero_results()).alias("failed_queries"),
            F.count_if("clicked").alias("clicked_queries"),
        )
        .withColumn("has_failed", F.col("failed_queries") > 0)
        .withColumn("is_candidate", F.col("clicked_queries") >= min_clicked)
        .filter(F.col("has_failed") | F.col("is_candidate"))
        .orderBy(F.desc("clicked_queries"), "text")
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def _split_into_blocks(
    texts: DataFrame, block_lengths: Sequence[int], lacking: int = 0
) -> DataFrame:
    """Split each text into successively smaller blocks. A block's ``context`` is a hash of the surrounding text.

    With ``lacking=1`` each block is one character shorter, so that it can match a deletion variant of the
    corresponding block in a longer text.
    """
    block, start = F.col("block"), F.col("start")
    blocks = texts.withColumns(
        {"block": F.col("text"), "context": F.lit(b""), "character_before": F.lit(None)}
    )
    for stride in block_lengths:
        length = stride - lacking
        surrounding_text = F.concat(
            F.left(block, start), F.substr(block, start + length + 1)
        )
        context_hash = F.unhex(
            F.sha2(
                F.concat_ws(
                    ":", F.hex("context"), F.lit(stride), start, surrounding_text
                ),
                256,
            )
        )
        is_single_block = (start == 0) & (F.length(block) <= length)
        blocks = blocks.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length(block), F.lit(stride)))
        ).withColumns(
            {
                "block": F.substring(block, start + 1, length),
                "context": F.when(is_single_block, F.col("context")).otherwise(
                    context_hash
                ),
                "character_before": _get_preceding_char(start + 1),
            }
        )
    return blocks


def _get_preceding_char(offset: Column) -> Column:
    """Return the character before the 1-based ``offset`` in the block, or null at the start of a text."""
    return F.when(offset > 1, F.substring("block", offset - 1, 1)).otherwise(
        F.col("character_before")
    )


def _generate_deletion_variants(blocks: DataFrame) -> DataFrame:
    """Return one row per character of each text, where ``remainder`` is its block with that character deleted."""
    block, offset = F.col("block"), F.col("offset")
    return (
        blocks.filter(block != "")
        .withColumn("offset", F.explode(F.sequence(F.lit(1), F.length(block))))
        .select(
            "text_id",
            "has_failed",
            "is_candidate",
            "context",
            "offset",
            F.concat(F.left(block, offset - 1), F.substr(block, offset + 1)).alias(
                "remainder"
            ),
            F.substring(block, offset, 1)
            .eqNullSafe(_get_preceding_char(offset))
            .alias("repeats_previous"),
        )
    )


def _find_substitution_matches(variants: DataFrame) -> DataFrame:
    """Return the best candidate and the candidate count for each zero-result text and substitution position.

    Texts in a window partition differ by a single character, so the partition size is bounded by the alphabet size.
    """
    variant_window = (
        Window.partitionBy("context", "remainder", "offset")
        .orderBy(F.desc("is_candidate"), "text_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    best_id, second_best_id = (
        F.nth_value("text_id", rank).over(variant_window) for rank in (1, 2)
    )
    return (
        variants.withColumn(
            "best_id",
            F.when(best_id != F.col("text_id"), best_id).otherwise(second_best_id),
        )
        .withColumn(
            "candidates",
            F.count_if("is_candidate").over(variant_window)
            - F.col("is_candidate").cast("long"),
        )
        .filter(F.col("has_failed") & (F.col("candidates") > 0))
        .select("text_id", "best_id", "candidates")
    )


def _find_indel_matches(variants: DataFrame, short_blocks: DataFrame) -> DataFrame:
    """Return one row per zero-result text and candidate that differ by a single insertion or deletion."""
    text_info = F.struct("text_id", "has_failed", "is_candidate")
    # Deleting any character of a run such as "ll" gives the same variant, so keep only the first to avoid duplicates.
    longer = variants.filter(~F.col("repeats_previous")).select(
        "context", "remainder", text_info.alias("longer")
    )
    shorter = short_blocks.select(
        "context", F.col("block").alias("remainder"), text_info.alias("shorter")
    )
    directed_pairs = F.array(
        F.struct(F.col("longer").alias("typed"), F.col("shorter").alias("meant")),
        F.struct(F.col("shorter").alias("typed"), F.col("longer").alias("meant")),
    )
    return (
        longer.join(shorter, ["context", "remainder"])
        .select(F.inline(directed_pairs))
        .filter(F.col("typed.has_failed") & F.col("meant.is_candidate"))
        .select(
            "typed.text_id",
            F.col("meant.text_id").alias("best_id"),
            F.lit(1).alias("candidates"),
        )
    )
