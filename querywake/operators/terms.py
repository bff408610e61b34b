"""Search term popularity from external sources, and how it compares with the query log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.functions.arithmetic import safe_divide, integer_divide
from querywake.functions.keys import surrogate_key
from querywake.functions.text import is_blank, normalize_text
from querywake.operators.cleaning import with_validation_status
from querywake.operators.generic.joins import lookup_join
from querywake.operators.generic.ranking import first_per_group
from querywake.operators.generic.series import explode_date_range
from querywake.operators.volume import daily_volume

# The minimum term score, the default for terms without interest data, and the points per copy in the sampling pool.
MIN_SCORE = 5
DEFAULT_SCORE = 50
SCORE_PER_COPY = 15

# The term table columns supplied by an external top-terms table, and the key columns that identify a row.
TOP_TERM_COLUMNS = ("market_id", "term", "week", "refresh_date", "rank", "score")
TOP_TERM_KEYS = ("market_id", "term_normalized", "week")


def daily_interest(interest: DataFrame) -> DataFrame:
    """Return the mean ``interest`` per term and day, dropping null readings."""
    return (
        interest.dropna(subset=["interest"])
        .groupBy("term", "day")
        .agg(F.avg("interest").alias("interest"))
    )


def term_scores(terms: DataFrame, interest: DataFrame) -> DataFrame:
    """Score each tracked term by its mean interest, truncated to an integer."""
    return term_profiles(terms, interest).select("query_category", "term", "score")


def term_profiles(terms: DataFrame, interest: DataFrame) -> DataFrame:
    """Return the reading count (``days_read``), earliest ``peak_day`` and ``score`` per tracked category and term."""
    mean_interest = integer_divide(F.sum("interest"), F.count("*"))
    # Pack (interest descending, day ascending) into one long sort key so that the aggregate is a plain min.
    unsigned_day = F.unix_date("day").cast("long") + 2**31
    peak_key = F.min(
        F.shiftleft(F.bitwise_not("interest").cast("long"), 32) + unsigned_day
    )
    term_stats = (
        interest.dropna(subset=["interest"])
        .groupBy("term")
        .agg(
            F.count("*").alias("days_read"),
            F.date_from_unix_date(
                (peak_key.bitwiseAND(2**32 - 1) - 2**31).cast("int")
            ).alias("peak_day"),
            F.greatest(mean_interest, F.lit(MIN_SCORE)).cast("int").alias("score"),
        )
    )
    tracked_terms = terms.select("query_category", "term").distinct()
    return lookup_join(tracked_terms, term_stats, "term", "left").fillna(
        {"days_read": 0, "score": DEFAULT_SCORE}
    )


def expand_by_score(scores: DataFrame, step: int = SCORE_PER_COPY) -> DataFrame:
    """Replicate each row once per ``step`` points of its score, so that uniform sampling favours popular terms."""
    num_copies = F.greatest(integer_divide("score", step), F.lit(1)).cast("int")
    return scores.withColumn("copy_no", F.explode(F.sequence(F.lit(1), num_copies)))


def validate_top_terms(
    raw_terms: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Map an external top-terms table to the term table's columns and add a validation ``status``.

    ``column_map`` maps names in ``TOP_TERM_COLUMNS`` to source column names where they differ.
    """
    mapped = raw_terms.select(
        *(
            F.col((column_map or {}).get(name, name)).alias(name)
            for name in TOP_TERM_COLUMNS
        )
    )
    return with_validation_status(
        mapped, missing_week=F.col("week").isNull(), missing_term=is_blank("term")
    )


def get_latest_top_terms(terms: DataFrame) -> DataFrame:
    """Deduplicate by market, normalized term and week, keeping the latest refresh, and add a surrogate key."""
    normalized = terms.withColumn("term_normalized", normalize_text("term")).drop(
        "term"
    )
    sort_order = [
        F.desc("refresh_date"),
        F.asc_nulls_last("rank"),
        F.desc_nulls_last("score"),
    ]
    return first_per_group(normalized, TOP_TERM_KEYS, sort_order).select(
        surrogate_key(*TOP_TERM_KEYS).alias("term_key"),
        *TOP_TERM_KEYS,
        "refresh_date",
        "rank",
        "score"
    )


def interest_vs_volume(
    queries: DataFrame, terms: DataFrame, interest: DataFrame
) -> DataFrame:
    """Return the Pearson correlation between daily external interest and daily search volume per tracked term."""
    observed = daily_interest(interest).withColumn(
        "term_normalized", normalize_text("term")
    )
    daily = lookup_join(
        observed, _count_daily_searches(queries), ["term_normalized", "day"], "left"
    ).fillna(0, ["searches"])
    has_variance = (F.min("interest") < F.max("interest")) & (
        F.min("searches") < F.max("searches")
    )
    pearson = safe_divide(
        F.covar_pop("interest", "searches"),
        F.stddev_pop("interest") * F.stddev_pop("searches"),
    )
    term_stats = daily.groupBy("term").agg(
        F.count("*").alias("days_observed"),
        F.sum("searches").alias("searches"),
        F.when(has_variance, F.round(pearson, 6)).alias("correlation"),
    )
    tracked_terms = terms.select("term").distinct()
    return tracked_terms.join(term_stats, "term", "left").fillna(
        0, ["days_observed", "searches"]
    )


def trending_term_coverage(
    queries: DataFrame, top_terms: DataFrame, days: int = 7
) -> DataFrame:
    """Count total and zero-result searches per refresh and trending term, over ``days`` days from the refresh date."""
    group_keys = ["refresh_date", "term_normalized"]
    trending_terms = (
        top_terms.withColumn("term_normalized", normalize_text("term"))
        .filter(~is_blank("term"))
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("market_id").alias("markets"),
            F.min("rank").alias("best_rank"),
        )
    )
    return (
        trending_terms.withColumn(
            "day",
            explode_date_range("refresh_date", F.date_add("refresh_date", days - 1)),
        )
        .join(_count_daily_searches(queries), ["term_normalized", "day"], "left")
        .groupBy(*group_keys, "markets", "best_rank")
        .agg(
            F.sum("searches").alias("searches"),
            F.sum("zero_result_searches").alias("zero_result_searches"),
        )
        .fillna(0, ["searches", "zero_result_searches"])
    )


def _count_daily_searches(queries: DataFrame) -> DataFrame:
    daily_counts = daily_volume(queries, "query_text_normalized")
    return daily_counts.toDF(
        "term_normalized", "day", "searches", "zero_result_searches"
    )
