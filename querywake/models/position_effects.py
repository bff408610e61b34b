"""Position bias models, which estimate how a result's rank affects its click-through rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querywake.operators.clicks import with_clicked_flag
from querywake.operators.generic.joins import lookup_join
from querywake.operators.positions import ctr_by_position_and_category
from querywake.sources.scratch import materialize

# A fitted decay below this magnitude is floating-point noise on a flat curve and is treated as zero.
_DECAY_EPSILON = 1e-9

# Each iteration reads its input twice, so the query plan doubles in size until a checkpoint truncates the lineage.
_CHECKPOINT_INTERVAL = 2


def fit_position_decay(
    queries: DataFrame, results: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Fit ``base`` and ``decay`` in ``rate = base * exp(-decay * (rank - 1))`` for each query category.

    Uses a linear regression of log click-through rate on rank, weighted by clicks. Both parameters are
    null unless at least two ranks have clicks.
    """
    rank_stats = (
        ctr_by_position_and_category(queries, results, clicks)
        .groupBy("query_category", "result_position")
        .agg(F.sum("total_clicks").alias("clicks"), F.sum("times_shown").alias("shown"))
    )
    weight = F.col("clicks")
    x = F.col("result_position") - 1.0
    y = F.ln(F.col("clicks") / F.col("shown"))
    category_window = Window.partitionBy("query_category")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(category_window),
            F.sum(weight).over(category_window),
        )

    dx, dy = x - F.col("mean_x"), y - F.col("mean_y")
    ranks_used = F.count_if(weight > 0)
    slope = F.when(
        ranks_used >= 2, F.try_divide(F.sum(weight * dx * dy), F.sum(weight * dx * dx))
    )
    return (
        rank_stats.withColumns({"mean_x": weighted_mean(x), "mean_y": weighted_mean(y)})
        .groupBy("query_category")
        .agg(
            ranks_used.cast("int").alias("ranks_used"),
            F.exp(F.max("mean_y") - slope * F.max("mean_x")).alias("base"),
            F.when(F.abs(slope) < _DECAY_EPSILON, 0.0).otherwise(-slope).alias("decay"),
        )
    )


def fit_position_click_model(
    queries: DataFrame, results: DataFrame, clicks: DataFrame, iterations: int = 10
) -> DataFrame:
    """Fit a position-based click model (PBM) to separate rank examination from page attractiveness.

    In this model a result is clicked if it is examined, which depends on its rank, and is attractive,
    which depends on the query text and URL. Both probabilities are initialized to 0.5 and fitted by
    expectation-maximization (Chuklin, Markov and de Rijke, Click Models for Web Search, 2015).
    Returns each rank's ``impressions``, ``examination`` and ``mean_attractiveness``. Materializes intermediate results.
    """
    stats = _aggregate_click_histories(queries, results, clicks)
    stats = stats.withColumns({"attractiveness": F.lit(0.5), "examination": F.lit(0.5)})
    for iteration in range(iterations):
        stats = _run_em_step(
            stats if iteration % _CHECKPOINT_INTERVAL else materialize(stats)
        )

    impressions = F.col("pairs") * F.col("shown")
    return stats.groupBy(F.col("rank").alias("result_position")).agg(
        F.sum(impressions).alias("impressions"),
        F.max("examination").alias("examination"),
        (F.sum(impressions * F.col("attractiveness")) / F.sum(impressions)).alias(
            "mean_attractiveness"
        ),
    )


def _aggregate_click_histories(
    queries: DataFrame, results: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return one row per distinct click history and rank, with the number of query-URL ``pairs`` that share it.

    Pairs with the same impression and click counts at every rank get the same attractiveness. Most are shown only once
    or twice, so grouping them greatly reduces the EM input. Each history is identified by a 128-bit fingerprint.
    """
    pair_cols = ["query_text_normalized", "url"]
    stat_cols = ["rank", "shown", "clicked"]
    query_texts = queries.select("query_id", "query_text_normalized")
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), *stat_cols))
        .over(Window.partitionBy(*pair_cols))
        .alias(salt)
        for salt in "ab"
    )
    return (
        lookup_join(
            with_clicked_flag(results, clicks, "result_id"), query_texts, "query_id"
        )
        .groupBy(*pair_cols, "rank")
        .agg(F.count("*").alias("shown"), F.count_if("clicked").alias("clicked"))
        .withColumn("history_id", F.struct(*hashes))
        .groupBy("history_id", *stat_cols)
        .agg(F.count("*").alias("pairs"))
    )


def _run_em_step(stats: DataFrame) -> DataFrame:
    """Run one EM iteration, updating both attractiveness and examination from the previous estimates."""
    attractiveness = F.col("attractiveness")
    examination = F.col("examination")
    non_clicks = F.col("shown") - F.col("clicked")

    def expected_count(prob: Column, other_prob: Column) -> Column:
        """Return the expected count of the event with probability ``prob``: clicks plus posterior-weighted non-clicks."""
        posterior = prob * (1 - other_prob) / (1 - prob * other_prob)
        return F.col("clicked") + F.when(
            non_clicks > 0, non_clicks * posterior
        ).otherwise(0.0)

    pairs = F.col("pairs")
    history_window = Window.partitionBy("history_id")
    per_rank = stats.groupBy("rank").agg(
        (
            F.sum(pairs * expected_count(examination, attractiveness))
            / F.sum(pairs * F.col("shown"))
        ).alias("examination")
    )
    per_history = F.sum(expected_count(attractiveness, examination)).over(
        history_window
    ) / F.sum("shown").over(history_window)
    return lookup_join(
        stats.withColumn("attractiveness", per_history).drop("examination"),
        per_rank,
        "rank",
    )
