"""Models trained on earlier log data and applied to later data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from querywake.catalog.defaults import FORECAST_FROM, TRAIN_UNTIL, create_warehouse
from querywake.models import evaluation, forecast, position_effects
from querywake.plans.predictions import backtest
from querywake.sources.inputs import read_tables


def fit_position_decay(spark: SparkSession, source: str) -> DataFrame:
    """Fit the base and decay parameters of the exponential position model per query category."""
    tables = read_tables(spark, source)
    return position_effects.fit_position_decay(
        tables.queries, tables.search_results, tables.click_events
    )


def position_click_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the examination probability of each position, controlling for page attractiveness."""
    tables = read_tables(spark, source)
    return position_effects.fit_position_click_model(
        tables.queries, tables.search_results, tables.click_events
    )


def click_probability_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save a click probability model, then score the holdout impressions."""
    return backtest(
        "click",
        read_tables(spark, source),
        create_warehouse(spark, output),
        train_until,
    )


def abandonment_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save a model of search abandonment (results but no click), then score the holdout searches."""
    return backtest(
        "abandonment",
        read_tables(spark, source),
        create_warehouse(spark, output),
        train_until,
    )


def abandonment_calibration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Evaluate the abandonment model's calibration on the holdout searches."""
    predictions_df = abandonment_model(spark, source, output, train_until)
    return evaluation.compute_calibration(
        predictions_df, "abandoned", "abandon_probability"
    )


def query_category_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Train and save a query category classifier, then classify the holdout and unlabelled searches."""
    return backtest(
        "category",
        read_tables(spark, source),
        create_warehouse(spark, output),
        train_until,
    )


def term_interest_forecast(
    spark: SparkSession, source: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast one week of interest for each term with four weeks of history, alongside the actual values."""
    return forecast.forecast_interest(
        read_tables(spark, source).term_interest, first_day
    )
