"""Forecasts of external interest per term.

A linear trend is fitted to each term's history with exponentially decaying weights, then extrapolated with a damped
slope (Gardner and McKenzie, Forecasting Trends in Time Series, 1985). The fit only needs sums, so all terms are
fitted in one aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querywake.operators.generic.series import explode_date_range
from querywake.operators.terms import daily_interest

# Half-life of the observation weights, and the daily damping factor applied to the slope.
HALF_LIFE_DAYS = 1.5
DAMPING = 0.9

MAX_INTEREST = 100.0

# Ridge term added to the variance of the day offsets, so one recent value after a long gap cannot cause a steep slope.
_SLOPE_PENALTY = 0.1


def forecast_interest(
    interest: DataFrame, first_day: date, days: int = 7, min_history: int = 28
) -> DataFrame:
    """Forecast ``days`` daily values from ``first_day`` for each term with at least ``min_history`` prior observations.

    Only data before ``first_day`` is used for fitting. Observations within the horizon appear as ``actual_interest``.
    """
    observed = daily_interest(interest)
    trends = _fit_trends(observed.filter(F.col("day") < first_day)).filter(
        F.col("days_observed") >= min_history
    )

    damped_steps = (
        DAMPING * (1 - F.pow(DAMPING, F.datediff("day", "last_day"))) / (1 - DAMPING)
    )
    forecast = F.least(
        F.greatest(F.col("level") + damped_steps * F.col("slope"), F.lit(0.0)),
        F.lit(MAX_INTEREST),
    )
    last_day = first_day + timedelta(days=days - 1)
    return (
        trends.withColumn("day", explode_date_range(F.lit(first_day), F.lit(last_day)))
        .join(
            observed.filter(F.col("day").between(first_day, last_day)),
            ["term", "day"],
            "left",
        )
        .select(
            "term",
            "day",
            F.col("interest").alias("actual_interest"),
            forecast.alias("forecast_interest"),
        )
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit each term's daily ``slope`` and its ``level`` on ``last_day``, the date of its latest observation."""
    x = F.datediff("day", "last_day").cast("double")
    y = F.col("interest")
    weight = F.pow(2.0, x / HALF_LIFE_DAYS)

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = (mean(x * y) - mean(x) * mean(y)) / (
        mean(x * x) - mean(x) * mean(x) + _SLOPE_PENALTY
    )
    return (
        history.withColumn("last_day", F.max("day").over(Window.partitionBy("term")))
        .groupBy("term", "last_day")
        .agg(
            F.count("*").alias("days_observed"),
            (mean(y) - slope * mean(x)).alias("level"),
            slope.alias("slope"),
        )
    )
