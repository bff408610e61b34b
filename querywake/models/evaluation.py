"""Evaluation of predicted probabilities against observed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_calibration(
    predictions: DataFrame, label_col: str, probability_col: str, bands: int = 10
) -> DataFrame:
    """Return the row count, mean prediction, observed rate and log loss for each predicted-probability bin.

    A model is well calibrated where the mean prediction matches the observed rate. Probabilities must lie strictly
    between 0 and 1.
    """
    label = F.col(label_col)
    probability = F.col(probability_col)
    return (
        predictions.groupBy(
            (F.floor(probability * bands) / bands).alias("probability_from")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label.cast("int")).alias("observed_rate"),
            F.avg(-F.ln(F.when(label, probability).otherwise(1 - probability))).alias(
                "log_loss"
            ),
        )
        .orderBy("probability_from")
    )
