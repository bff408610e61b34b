"""Train models and run batch inference. Each model is saved under ``models/<name>`` in the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.dates import timestamp_literal
from querywake.models import categories
from querywake.models.engagement import (
    ABANDONMENT_MODEL,
    CLICK_MODEL,
    build_abandonment_examples,
    build_click_examples,
)
from querywake.operators.periods import filter_by_time_range
from querywake.sources.inputs import Tables
from querywake.sources.scratch import materialize
from querywake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PredictorSpec:
    """The functions that build a model's examples from the log, train the model and score examples.

    ``output`` holds the names of the ID, label and prediction columns.
    """

    examples: Callable[[Tables], DataFrame]
    train: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]
    output: tuple[str, str, str]
    is_labelled: Callable[[], Column] = lambda: F.lit(True)


def _build_click_examples(log: Tables) -> DataFrame:
    examples = build_click_examples(log.queries, log.search_results, log.click_events)
    return materialize(
        examples.select("result_id", "submitted_at", *CLICK_MODEL.columns)
    )


def _build_abandonment_examples(log: Tables) -> DataFrame:
    examples = build_abandonment_examples(
        log.users, log.sessions, log.queries, log.click_events
    )
    return materialize(
        examples.select("query_id", "submitted_at", *ABANDONMENT_MODEL.columns)
    )


PREDICTORS = {
    "click": PredictorSpec(
        _build_click_examples,
        CLICK_MODEL.train,
        CLICK_MODEL.score,
        ("result_id", "clicked", "click_probability"),
    ),
    "abandonment": PredictorSpec(
        _build_abandonment_examples,
        ABANDONMENT_MODEL.train,
        ABANDONMENT_MODEL.score,
        ("query_id", "abandoned", "abandon_probability"),
    ),
    "category": PredictorSpec(
        lambda log: log.queries,
        categories.train_category_model,
        categories.predict_categories,
        ("query_id", "query_category", "predicted_category"),
        categories.is_labelled,
    ),
}


def train_model(
    name: str,
    log: Tables,
    warehouse: Warehouse,
    until: datetime,
    since: date | None = None,
) -> None:
    """Train on the queries submitted before ``until`` and overwrite the saved model."""
    predictor = PREDICTORS[name]
    training_log = log.replacing(
        queries=filter_by_time_range(log.queries, since, until)
    )
    predictor.train(predictor.examples(training_log), warehouse.model_path(name))


def predict(
    name: str, log: Tables, warehouse: Warehouse, since: date | None = None
) -> DataFrame:
    """Return the saved model's predictions and the actual labels for queries from ``since`` onward."""
    predictor = PREDICTORS[name]
    scoring_log = log.replacing(queries=filter_by_time_range(log.queries, since))
    return predictor.score(
        predictor.examples(scoring_log), warehouse.model_path(name)
    ).select(*predictor.output)


def backtest(
    name: str, log: Tables, warehouse: Warehouse, train_until: datetime
) -> DataFrame:
    """Train on the labelled examples before ``train_until`` and score the rest, joining the log tables only once."""
    predictor = PREDICTORS[name]
    model_path = warehouse.model_path(name)
    examples = predictor.examples(log)
    in_training_set = predictor.is_labelled() & (
        F.col("submitted_at") < timestamp_literal(train_until)
    )
    predictor.train(examples.filter(in_training_set), model_path)
    return predictor.score(examples.filter(~in_training_set), model_path).select(
        *predictor.output
    )
