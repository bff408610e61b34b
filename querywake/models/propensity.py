"""Propensity model for binary outcomes, combining a few shared features with per-entity effects.

A logistic regression handles the low-cardinality features. Users, query texts and domains have too many values for its
coefficient vector, so each value gets a log-odds offset in a lookup table that is joined in at scoring time.
"""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.operators.generic.joins import lookup_join
from querywake.schemas import DOUBLE, LONG, STRING, build_schema
from querywake.sources.filesystem import join_path
from querywake.sources.scratch import temporary_table

_NUM_HASHED_FEATURES = 2**15

# Ridge (L2) penalties, which shrink the effects of rare values towards zero.
_FEATURE_PENALTY = 10.0
_ENTITY_PENALTY = 4.0

# Clip log-odds so that probabilities stay about 1e-6 away from 0 and 1.
_MAX_LOG_ODDS = math.log(1e6)

_EFFECTS_SCHEMA = build_schema(entity=STRING, fingerprint=LONG, effect=DOUBLE)


@dataclass(frozen=True)
class PropensityModel:
    """Predicts the probability of the boolean ``label`` column and writes it to the ``probability`` column.

    String ``features`` are categorical and numeric ones are continuous; null or unseen values have no effect.
    Numeric features should be rounded, because the regression is fitted on counts of distinct feature combinations.
    ``entities`` are the high-cardinality columns whose values each get a log-odds offset.
    """

    label: str
    probability: str
    features: tuple[str, ...]
    entities: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns required in a training example."""
        return (self.label, *self.features, *self.entities)

    def train(self, examples: DataFrame, folder: str) -> None:
        """Fit the model and save it to ``folder``, overwriting any existing model.

        ``examples`` is scanned three times, so it should be a materialized table rather than a lazy join.
        """
        self._fit_regression(examples).write().overwrite().save(
            join_path(folder, "regression")
        )
        effects = self._fit_effects(_with_log_odds(examples, folder))
        effects.write.mode("overwrite").parquet(join_path(folder, "effects"))

    def score(self, df: DataFrame, folder: str) -> DataFrame:
        """Add the predicted probability column using the model saved in ``folder``."""
        effects = df.sparkSession.read.schema(_EFFECTS_SCHEMA).parquet(
            join_path(folder, "effects")
        )
        scored = _with_log_odds(df, folder)
        for entity in self.entities:
            entity_effects = effects.filter(F.col("entity") == entity).drop("entity")
            scored = lookup_join(
                scored.withColumn("fingerprint", F.xxhash64(entity)),
                entity_effects,
                "fingerprint",
                "left",
            )
            scored = scored.withColumn(
                "log_odds", F.col("log_odds") + F.zeroifnull("effect")
            ).drop("effect")
        return scored.select(
            *df.columns, _sigmoid_probability().alias(self.probability)
        )

    def _fit_regression(self, examples: DataFrame) -> PipelineModel:
        # Add one null-feature example per class to keep the fit finite on single-class or empty training data.
        prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
            (F.col("id") == 1).alias(self.label)
        )
        counts = (
            examples.unionByName(prior, allowMissingColumns=True)
            .groupBy(F.col(self.label).cast("double").alias("label"), *self.features)
            .agg(F.count("*").alias("weight"))
            .sortWithinPartitions("label", *self.features)
        )
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=_FEATURE_PENALTY / (examples.count() + 2),
            standardization=False,
            tol=1e-5,
        )
        with temporary_table(counts) as materialized_counts:
            return Pipeline(stages=[hasher, regression]).fit(materialized_counts)

    def _fit_effects(self, scored: DataFrame) -> DataFrame:
        """Estimate each entity value's effect with one penalized Newton step on the regression residuals."""
        fingerprints = F.create_map(
            *(
                expr
                for name in self.entities
                for expr in (F.lit(name), F.xxhash64(name))
            )
        )
        predicted = _sigmoid_probability()
        residual = F.col(self.label).cast("double") - predicted
        variance = predicted * (1 - predicted)
        effect = _deterministic_sum(residual) / (
            _deterministic_sum(variance) + _ENTITY_PENALTY
        )
        return (
            scored.select(
                self.label,
                "log_odds",
                F.explode(fingerprints).alias("entity", "fingerprint"),
            )
            .groupBy("entity", "fingerprint")
            .agg(effect.alias("effect"))
        )


def _with_log_odds(df: DataFrame, folder: str) -> DataFrame:
    """Add a ``log_odds`` column from the saved regression, without entity effects.

    The model is reloaded because a freshly fitted one references its SparkSession, which is not always serializable.
    """
    predictions = PipelineModel.load(join_path(folder, "regression")).transform(df)
    return predictions.select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("log_odds")
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point (1e-6 precision), so the result is independent of row order and training is reproducible."""
    return F.sum(F.rint(value * 1e6).cast("long")) / 1e6


def _sigmoid_probability() -> Column:
    clipped = F.least(
        F.greatest("log_odds", F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
    )
    return 1 / (1 + F.exp(-clipped))
