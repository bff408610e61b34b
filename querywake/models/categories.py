"""Query category classification using naive Bayes over hashed words.

Feature hashing bounds the model size regardless of vocabulary. Training takes one pass, and scoring needs no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.functions.columns import is_true
from querywake.schemas import QUERY_CATEGORIES
from querywake.sources.filesystem import join_path

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NUM_WORD_IDS = 2**20
_NUM_FEATURES = 2**18


def is_labelled() -> Column:
    """Return whether ``query_category`` exactly matches a known category."""
    return is_true(F.col("query_category").isin(*QUERY_CATEGORIES))


def train_category_model(queries: DataFrame, folder: str) -> None:
    """Train the model on the labelled ``queries`` and save it, overwriting any existing model.

    Spark's estimator shuffles a dense vector from every input task to a single task per category. It is therefore
    fitted on pre-aggregated word counts, which are bounded in size, rather than on the raw queries.
    """
    label = F.array_position(F.lit(list(QUERY_CATEGORIES)), F.col("query_category")) - 1
    word_counts = (
        queries.filter(is_labelled())
        .select(label.alias("label"), F.explode(_hash_words()).alias("word"))
        .groupBy("label", "word")
        .count()
        .select("label", F.array("word").alias("words"), "count")
    )
    # Add one empty example per category so the model includes categories missing from the training data.
    prior = queries.sparkSession.range(
        0, len(QUERY_CATEGORIES), numPartitions=1
    ).select("id", F.array(), F.lit(1))
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES),
        NaiveBayes(weightCol="count"),
    ]
    model = Pipeline(stages=stages).fit(word_counts.union(prior).hint("rebalance"))
    model.write().overwrite().save(join_path(folder, "bayes"))


def predict_categories(queries: DataFrame, folder: str) -> DataFrame:
    """Add a ``predicted_category`` column, inferred by the saved model from the normalized query text only."""
    predictions = PipelineModel.load(join_path(folder, "bayes")).transform(
        queries.withColumn("words", _hash_words())
    )
    category = F.get(F.lit(list(QUERY_CATEGORIES)), F.col("prediction").cast("int"))
    return predictions.select(*queries.columns, category.alias("predicted_category"))


def _hash_words() -> Column:
    """Hash the query's distinct words, plus a prefixed copy of the first word, which often indicates the topic."""
    text = F.col("query_text_normalized")
    first_word = F.concat(F.lit("^"), F.regexp_extract(text, _WORD_PATTERN, 0))
    words = F.array_append(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), first_word
    )
    return F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(_NUM_WORD_IDS)))
    )
