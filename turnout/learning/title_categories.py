"""Predict a session's category from its title alone, with a model trained across all clubs."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    lower,
    size,
    transform,
    when,
)

from turnout.functions.text import tokenize_words
from turnout.schemas import OTHER, SPORTS

# Classes in label index order. With no evidence, the model defaults to the first.
CLASSES = (OTHER, *SPORTS)
_NUM_FEATURES = 1 << 16


def to_class_label(category: Column) -> Column:
    """Return the category if it is one of the four sports, otherwise ``Other``."""
    return when(category.isin(*SPORTS), category).otherwise(OTHER)


def _with_terms(titles: DataFrame) -> DataFrame:
    """Add a ``terms`` column containing the title's unigrams and bigrams."""
    tokenized = titles.withColumn("words", tokenize_words(lower("session_name")))
    bigrams = transform(
        "words", lambda word, i: concat_ws(" ", word, get("words", i + 1))
    )
    return tokenized.withColumn("terms", array_union("words", bigrams)).drop("words")


def train(examples: DataFrame, model_path: str) -> None:
    """Fit naive Bayes to ``session_name`` and ``true_category`` in one pass, and save it.

    Each title has the same total weight, so long titles do not dominate short ones.
    """
    # One empty example per class keeps label indices stable when a class has no training data.
    placeholders = examples.sparkSession.range(1).select(
        lit("").alias("session_name"),
        explode(lit(list(CLASSES))).alias("true_category"),
    )
    titles = _with_terms(
        examples.select(placeholders.columns).unionByName(placeholders)
    )
    label = array_position(lit(list(CLASSES)), col("true_category")) - 1
    weight = 1 / greatest(size("terms"), lit(1))
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(weightCol="weight", smoothing=0.05),
        ]
    )
    model = pipeline.fit(titles.withColumns({"label": label, "weight": weight}))
    model.write().overwrite().save(model_path)


def predict(titles: DataFrame, model_path: str) -> DataFrame:
    """Add the ``predicted_category`` for each ``session_name``, using the saved model."""
    scored = PipelineModel.load(model_path).transform(_with_terms(titles))
    category = get(lit(list(CLASSES)), col("prediction").cast("int"))
    return scored.select(*titles.columns, category.alias("predicted_category"))
