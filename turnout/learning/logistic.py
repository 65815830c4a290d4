"""Logistic regression on a ``signals`` feature array; higher values indicate the positive class."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit

from turnout.cluster.scratch import materialise

Model = GeneralizedLinearRegressionModel

# Floating-point sums across partitions vary slightly between runs; round to keep scores stable.
DECIMALS = 6


def fit(examples: DataFrame, num_features: int) -> Model:
    """Fit to ``signals`` and a boolean ``label`` by Newton's method, which needs only a few passes.

    Two synthetic examples act as a weak prior: all ones is positive and all zeros is negative. They
    keep the model usable when the data is empty or lacks a class. An optional ``count`` column
    gives each example's frequency weight.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(col("id").cast("double"), num_features).alias("signals"),
        (col("id") == 1).alias("label"),
    )
    count = col("count") if "count" in examples.columns else lit(1)
    weighted = examples.select("signals", "label", count.alias("count"))
    training = materialise(
        weighted.unionByName(prior.withColumn("count", lit(1)))
    ).select(
        array_to_vector("signals").alias("features"),
        col("label").cast("double"),
        "count",
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.02, maxIter=8, tol=0.01, weightCol="count"
    )
    return regression.fit(training)


def with_probability(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Replace ``signals`` with the positive-class probability in ``output_col``."""
    scored = model.transform(df.withColumn("features", array_to_vector("signals")))
    probability = F.round("prediction", DECIMALS)
    return scored.select(*df.drop("signals").columns, probability.alias(output_col))
