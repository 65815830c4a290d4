"""Machine learning jobs that compare predictions with ground truth on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnout.cluster.scratch import materialise
from turnout.learning import forecast, lapse, name_matches, title_categories
from turnout.operators.trends import apply_default_filter
from turnout.queries.inputs import InputTables, resolve_output_folder
from turnout.schemas import TITLE_KEY

FIRST_FORECAST_MONTH = date(2025, 9, 1)
LAPSE_CUTOFF = date(2025, 3, 1)


def _with_holdout_flag(examples: DataFrame) -> DataFrame:
    """Flag all rows of every fifth club as held out from training."""
    return examples.withColumn("held_out", col("club_id") % 5 == 0)


def learn_title_categories(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier; return each labelled title's true and predicted category."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/models/title_categories"
    label_col = title_categories.to_class_label(col("category")).alias("true_category")
    examples = _with_holdout_flag(
        InputTables(spark, sf_dir).types().select(*TITLE_KEY, label_col)
    )
    title_categories.train(examples.filter("not held_out"), model_path)
    return title_categories.predict(examples, model_path)


def learn_name_matches(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a title matcher; return approved mappings with predicted canonical titles."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/models/name_matches"
    lookups = InputTables(spark, sf_dir).lookups()
    examples = materialise(_with_holdout_flag(name_matches.approved_matches(lookups)))
    name_matches.train(examples.filter("not held_out"), lookups.types, model_path)
    predictions = name_matches.predict(examples, lookups.types, model_path)
    scored_examples = examples.join(predictions, list(TITLE_KEY))
    return scored_examples.withColumnRenamed("session_name", "raw_session_name")


def forecast_monthly_attendance(
    spark: SparkSession, sf_dir: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Return a three-month forecast for each active series, with a baseline and actuals."""
    monthly_totals = apply_default_filter(InputTables(spark, sf_dir).series_totals())
    return forecast.forecast_means(monthly_totals, first_month)


def predict_member_lapse(
    spark: SparkSession, sf_dir: str, cutoff: date = LAPSE_CUTOFF
) -> DataFrame:
    """Return each active member's risk of churning after ``cutoff``, with the actual outcome."""
    return lapse.predict_lapse_risk(InputTables(spark, sf_dir)["attendance"], cutoff)
