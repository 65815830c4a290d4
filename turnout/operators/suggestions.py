"""Suggest lookup table entries based on word overlap between titles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, min_by, struct

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup
from turnout.functions.text import normalise_whitespace
from turnout.operators.lookups import report_category
from turnout.operators.word_overlap import find_nearest_titles, cluster_titles
from turnout.schemas import TITLE_KEY

SUGGESTION_THRESHOLD = Fraction(1, 2)
VARIANT_THRESHOLD = Fraction(2, 3)


def suggest_names(unmapped: DataFrame, types: DataFrame) -> DataFrame:
    """Suggest the most similar canonical title, falling back to the whitespace-normalised title."""
    normalised_title = normalise_whitespace(col("session_name"))
    return find_nearest_titles(unmapped, types, SUGGESTION_THRESHOLD).select(
        *TITLE_KEY,
        coalesce("nearest_title", normalised_title).alias("suggested_name"),
        "similarity",
        col("nearest_title").isNull().alias("is_new"),
    )


def suggest_types(uncategorised: DataFrame, types: DataFrame) -> DataFrame:
    """Suggest the category of the most similar categorised title, falling back to ``Other``."""
    category_lookup = types.withColumnRenamed("session_name", "nearest_title")
    matched = find_nearest_titles(uncategorised, types, SUGGESTION_THRESHOLD)
    categorised = join_lookup(matched, category_lookup, ["club_id", "nearest_title"])
    category = report_category(col("category")).alias("suggested_category")
    return categorised.select(*TITLE_KEY, category, "nearest_title", "similarity")


def cluster_title_variants(history: DataFrame) -> DataFrame:
    """Cluster each club's title variants, naming clusters after the one used on the most dates."""
    titles = (
        history.filter(col("session_name").isNotNull())
        .groupBy(*TITLE_KEY)
        .agg(count_distinct("session_date").alias("session_dates"))
    )
    clustered = materialise(cluster_titles(titles, VARIANT_THRESHOLD))
    most_frequent_title = min_by(
        "session_name", struct(-col("session_dates"), "session_name")
    )
    clusters = clustered.groupBy("family").agg(
        most_frequent_title.alias("group_name"), count("*").alias("group_size")
    )
    return join_lookup(clustered, clusters, ["family"]).drop("family")
