"""Each club's two manually maintained lookup tables: title mappings and session types.

Both are loaded as lines in file order. If a title is duplicated, its last line takes precedence.
Titles are always matched exactly, including case, whitespace and Unicode normalisation form.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    max_by,
    sort_array,
    when,
)

from turnout.cluster.skew import anti_join, join_lookup, top_per_key
from turnout.schemas import OTHER, SESSION_KEY, SKIP, TITLE_KEY

RAW_TITLE_KEY = ("club_id", "raw_session_name")
CATEGORY_EXAMPLES = 15


@dataclass(frozen=True)
class Lookups:
    """The current mappings and types, each with one row per club and title."""

    mappings: DataFrame
    types: DataFrame

    @classmethod
    def from_lines(cls, mapping_lines: DataFrame, type_lines: DataFrame) -> "Lookups":
        """Build the lookups by deduplicating both files on club and title."""
        return cls(mappings_in_force(mapping_lines), types_in_force(type_lines))

    def known_titles(self) -> DataFrame:
        """Return the titles present in either lookup, regardless of their value."""
        return raw_titles(self.mappings).unionByName(self.types.select(*TITLE_KEY))

    def settled_titles(self) -> DataFrame:
        """Return mapped titles that need no categorising, as they have a type or are skipped."""
        skipped = self.mappings.filter(col("parsed_session_name") == SKIP)
        return raw_titles(skipped).unionByName(self.types.select(*TITLE_KEY))


def _latest_per_title(lines: DataFrame, title_col: str, value_col: str) -> DataFrame:
    non_null = lines.filter(col(title_col).isNotNull())
    return non_null.groupBy("club_id", title_col).agg(
        max_by(value_col, "line_id").alias(value_col)
    )


def mappings_in_force(lines: DataFrame) -> DataFrame:
    """Return the latest mapping for each club and raw title."""
    return _latest_per_title(lines, "raw_session_name", "parsed_session_name")


def types_in_force(lines: DataFrame) -> DataFrame:
    """Return the latest type for each club and title. These are the club's canonical titles."""
    return _latest_per_title(lines, "session_name", "category")


def raw_titles(mappings: DataFrame) -> DataFrame:
    """Select each mapping's source title as ``session_name``."""
    return mappings.select("club_id", col("raw_session_name").alias("session_name"))


def active_mappings(mappings: DataFrame) -> DataFrame:
    """Return the mappings that rename a title."""
    target = col("parsed_session_name")
    return mappings.filter((target != SKIP) & (target != col("raw_session_name")))


def mapping_kind(target: Column) -> Column:
    """Classify a saved mapping as ``skip``, ``blank`` or ``active`` based on its target."""
    return when(target == SKIP, "skip").when(target != "", "active").otherwise("blank")


def map_titles(df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Apply one mapping step to ``session_name``, keeping the original as ``raw_session_name``."""
    renames = active_mappings(mappings).select(*RAW_TITLE_KEY, "parsed_session_name")
    raw = df.withColumn("raw_session_name", col("session_name"))
    title = coalesce("parsed_session_name", "raw_session_name")
    mapped = join_lookup(raw, renames, RAW_TITLE_KEY).withColumn("session_name", title)
    return mapped.drop("parsed_session_name")


def report_category(category: Column) -> Column:
    """Return the reporting category. Null, empty and ``NA`` (dummy sessions) become ``Other``."""
    return when(~category.isin("", "NA"), category).otherwise(OTHER)


def categorise(df: DataFrame, types: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's ``session_name``."""
    joined = join_lookup(df, types.select(*TITLE_KEY, "category"), TITLE_KEY)
    return joined.withColumn("category", report_category(col("category")))


def _count_attendance(history: DataFrame) -> DataFrame:
    non_null = history.filter(col("session_name").isNotNull())
    return non_null.groupBy(*SESSION_KEY).agg(F.sum("attended").alias("attended"))


def unmapped_titles(history: DataFrame, lookups: Lookups) -> DataFrame:
    """Find titles missing from both lookups, with their attendance statistics."""
    titles = (
        _count_attendance(history)
        .groupBy(*TITLE_KEY)
        .agg(
            count("*").alias("session_dates"),
            F.sum("attended").alias("total_attended"),
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
        )
    )
    return anti_join(titles, lookups.known_titles(), TITLE_KEY)


def find_uncategorised_titles(history: DataFrame, lookups: Lookups) -> DataFrame:
    """Find titles that have no type after mapping and are not skipped."""
    mapped = map_titles(_count_attendance(history), lookups.mappings)
    return (
        anti_join(mapped, lookups.settled_titles(), TITLE_KEY)
        .groupBy(*TITLE_KEY)
        .agg(
            count_distinct("raw_session_name").alias("raw_title_count"),
            count_distinct("session_date").alias("session_dates"),
            F.sum("attended").alias("total_attended"),
        )
    )


def category_examples(types: DataFrame, limit: int = CATEGORY_EXAMPLES) -> DataFrame:
    """Return each club's first ``limit`` titles in ``types`` by name, with all its categories."""
    categories = types.groupBy("club_id").agg(
        sort_array(collect_set("category")).alias("available_categories")
    )
    examples = top_per_key(types, ["club_id"], ["session_name"], limit, "example_no")
    return examples.join(categories, "club_id").select(
        "club_id", "example_no", "session_name", "category", "available_categories"
    )
