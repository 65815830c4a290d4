"""Audit the manually maintained lookup tables and resolve mapping chains."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when, zeroifnull

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import anti_join, join_lookup, semi_join
from turnout.operators.lookups import (
    RAW_TITLE_KEY,
    Lookups,
    active_mappings,
    raw_titles,
)
from turnout.schemas import TITLE_KEY


def _find_conflicting_titles(
    df: DataFrame, title_col: str, value_col: str
) -> DataFrame:
    """Find each club's titles that have multiple distinct values, counting null as a value."""
    differs = F.min(struct(value_col)) != F.max(struct(value_col))
    non_null = df.filter(col(title_col).isNotNull())
    return (
        non_null.groupBy("club_id", title_col)
        .agg(differs.alias("differs"))
        .filter("differs")
    )


def audit_lookups(
    mapping_lines: DataFrame, type_lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Run data quality checks on the lookups, returning one row per club, title and ``finding``."""
    lookups = Lookups.from_lines(mapping_lines, type_lines)
    active = active_mappings(lookups.mappings)
    by_target = active.withColumnRenamed("parsed_session_name", "session_name")
    lowercased = lookups.types.withColumn("folded", lower("session_name"))
    findings = {
        "mapping_conflict": raw_titles(
            _find_conflicting_titles(
                mapping_lines, "raw_session_name", "parsed_session_name"
            )
        ),
        "type_conflict": _find_conflicting_titles(
            type_lines, "session_name", "category"
        ),
        "chain": raw_titles(semi_join(by_target, raw_titles(active), TITLE_KEY)),
        "untyped_target": raw_titles(anti_join(by_target, lookups.types, TITLE_KEY)),
        "unused": anti_join(raw_titles(lookups.mappings), history, TITLE_KEY),
        "case_clash": semi_join(
            lowercased,
            _find_conflicting_titles(lowercased, "folded", "category"),
            ["club_id", "folded"],
        ),
    }
    labelled = [
        titles.select(*TITLE_KEY, lit(finding).alias("finding"))
        for finding, titles in findings.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its endpoint (pointer jumping)."""
    next_paths = paths.select(
        "club_id",
        col("raw_session_name").alias("reached"),
        struct("reached", "hops").alias("onward"),
    )
    return join_lookup(paths, next_paths, ["club_id", "reached"]).select(
        *RAW_TITLE_KEY,
        "parsed_session_name",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + zeroifnull("onward.hops")).alias("hops"),
        col("onward").isNull().alias("ended"),
    )


def resolve_chains(mappings: DataFrame) -> DataFrame:
    """Resolve each active mapping to its final title, or flag a cycle in ``loops``.

    Each iteration doubles the path length, so a chain of n mappings takes log n iterations.
    Distances to a final title are contiguous, so once an iteration resolves no new paths, all
    remaining paths lead to cycles.
    """
    paths = active_mappings(mappings).withColumns(
        {"reached": col("parsed_session_name"), "hops": lit(1).cast("long")}
    )
    resolved_count, prev_count = 0, None
    while resolved_count != prev_count:
        paths = materialise(_double_paths(paths))
        resolved_count, prev_count = paths.filter("ended").count(), resolved_count
    return paths.select(
        *RAW_TITLE_KEY,
        "parsed_session_name",
        when(col("ended"), col("reached")).alias("final_name"),
        when(col("ended"), col("hops")).cast("int").alias("hops"),
        (~col("ended")).alias("loops"),
    )
