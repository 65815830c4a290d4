"""Reconcile overlapping exports into a single attendance history.

Members who leave a club are omitted from its newer exports, so the oldest record for a member,
title and date takes precedence, even when it says "absent". Each rule here is a single aggregation
on that key and needs one shuffle. Bundled rows stay bundled through the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, min_by, to_date, when

from turnout.cluster import bundles
from turnout.cluster.skew import first_per_key, with_monotonic_id
from turnout.functions.dates import weekday_name
from turnout.operators import reshape
from turnout.operators.lookups import map_titles
from turnout.schemas import ATTENDANCE_KEY, SESSION_KEY

# Precedence among rows with the same key: within a sheet, by export month, and by arrival.
CELL_ORDER = ("col_idx", "row_idx")
OLDEST_SHEET_ORDER = ("export_month", "sheet_id", *CELL_ORDER)
FIRST_ARRIVAL_ORDER = ("arrived_at", "sheet_id", *CELL_ORDER)
# Marks bundled by member and title can be mapped and merged without unbundling them first.
BUNDLE_KEY = ("club_id", "session_name", "member_name")


def filter_past_sessions(df: DataFrame, run_date: date | Column) -> DataFrame:
    """Return the rows dated strictly before the run date. Later marks are only provisional."""
    return df.filter(col("session_date") < lit(run_date))


def past_columns(run_date: date) -> Column:
    """Filter a sheet's ``leftmost`` session columns to those dated before the run date."""
    return F.filter("leftmost", lambda session: session["session_date"] < lit(run_date))


def _weekday() -> Column:
    return weekday_name("session_date").alias("session_day_of_week")


def marks_per_sheet(members: DataFrame, run_date: date) -> DataFrame:
    """Unpivot member rows into one mark per sheet and attendance key, for past sessions only."""
    marks = reshape.unpivot(reshape.deduplicate_member_rows(members.drop("types")))
    return filter_past_sessions(marks, run_date)


def bundled_marks(members: DataFrame) -> DataFrame:
    """Return each sheet's deduplicated attendance marks as one bundle per member."""
    return reshape.to_bundles(reshape.deduplicate_member_rows(members)).drop(
        "values", "types"
    )


def ranked_sheet_marks(sheets: DataFrame, rows: DataFrame, run_date: date) -> DataFrame:
    """Return past ``bundled_marks`` with a ``source_order`` that ranks sheets oldest first."""
    ranked_sheets = with_monotonic_id(
        sheets, ["export_month", "sheet_id"], "source_order"
    )
    ranked_sheets = ranked_sheets.select("sheet_id", "club_id", "source_order")
    return bundled_marks(
        reshape.extract_member_rows(
            ranked_sheets, rows, leftmost=past_columns(run_date)
        )
    )


def combine_exports(marks: DataFrame, dependent_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ranked marks by attendance key, keeping the row from the oldest sheet.

    ``dependent_cols`` lists extra columns to keep, which are functionally dependent on the key.
    """
    oldest_values = [
        min_by(name, "source_order").alias(name) for name in ("attended", "sheet_id")
    ]
    rows = marks.select(
        *ATTENDANCE_KEY, *dependent_cols, "attended", "sheet_id", "source_order"
    )
    rows = bundles.unbundle_range_partitioned([rows], ATTENDANCE_KEY)
    deduplicated = rows.groupBy(*ATTENDANCE_KEY, *dependent_cols).agg(*oldest_values)
    return deduplicated.select(
        *ATTENDANCE_KEY, _weekday(), "attended", "sheet_id", *dependent_cols
    )


def replay_timely_runs(marks: DataFrame) -> DataFrame:
    """Rebuild the history as if the pipeline had run on each sheet's arrival date."""
    past_marks = filter_past_sessions(marks, to_date("arrived_at"))
    rows = past_marks.select(*ATTENDANCE_KEY, *FIRST_ARRIVAL_ORDER, "attended")
    return first_per_key(rows, ATTENDANCE_KEY, FIRST_ARRIVAL_ORDER).select(
        *ATTENDANCE_KEY,
        "attended",
        "sheet_id",
        to_date("arrived_at").alias("stored_on")
    )


def merge_history(
    stored: DataFrame,
    incoming: DataFrame,
    run_date: date,
    rank_col: str | None = None,
    passthrough_cols: Sequence[str] = (),
    dependent_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge incoming rows into the stored history, returning one row per past attendance key.

    Stored rows take precedence, and ``origin`` records which side was used. Stored duplicates
    resolve to the highest mark. Incoming duplicates resolve to the lowest ``rank_col`` value or,
    without ``rank_col``, to the highest mark. ``passthrough_cols`` exist on both sides and are
    taken from the selected row; ``dependent_cols`` are functionally dependent on the key.
    Ranking by a single number avoids a sort. The result is range-partitioned by club.
    """
    group_key = (*ATTENDANCE_KEY, *dependent_cols)
    value_cols = ("attended", *passthrough_cols)
    highest_first = bitwise_not("attended")
    rank_exprs = [col(rank_col).alias("rank")] if rank_col else []
    sources = [
        stored.select(*group_key, *value_cols, lit(False).alias("is_new")),
        incoming.select(
            *group_key, *value_cols, *rank_exprs, lit(True).alias("is_new")
        ),
    ]
    rows = bundles.unbundle_range_partitioned(sources, ATTENDANCE_KEY).withColumns(
        {
            "stored_rank": when(~col("is_new"), highest_first),
            "rank": when(col("is_new"), col("rank") if rank_col else highest_first),
        }
    )
    is_stored = count("stored_rank") > 0
    resolved_values = [
        when(is_stored, min_by(name, "stored_rank"))
        .otherwise(min_by(name, "rank"))
        .alias(name)
        for name in value_cols
    ]
    origin = when(is_stored, "stored").otherwise("new").alias("origin")
    merged = (
        filter_past_sessions(rows, run_date)
        .groupBy(*group_key)
        .agg(*resolved_values, origin)
    )
    return merged.select(
        *ATTENDANCE_KEY,
        _weekday(),
        "attended",
        "origin",
        *passthrough_cols,
        *dependent_cols
    )


def merge_mapped_history(
    published: DataFrame, incoming: DataFrame, mappings: DataFrame, run_date: date
) -> DataFrame:
    """Merge rows with raw titles into a history that has only mapped titles.

    Incoming rows are mapped first; otherwise a renamed session would be kept under both titles.
    """
    marks = bundles.bundle(incoming.select(*ATTENDANCE_KEY, "attended"), BUNDLE_KEY)
    return merge_history(published, map_titles(marks, mappings), run_date)


def session_summary(history: DataFrame) -> DataFrame:
    """Return the head count of each titled session, including sessions that nobody attended."""
    titled_rows = history.filter(col("session_name").isNotNull())
    counts = titled_rows.groupBy(*SESSION_KEY).agg(F.sum("attended").alias("attended"))
    return counts.select(*SESSION_KEY, _weekday(), "attended")


def mapped_summary(history: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return head counts under mapped titles. Pre-aggregating keeps member rows out of the join."""
    return session_summary(map_titles(session_summary(history), mappings))
