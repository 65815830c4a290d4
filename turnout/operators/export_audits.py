"""Audit exports for issues that reconciliation hides: overlap, conflicts and lost attendance."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    inline,
    lit,
    min_by,
    struct,
    to_date,
    try_element_at,
    when,
)

from turnout.cluster.bundles import unbundle_range_partitioned
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup
from turnout.functions.dates import day_bit, day_block
from turnout.operators import reshape
from turnout.operators.reconcile import (
    CELL_ORDER,
    FIRST_ARRIVAL_ORDER,
    OLDEST_SHEET_ORDER,
    bundled_marks,
    filter_past_sessions,
)
from turnout.schemas import ATTENDANCE_KEY, MEMBER_KEY, SESSION_KEY


def audit_overlap(sheets: DataFrame, tidy: DataFrame, run_date: date) -> DataFrame:
    """Count each club's export rows that are kept, or dropped as future-dated or duplicate."""
    is_past = col("session_date") < lit(run_date)
    blocks = tidy.groupBy(*MEMBER_KEY, "session_name", day_block("session_date")).agg(
        count("*").alias("rows"),
        count_if(~is_past).alias("future"),
        bit_count(bit_or(when(is_past, day_bit("session_date")).otherwise(0))).alias(
            "kept"
        ),
    )
    row_counts = blocks.groupBy("club_id").agg(
        F.sum("rows").alias("tidy_rows"),
        F.sum("future").alias("future_rows"),
        F.sum("kept").alias("kept_rows"),
        F.sum(col("rows") - col("future") - col("kept")).alias("duplicate_rows"),
    )
    sheet_counts = sheets.groupBy("club_id").agg(count("*").alias("sheet_count"))
    return sheet_counts.join(row_counts, "club_id", "left").fillna(0)


def export_conflicts(members: DataFrame, run_date: date) -> DataFrame:
    """Find past attendance keys where a newer sheet conflicts with the oldest one."""
    sheet = struct("export_month", "sheet_id")
    marks = bundled_marks(members).select(
        *ATTENDANCE_KEY, "attended", "export_month", "sheet_id"
    )
    per_mark = (
        filter_past_sessions(
            unbundle_range_partitioned([marks], ATTENDANCE_KEY), run_date
        )
        .groupBy(*ATTENDANCE_KEY, "attended")
        .agg(
            F.min(sheet).alias("oldest"),
            F.max(sheet).alias("newest"),
            count("*").alias("n"),
        )
    )
    per_key = per_mark.groupBy(*ATTENDANCE_KEY).agg(
        F.min(struct("oldest", "attended", "n")).alias("kept"),
        F.max(struct("newest", "attended")).alias("latest"),
        F.sum("n").alias("sheet_count"),
    )
    return per_key.select(
        *ATTENDANCE_KEY,
        col("kept.oldest.sheet_id").alias("kept_sheet_id"),
        col("kept.attended").alias("kept_attended"),
        col("latest.newest.sheet_id").alias("latest_sheet_id"),
        col("latest.attended").alias("latest_attended"),
        "sheet_count",
        (col("sheet_count") - col("kept.n")).alias("dissenting_sheets"),
    ).filter("dissenting_sheets > 0")


def collapsed_keys(members: DataFrame) -> DataFrame:
    """Find duplicate keys within each sheet, and the attendance lost by deduplicating them.

    Only rows with duplicate member names and columns for same-day sessions are unpivoted.
    """
    name_key = ("sheet_id", "member_name")
    duplicate_names = (
        members.groupBy(*name_key).agg(count("*").alias("rows")).filter("rows > 1")
    )
    affected = when(col("rows").isNull(), reshape.same_day_sessions())
    flagged = join_lookup(members, duplicate_names, name_key)
    cells = reshape.unpivot(
        flagged.withColumn("sessions", coalesce(affected, "sessions"))
    )
    row_count = coalesce(F.max("rows"), lit(1))
    kept_attended = min_by("attended", struct(*CELL_ORDER))
    return cells.groupBy("sheet_id", *ATTENDANCE_KEY).agg(
        row_count.alias("namesake_rows"),
        (count("*") / row_count).cast("long").alias("same_day_columns"),
        kept_attended.alias("kept_attended"),
        (F.sum("attended") - kept_attended).alias("lost_attended"),
    )


def refresh_drift(tidy: DataFrame, run_date: date) -> DataFrame:
    """Find sessions where a full refresh and on-arrival incremental runs store different rows."""
    was_past_on_arrival = col("session_date") < to_date("arrived_at")
    incremental = min_by(
        "attended", when(was_past_on_arrival, struct(*FIRST_ARRIVAL_ORDER))
    )
    full_refresh = min_by("attended", struct(*OLDEST_SHEET_ORDER))
    return (
        filter_past_sessions(tidy, run_date)
        .groupBy(*ATTENDANCE_KEY)
        .agg(incremental.alias("timely"), full_refresh.alias("refresh"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("timely").alias("timely_attended"),
            F.sum("refresh").alias("refresh_attended"),
            count_if(~equal_null("timely", "refresh")).alias("changed_members"),
        )
        .filter("changed_members > 0")
    )


def audit_marks(members: DataFrame) -> DataFrame:
    """Profile each raw attendance mark with its parsed value and cell, sheet and club counts."""
    cells = reshape.unpivot(members).withColumns(
        {
            "cell_type": coalesce(try_element_at("types", "col_idx"), lit("missing")),
            "cell_value": try_element_at("values", "col_idx"),
        }
    )
    mark_key = ("cell_type", "cell_value", "attended")
    per_sheet = cells.groupBy(*mark_key, "club_id", "sheet_id").agg(
        count("*").alias("cells")
    )
    return per_sheet.groupBy(*mark_key).agg(
        F.sum("cells").alias("cell_count"),
        count("*").alias("sheet_count"),
        count_distinct("club_id").alias("club_count"),
    )


def roster_changes(members: DataFrame) -> DataFrame:
    """Find members who joined, left or returned between a club's successive monthly rosters.

    Both windows run over distinct months, so partition size is bounded by the number of months.
    """
    member_months = materialise(members.select(*MEMBER_KEY, "export_month").distinct())
    by_club = Window.partitionBy("club_id").orderBy("export_month")
    by_member = Window.partitionBy(*MEMBER_KEY).orderBy("export_month")
    lag = F.lag("export_month")
    lead = F.lead("export_month")
    rosters = member_months.select("club_id", "export_month").distinct()
    rosters = rosters.withColumns(
        {"previous": lag.over(by_club), "next": lead.over(by_club)}
    )
    member_history = member_months.withColumns(
        {"seen": lag.over(by_member), "seen_next": lead.over(by_member)}
    )

    def to_event(month: str, previous_month: str, movement: Column) -> Column:
        return struct(
            col(month).alias("export_month"),
            col("member_name"),
            col(previous_month).alias("previous_month"),
            movement.alias("movement"),
        )

    entry_type = when(col("seen").isNull(), "joined").otherwise("returned")
    events = array(
        when(
            ~equal_null("seen", "previous"),
            to_event("export_month", "previous", entry_type),
        ),
        when(
            ~equal_null("seen_next", "next"),
            to_event("next", "export_month", lit("left")),
        ),
    )
    timeline = join_lookup(member_history, rosters, ["club_id", "export_month"])
    return timeline.select("club_id", inline(array_compact(events)))
