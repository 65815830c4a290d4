"""Detect sessions whose title changed between overlapping exports.

The title is part of the attendance key, so reconciliation keeps such a session under both titles.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lag,
    min_by,
    size,
    sort_array,
    struct,
    to_date,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import range_partition, join_lookup, semi_join
from turnout.operators import reshape
from turnout.operators.lookups import map_titles
from turnout.operators.reconcile import marks_per_sheet, filter_past_sessions
from turnout.schemas import ATTENDANCE_KEY, MEMBER_KEY, TITLE_KEY

_CHANGE_KEY = ("club_id", "starts_at", "old_title", "new_title")
_SHEET_ORDER = ("export_month", "sheet_id")


def _find_conflicting_slots(sessions: DataFrame) -> DataFrame:
    """Return each sheet's ``titles`` for the start times at which a club's sheets conflict."""
    slot_key = ("club_id", "starts_at")
    titles = sort_array(collect_set("session_name")).alias("titles")
    slots = materialise(sessions.groupBy("sheet_id", *slot_key).agg(titles))
    version_counts = (
        slots.select(*slot_key, "titles").distinct().groupBy(*slot_key).count()
    )
    return semi_join(slots, version_counts.filter("count > 1"), slot_key).drop(
        "club_id"
    )


def _detect_title_changes(members: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find the start times at which a member's next sheet replaces exactly one title."""
    roster = members.select(*MEMBER_KEY, *_SHEET_ORDER)
    # Duplicate names in a sheet are adjacent and have equal titles, so they produce no change.
    window = Window.partitionBy(*MEMBER_KEY, "starts_at").orderBy(*_SHEET_ORDER)
    member_slots = join_lookup(
        roster, _find_conflicting_slots(sessions), ["sheet_id"], "inner"
    )
    member_slots = range_partition(member_slots, [*MEMBER_KEY, "starts_at"])
    with_previous = member_slots.withColumn("earlier", lag("titles").over(window))
    removed = array_except("earlier", "titles")
    added = array_except("titles", "earlier")
    replacements = with_previous.filter((size(removed) == 1) & (size(added) == 1))
    changes = replacements.withColumns(
        {"old_title": get(removed, 0), "new_title": get(added, 0)}
    )
    return changes.select(*_CHANGE_KEY, "member_name").distinct()


def retitled_sessions(
    sheets: DataFrame, rows: DataFrame, mappings: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per past start time and title change.

    ``listed_members`` counts the members whose sheets show the change, and ``doubled_members``
    those among them that the reconciled history counts under both titles on that date.
    ``same_after_mapping`` is true if the club's mappings resolve both to the same title.
    """
    members = reshape.extract_member_rows(sheets, rows)
    sessions = filter_past_sessions(reshape.extract_session_columns(rows), run_date)
    sessions = sessions.join(sheets.select("sheet_id", "club_id"), "sheet_id")
    changes = materialise(_detect_title_changes(members, sessions))
    affected_keys = changes.withColumn("session_date", to_date("starts_at"))
    affected_keys = affected_keys.withColumn(
        "session_name", explode(array("old_title", "new_title"))
    )

    marks = semi_join(marks_per_sheet(members, run_date), affected_keys, TITLE_KEY)
    oldest_mark = min_by("attended", struct(*_SHEET_ORDER)).alias("attended")
    reconciled = (
        semi_join(marks, affected_keys, ATTENDANCE_KEY)
        .groupBy(*ATTENDANCE_KEY)
        .agg(oldest_mark)
    )
    per_member = (
        map_titles(join_lookup(affected_keys, reconciled, ATTENDANCE_KEY), mappings)
        .groupBy(*_CHANGE_KEY, "member_name")
        .agg(
            (count_if(col("attended") > 0) == 2).alias("doubled"),
            (size(collect_set("session_name")) == 1).alias("joined"),
        )
    )
    return per_member.groupBy(*_CHANGE_KEY).agg(
        count("*").alias("listed_members"),
        count_if("doubled").alias("doubled_members"),
        bool_and("joined").alias("same_after_mapping"),
    )
