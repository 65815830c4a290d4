"""Member analytics. A member is identified by an exact display name within a club."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from turnout.cluster.skew import top_per_key
from turnout.functions.dates import (
    day_bit,
    day_block,
    month_index,
    truncate_to_month,
    year_month,
)
from turnout.operators.lookups import Lookups, categorise, map_titles
from turnout.schemas import MEMBER_KEY, SESSION_KEY

# 2^14 registers give a HyperLogLog sketch a standard error of about 0.8%.
_SKETCH_BITS = 14


def _filter_named_members(history: DataFrame) -> DataFrame:
    return history.filter(col("member_name").isNotNull())


def filter_attended(history: DataFrame) -> DataFrame:
    """Return the rows in which a named member was present."""
    return _filter_named_members(history).filter("attended > 0")


def top_attenders(history: DataFrame, count: int = 10) -> DataFrame:
    """Return each club's top ``count`` members by total attendance."""
    totals = (
        _filter_named_members(history)
        .groupBy(*MEMBER_KEY)
        .agg(F.sum("attended").alias("total_attended"))
    )
    order = [desc("total_attended"), "member_name"]
    top_members = top_per_key(totals, ["club_id"], order, count, "place")
    return top_members.select("club_id", "place", "member_name", "total_attended")


def session_roster(history: DataFrame) -> DataFrame:
    """Return each session's head count, listed member count and attendee names."""
    titled_rows = history.filter(col("session_name").isNotNull())
    counts = titled_rows.groupBy(*SESSION_KEY).agg(
        F.sum("attended").alias("head_count"),
        count_distinct("member_name").alias("listed_members"),
    )
    present_by_session = titled_rows.filter("attended = 1").groupBy(*SESSION_KEY)
    attendees = present_by_session.agg(
        sort_array(collect_set("member_name")).alias("attendees")
    )
    rosters = counts.join(attendees.hint("merge"), list(SESSION_KEY), "left")
    return rosters.withColumn("attendees", coalesce("attendees", array()))


def member_category_mix(history: DataFrame, lookups: Lookups) -> DataFrame:
    """Break down each member's sessions by category. Duplicates and title aliases count once."""
    group_key = (*MEMBER_KEY, "session_name", "block")
    day_mask = day_bit("session_date")
    raw_bitmaps = (
        history.dropna(subset=["member_name", "session_name"])
        .withColumn("block", day_block("session_date"))
        .groupBy(*group_key)
        .agg(
            bit_or(day_mask).alias("listed"),
            bit_or(when(col("attended") > 0, day_mask).otherwise(0)).alias("present"),
        )
    )
    mapped_counts = (
        map_titles(raw_bitmaps, lookups.mappings)
        .groupBy(*group_key)
        .agg(*[bit_count(bit_or(name)).alias(name) for name in ("listed", "present")])
    )
    category_counts = (
        categorise(mapped_counts, lookups.types)
        .groupBy(*MEMBER_KEY, "category")
        .agg(
            F.sum("listed").alias("sessions_listed"),
            F.sum("present").alias("sessions_attended"),
        )
    )
    attended = col("sessions_attended")
    total_attended = F.sum(attended).over(Window.partitionBy(*MEMBER_KEY))
    return category_counts.withColumns(
        {
            "attendance_rate": attended / col("sessions_listed"),
            "category_share": try_divide(attended, total_attended),
        }
    )


def member_retention(history: DataFrame, run_date: date) -> DataFrame:
    """Compute monthly retention for cohorts defined by first month of attendance.

    The history is first reduced to one row per member and active month, so the number of months
    bounds the size of every window partition.
    """
    past_attendance = filter_attended(history).filter(
        col("session_date") < lit(run_date)
    )
    active_months = past_attendance.select(
        *MEMBER_KEY, truncate_to_month("session_date").alias("month")
    ).distinct()
    cohort_month = F.min("month").over(Window.partitionBy(*MEMBER_KEY))
    activity = (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("club_id", "cohort_month", "month")
        .agg(F.count("*").alias("members"))
    )
    cohorts = activity.groupBy("club_id", "cohort_month").agg(
        map_from_entries(collect_list(struct("month", "members"))).alias("members_in"),
        F.max("month").alias("last_month"),
    )
    club_end = F.max("last_month").over(Window.partitionBy("club_id"))
    month_offsets = sequence(
        lit(0), month_index("club_end") - month_index("cohort_month")
    )
    cohort_periods = cohorts.withColumn("club_end", club_end).withColumn(
        "months_since", explode(month_offsets)
    )
    cohort_size = try_element_at("members_in", "cohort_month")
    month = add_months("cohort_month", "months_since")
    active_members = zeroifnull(try_element_at("members_in", month))
    return cohort_periods.select(
        "club_id",
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        active_members.alias("active_members"),
        (active_members / cohort_size).alias("retention"),
    )


def approx_active_members(history: DataFrame) -> DataFrame:
    """Estimate distinct attending members per month, per year and overall.

    Rows with a null ``club_id`` cover all clubs. The history is scanned once to build a HyperLogLog
    sketch per club and month, and these are merged for longer periods. Clubs share no members, so
    their estimates can be summed.
    """
    monthly_sketches = (
        filter_attended(history)
        .groupBy("club_id", truncate_to_month("session_date").alias("month"))
        .agg(hll_sketch_agg(xxhash64(*MEMBER_KEY), _SKETCH_BITS).alias("sketch"))
    )
    time_spans = array(year_month("month"), date_format("month", "yyyy"), lit("all"))
    club_estimates = (
        monthly_sketches.withColumn("time_span", explode(time_spans))
        .groupBy("club_id", "time_span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))
    )
    group_key = ["club_id", "time_span"]
    grouped = club_estimates.groupingSets([group_key, ["time_span"]], *group_key)
    return grouped.agg(F.sum("estimate").alias("active_members"))
