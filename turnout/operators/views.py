"""Category, date and chart series filters for saved dashboard views."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat,
    count,
    inline,
    lit,
    when,
    zeroifnull,
)

from turnout.cluster.skew import join_lookup
from turnout.functions.dates import month_header
from turnout.functions.display import format_one_decimal, series_label, format_thousands
from turnout.operators.trends import period_totals, filter_sports
from turnout.schemas import OTHER, TABLE_SCHEMAS

PER_VIEW = ("view_id",)


def _category_filter() -> Column:
    """Match the selected categories. Null matches all but ``Other``; an empty list matches none."""
    selected = col("categories")
    category = col("category")
    return when(selected.isNull(), category != OTHER).otherwise(
        array_contains(selected, category)
    )


def _date_range_filter() -> Column:
    """Match sessions in the date range, or all sessions if either bound is null."""
    start = col("start_date")
    end = col("end_date")
    return start.isNull() | end.isNull() | col("session_date").between(start, end)


def build_club_views(
    sessions: DataFrame,
    categories: list[str] | None = None,
    date_range: Sequence[date | None] = (None, None),
    months: int | None = None,
) -> DataFrame:
    """Build one saved view per club with the given filters, using ``club_id`` as the view ID."""
    return (
        sessions.select("club_id")
        .distinct()
        .select(
            col("club_id").alias("view_id"),
            "club_id",
            lit(categories).cast("array<string>").alias("categories"),
            lit(date_range[0]).cast("date").alias("start_date"),
            lit(date_range[1]).cast("date").alias("end_date"),
            lit(None)
            .cast(TABLE_SCHEMAS["saved_views"]["series_picks"].dataType)
            .alias("series_picks"),
            lit(months).cast("int").alias("months_shown"),
        )
    )


def sessions_in_views(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Join categorised sessions to their club's views, one row per session and matching view."""
    filters = views.select("view_id", "club_id", "categories", "start_date", "end_date")
    matched = sessions.join(filters, "club_id").filter(
        _category_filter() & _date_range_filter()
    )
    return matched.select("view_id", *sessions.columns)


def view_kpis(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Compute each view's KPIs as numbers and as formatted text.

    Sessions are pre-aggregated, so each view joins to one row per category and day regardless
    of how many sessions its club has.
    """
    daily_totals = sessions.groupBy("club_id", "category", "session_date").agg(
        count("*").alias("held"), F.sum("attended").alias("attended")
    )
    first_month = month_header(F.min("session_date"))
    last_month = month_header(F.max("session_date"))
    kpis = (
        sessions_in_views(daily_totals, views)
        .groupBy("view_id")
        .agg(
            F.sum("held").alias("held"),
            F.sum("attended").alias("attended"),
            concat(first_month, lit(" – "), last_month).alias("range_text"),
        )
    )
    total_sessions = zeroifnull("held")
    total_attended = zeroifnull("attended")
    avg_attended = col("attended") / col("held")
    return views.join(kpis, "view_id", "left").select(
        "view_id",
        "club_id",
        total_sessions.alias("total_sessions"),
        total_attended.alias("total_attended"),
        avg_attended.alias("avg_attended"),
        format_thousands(total_sessions).alias("sessions_text"),
        format_thousands(total_attended).alias("attended_text"),
        format_one_decimal(avg_attended).alias("avg_text"),
        "range_text",
    )


def view_totals(
    sessions: DataFrame, views: DataFrame, period: str = "month"
) -> DataFrame:
    """Compute period totals per view and series."""
    return period_totals(
        sessions_in_views(sessions, views), [*PER_VIEW, "category"], period
    )


def charted_months(sessions: DataFrame, views: DataFrame) -> DataFrame:
    """Return monthly totals for the series charted in each view.

    If a view selects series for a sport, only those are included; otherwise all of its series are.
    """
    selected_series = (
        views.select("view_id", inline("series_picks"))
        .dropna()
        .groupBy("view_id", "category")
        .agg(collect_set("series_label").alias("picked"))
    )
    monthly_totals = join_lookup(
        view_totals(filter_sports(sessions), views),
        selected_series,
        ["view_id", "category"],
    )
    is_charted = col("picked").isNull() | array_contains("picked", series_label())
    return monthly_totals.filter(is_charted).drop("picked")
