"""Write the tables for the dashboard and the monthly report."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from turnout.cluster.parallel import run_together
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import semi_join
from turnout.operators import trends, views, yoy
from turnout.operators.lookups import categorise
from turnout.sources.tables import write_table

_VIEW_METRICS = {
    "sessions": (
        "count(*) as session_rows",
        "sum(attended) as total_attended",
        "min(session_date) as first_date",
        "max(session_date) as last_date",
    ),
    "monthly": ("count(*) as monthly_rows", "max(avg_attended) as peak_avg"),
    "cells": ("count(*) as cell_rows",),
    "statistics": ("count(*) as stats_rows", "sum(total_attended) as stats_attended"),
    "years": ("count(distinct session_year) as years_shown",),
}


def refresh_dashboard(
    sessions: DataFrame, types: DataFrame, report_titles: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite all dashboard tables in ``output_dir``.

    Returns each club's KPIs and its row counts in the main tables.
    """
    monthly_totals = materialise(
        trends.apply_default_filter(trends.series_totals(sessions, types))
    )
    filtered_sessions = trends.apply_default_filter(categorise(sessions, types))
    selected_series = yoy.picked_series(monthly_totals, report_titles)
    kpis, trend, stats, yoy_summary, *_ = run_together(
        sessions.sparkSession,
        lambda: write_table(
            trends.headline_figures(monthly_totals), f"{output_dir}/headline_figures"
        ),
        lambda: write_table(
            trends.monthly_trend(monthly_totals), f"{output_dir}/monthly_trend"
        ),
        lambda: write_table(
            trends.session_stats(monthly_totals), f"{output_dir}/session_stats"
        ),
        lambda: write_table(
            yoy.yoy_summary(selected_series), f"{output_dir}/yoy_summary"
        ),
        lambda: write_table(
            trends.yoy_series(monthly_totals), f"{output_dir}/yoy_series"
        ),
        lambda: write_table(
            trends.recent_sessions(filtered_sessions), f"{output_dir}/recent_sessions"
        ),
    )
    for count_col, table in (
        ("trend_rows", trend),
        ("stats_rows", stats),
        ("yoy_rows", yoy_summary),
    ):
        row_counts = table.groupBy("club_id").agg(count("*").alias(count_col))
        kpis = kpis.join(row_counts, "club_id", "left").fillna({count_col: 0})
    return kpis


def write_yoy_report(
    sessions: DataFrame,
    types: DataFrame,
    report_titles: DataFrame,
    output_dir: str,
    months: int = yoy.DEFAULT_WINDOW,
) -> DataFrame:
    """Write and return each club's year-over-year matrix for 3 to 12 months, in row order."""
    matrix = yoy.yoy_matrix(yoy.series_of_picks(sessions, types, report_titles), months)
    return write_table(matrix.orderBy("club_id", "row_no"), f"{output_dir}/yoy_report")


def publish_views(
    sessions: DataFrame,
    types: DataFrame,
    report_titles: DataFrame,
    saved_views: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Overwrite the six dashboard tables for ``saved_views`` and return output metrics per view."""
    categorised = materialise(categorise(sessions, types))
    view_sessions = views.sessions_in_views(categorised, saved_views)
    chart_totals = materialise(views.charted_months(categorised, saved_views))
    kpis = write_table(
        views.view_kpis(categorised, saved_views), f"{output_dir}/headline"
    )
    non_empty_views = semi_join(
        saved_views, kpis.filter("total_sessions > 0"), views.PER_VIEW
    )
    yearly_totals = views.view_totals(
        categorised.filter("session_name is not null"), saved_views, "year"
    )
    tables = {
        "sessions": trends.recent_sessions(view_sessions, views.PER_VIEW),
        "monthly": trends.monthly_trend(chart_totals, views.PER_VIEW),
        "cells": yoy.view_yoy_cells(
            yoy.series_of_picks(sessions, types, report_titles), non_empty_views
        ),
        "statistics": trends.session_stats(yearly_totals, views.PER_VIEW),
        "years": trends.yoy_series(chart_totals, views.PER_VIEW),
    }
    tables["sessions"] = tables["sessions"].orderBy("view_id", "row_no")
    write_jobs = (
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    view_metrics = kpis.select("view_id", "club_id")
    for name, written_table in zip(
        tables, run_together(sessions.sparkSession, *write_jobs)
    ):
        table_metrics = written_table.groupBy("view_id").agg(
            *map(expr, _VIEW_METRICS[name])
        )
        view_metrics = view_metrics.join(table_metrics, "view_id", "left")
    count_cols = [name for name, dtype in view_metrics.dtypes if dtype == "bigint"]
    return view_metrics.fillna(0, count_cols).select(
        *view_metrics.drop("peak_avg").columns, "peak_avg"
    )
