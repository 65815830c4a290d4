"""Jobs on session head counts: the dashboard, its saved views and the monthly report."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import trends, views, yoy
from turnout.plans import dashboard
from turnout.queries.inputs import InputTables, resolve_output_folder


def _default_filtered_totals(
    spark: SparkSession, sf_dir: str, period: str = "month"
) -> DataFrame:
    return trends.apply_default_filter(InputTables(spark, sf_dir).series_totals(period))


def _selected_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    inputs = InputTables(spark, sf_dir)
    return yoy.series_of_picks(
        inputs["session_counts"], inputs.types(), inputs["report_titles"]
    )


def enrich_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add category and calendar columns to each session."""
    inputs = InputTables(spark, sf_dir)
    return trends.enrich_sessions(inputs["session_counts"], inputs.types())


def filter_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each club's filter options and their date ranges."""
    return trends.filter_domains(InputTables(spark, sf_dir).series_totals("year"))


def monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean attendance by title, weekday and month."""
    return trends.monthly_trend(_default_filtered_totals(spark, sf_dir))


def yoy_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each series' mean attendance by year and calendar month."""
    return trends.yoy_series(_default_filtered_totals(spark, sf_dir))


def session_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all-time statistics by title and weekday, ranked by total attendance."""
    return trends.session_stats(_default_filtered_totals(spark, sf_dir, "year"))


def recent_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the default filter and number each club's sessions newest first for pagination."""
    return trends.recent_sessions(
        trends.apply_default_filter(InputTables(spark, sf_dir).sessions())
    )


def month_over_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each series' monthly mean with the previous calendar month."""
    return trends.month_over_month(_default_filtered_totals(spark, sf_dir))


def series_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each series has grown or declined over the last year, or has stopped."""
    return trends.series_trends(_default_filtered_totals(spark, sf_dir))


def combined_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine several titles into one series and compare it with the previous month and year."""
    inputs = InputTables(spark, sf_dir)
    return trends.combined_series(inputs["session_counts"], inputs["report_titles"])


def approx_head_count_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate head count quantiles by category and month across all clubs."""
    return trends.head_count_quantiles(InputTables(spark, sf_dir).sessions())


def yoy_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each selected series' means for the last six months with the previous year."""
    return yoy.yoy_summary(_selected_series(spark, sf_dir))


def monthly_roundup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the metrics for each club's monthly update."""
    return yoy.monthly_roundup(_selected_series(spark, sf_dir))


def yoy_report(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    months: int = yoy.DEFAULT_WINDOW,
) -> DataFrame:
    """Write and return each club's monthly report matrix, covering 3 to 12 months."""
    inputs = InputTables(spark, sf_dir)
    tables = inputs["session_counts"], inputs.types(), inputs["report_titles"]
    return dashboard.write_yoy_report(
        *tables, resolve_output_folder(spark, output_dir), months
    )


def dashboard_refresh(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all dashboard tables and return each club's KPIs."""
    inputs = InputTables(spark, sf_dir)
    tables = inputs["session_counts"], inputs.types(), inputs["report_titles"]
    return dashboard.refresh_dashboard(
        *tables, resolve_output_folder(spark, output_dir)
    )


def publish_view_dashboards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all dashboard tables for each saved view and return a profile of their contents."""
    inputs = InputTables(spark, sf_dir)
    tables = inputs["session_counts"], inputs.types(), inputs["report_titles"]
    return dashboard.publish_views(
        *tables, inputs["saved_views"], resolve_output_folder(spark, output_dir)
    )


def view_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved view's KPIs as numeric values and display text."""
    inputs = InputTables(spark, sf_dir)
    return views.view_kpis(inputs.sessions(), inputs["saved_views"])


def view_trend_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly trend chart series for each saved view."""
    inputs = InputTables(spark, sf_dir)
    monthly_totals = views.charted_months(inputs.sessions(), inputs["saved_views"])
    return trends.monthly_trend(monthly_totals, views.PER_VIEW).select(
        "view_id", "club_id", "category", "series_label", "year_month", "avg_attended"
    )


def view_yoy_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the year-over-year chart series for each saved view."""
    inputs = InputTables(spark, sf_dir)
    monthly_totals = views.charted_months(inputs.sessions(), inputs["saved_views"])
    return trends.yoy_series(monthly_totals, views.PER_VIEW)


def view_session_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ranked session statistics for each saved view."""
    inputs = InputTables(spark, sf_dir)
    yearly_totals = views.view_totals(inputs.sessions(), inputs["saved_views"], "year")
    return trends.session_stats(yearly_totals, views.PER_VIEW)


def view_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sessions in each saved view, numbered newest first for pagination."""
    inputs = InputTables(spark, sf_dir)
    filtered_sessions = views.sessions_in_views(
        inputs.sessions(), inputs["saved_views"]
    )
    return trends.recent_sessions(filtered_sessions, views.PER_VIEW)


def view_yoy_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the year-over-year table cells for each saved view's reporting window."""
    return yoy.view_yoy_cells(
        _selected_series(spark, sf_dir), InputTables(spark, sf_dir)["saved_views"]
    )
