"""Trends and statistics for session attendance.

A *series* is one title on one weekday. Averages are per session held: sessions with zero
attendance are included, and months without sessions have no row. Most reports start from
``series_totals``, which aggregates sessions before the lookup join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    desc,
    inline,
    lit,
    month,
    percentile_approx,
    regr_slope,
    struct,
    trunc,
    when,
    year,
)

from turnout.cluster.skew import join_lookup, with_row_number
from turnout.functions.dates import month_index, truncate_to_month, year_month
from turnout.functions.display import mean_tenths, series_label
from turnout.operators.lookups import categorise
from turnout.schemas import OTHER, SERIES_KEY, SPORTS, TITLE_KEY

_TREND_MONTHS = 12
_ACTIVE_MONTHS = 6
_FLAT_SLOPE_TOLERANCE = 1e-9


def enrich_sessions(sessions: DataFrame, types: DataFrame) -> DataFrame:
    """Add category and calendar columns to each session."""
    return categorise(sessions, types).withColumns(
        {
            "session_year": year("session_date"),
            "session_month": month("session_date"),
            "month_name": date_format("session_date", "MMM"),
            "year_month": year_month("session_date"),
        }
    )


def period_totals(
    sessions: DataFrame, group_cols: Sequence[str] = (), period: str = "month"
) -> DataFrame:
    """Aggregate sessions by ``group_cols``, series and period (``month`` or ``year``)."""
    period_start = trunc("session_date", period).alias(f"{period}_start")
    return sessions.groupBy(*group_cols, *SERIES_KEY, period_start).agg(
        count("*").alias("num_sessions"),
        F.sum("attended").alias("total_attended"),
        F.max("attended").alias("max_attended"),
        F.min("attended").alias("min_attended"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
    )


def series_totals(
    sessions: DataFrame, types: DataFrame, period: str = "month"
) -> DataFrame:
    """Compute ``period_totals`` for each series and add its category."""
    return categorise(period_totals(sessions, period=period), types)


def apply_default_filter(df: DataFrame) -> DataFrame:
    """Apply the dashboard's default filter, which excludes the ``Other`` category."""
    return df.filter(col("category") != OTHER)


def filter_sports(df: DataFrame) -> DataFrame:
    """Filter to the sport categories shown in charts."""
    return df.filter(col("category").isin(*SPORTS))


def mean_attended() -> Column:
    """Return the unrounded mean attendance for an aggregated row."""
    return col("total_attended") / col("num_sessions")


def mean_attended_tenths() -> Column:
    """Return the mean attendance for an aggregated row, as an integer number of tenths."""
    return mean_tenths(col("total_attended"), col("num_sessions"))


def headline_figures(totals: DataFrame) -> DataFrame:
    """Compute each club's session count, total and mean attendance, and date range."""
    return totals.groupBy("club_id").agg(
        F.sum("num_sessions").alias("total_sessions"),
        F.sum("total_attended").alias("total_attended"),
        (F.sum("total_attended") / F.sum("num_sessions")).alias("avg_attended"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def monthly_trend(
    monthly_totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the mean attendance per series and month."""
    return monthly_totals.select(
        *group_cols,
        "club_id",
        year_month("month_start").alias("year_month"),
        "session_name",
        "session_day_of_week",
        "category",
        series_label().alias("series_label"),
        "num_sessions",
        mean_attended().alias("avg_attended"),
    )


def yoy_series(monthly_totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return mean attendance per sport series, year and month for year-over-year charts."""
    return filter_sports(monthly_totals).select(
        *group_cols,
        "club_id",
        "category",
        "session_name",
        "session_day_of_week",
        series_label().alias("series_label"),
        date_format("month_start", "yyyy").alias("session_year"),
        month("month_start").alias("session_month"),
        date_format("month_start", "MMMM").alias("month_name"),
        mean_attended().alias("avg_attended"),
    )


def session_stats(totals: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute all-time statistics per series, ranked within each club by total attendance.

    The ranking window runs over each club's distinct totals, which keeps its partitions small:
    n distinct totals require about n^2/2 attendances.
    """
    partition_cols = (*group_cols, "club_id")
    series_stats = totals.groupBy(*group_cols, *SERIES_KEY, "category").agg(
        F.sum("total_attended").alias("total_attended"),
        F.sum("num_sessions").alias("num_sessions"),
        F.max("max_attended").alias("max_attended"),
        F.min("min_attended").alias("min_attended"),
    )
    tie_counts = series_stats.groupBy(*partition_cols, "total_attended").agg(
        count("*").alias("tied")
    )
    running_count = F.sum("tied").over(
        Window.partitionBy(*partition_cols).orderBy(desc("total_attended"))
    )
    ranks = tie_counts.withColumn(
        "total_rank", (running_count - col("tied") + 1).cast("int")
    )
    return join_lookup(series_stats, ranks, [*partition_cols, "total_attended"]).select(
        *group_cols,
        *SERIES_KEY,
        "category",
        (mean_attended_tenths() / 10).alias("avg_attended"),
        "total_attended",
        "num_sessions",
        "max_attended",
        "min_attended",
        "total_rank",
    )


def recent_sessions(sessions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number all categorised sessions within each club, newest first, for pagination."""
    partition_cols = (*group_cols, "club_id")
    output_cols = (
        "session_name",
        "session_date",
        "session_day_of_week",
        "category",
        "attended",
    )
    order_by = [desc("session_date"), "session_name", desc("attended")]
    numbered = with_row_number(
        sessions.select(*partition_cols, *output_cols),
        partition_cols,
        order_by,
        "row_no",
    )
    return numbered.select(*partition_cols, "row_no", *output_cols)


def filter_domains(totals: DataFrame) -> DataFrame:
    """Return each club's available filter values: categories, years, titles and series."""

    def make_choice(
        choice_type: str, value: Column, per_category: bool = False
    ) -> Column:
        return struct(
            lit(choice_type).alias("choice_type"),
            when(lit(per_category), col("category")).alias("category"),
            value.alias("choice"),
        )

    choice_structs = array(
        make_choice("category", col("category")),
        make_choice("year", date_format("first_date", "yyyy")),
        make_choice("title", col("session_name"), per_category=True),
        make_choice("series", series_label(), per_category=True),
    )
    partition_cols = ("club_id", "choice_type", "category")
    choices = (
        totals.select("club_id", "first_date", "last_date", inline(choice_structs))
        .filter(col("choice").isNotNull())
        .groupBy(*partition_cols, "choice")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return with_row_number(choices, partition_cols, ["choice"], "sort_no").select(
        *partition_cols, "choice", col("sort_no").cast("int"), "first_date", "last_date"
    )


def _lag_months(value_col: str, months: int, partition_cols: Sequence[str]) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if it is missing."""
    window = Window.partitionBy(*partition_cols).orderBy(month_index("month_start"))
    return F.max(value_col).over(window.rangeBetween(-months, -months))


def month_over_month(monthly_totals: DataFrame) -> DataFrame:
    """Compare each series' monthly mean with that of the previous calendar month."""
    monthly_means = monthly_totals.withColumn("current", mean_attended_tenths())
    return monthly_means.withColumn(
        "previous", _lag_months("current", 1, SERIES_KEY)
    ).select(
        "club_id",
        "category",
        "session_name",
        "session_day_of_week",
        "month_start",
        (col("current") / 10).alias("current_avg"),
        (col("previous") / 10).alias("previous_avg"),
        ((col("current") - col("previous")) / 10).alias("delta"),
    )


def combined_series(sessions: DataFrame, report_titles: DataFrame) -> DataFrame:
    """Aggregate titles by ``series_name``, with the means from one month and one year earlier."""
    series_key = ("club_id", "series_name", "session_day_of_week")
    series_lookup = report_titles.select(*TITLE_KEY, "series_name").dropna().distinct()
    daily_totals = (
        join_lookup(sessions, series_lookup, TITLE_KEY, "inner")
        .groupBy(*series_key, "session_date")
        .agg(F.sum("attended").alias("attended"))
    )
    monthly_totals = daily_totals.groupBy(
        *series_key, truncate_to_month("session_date").alias("month_start")
    ).agg(
        count("*").alias("session_dates"),
        F.sum("attended").alias("total_attended"),
        (mean_tenths(F.sum("attended"), count("*")) / 10).alias("current_avg"),
    )
    return monthly_totals.withColumns(
        {
            "previous_avg": _lag_months("current_avg", 1, series_key),
            "prior_avg": _lag_months("current_avg", 12, series_key),
        }
    )


def series_trends(monthly_totals: DataFrame) -> DataFrame:
    """Compute each series' slope over its club's last twelve months and flag active series."""
    latest_months = monthly_totals.groupBy("club_id").agg(
        F.max("month_start").alias("club_end")
    )
    month_offset = month_index("month_start") - month_index("club_end")
    trend_offset = when(month_offset > -_TREND_MONTHS, month_offset)
    series_stats = (
        join_lookup(monthly_totals, latest_months, ["club_id"])
        .groupBy("club_id", "category", "session_name", "session_day_of_week")
        .agg(
            F.max("last_date").alias("last_date"),
            count(trend_offset).cast("int").alias("months_held"),
            regr_slope(mean_attended(), trend_offset).alias("slope"),
            (F.max(month_offset) > -_ACTIVE_MONTHS).alias("is_active"),
        )
    )
    slope = when(F.abs("slope") <= _FLAT_SLOPE_TOLERANCE, 0.0).otherwise(col("slope"))
    return series_stats.withColumn("slope", when(col("months_held") >= 3, slope))


def head_count_quantiles(sessions: DataFrame) -> DataFrame:
    """Compute approximate p25, p50 and p90 attendance per category and month across all clubs.

    Each task shuffles one mergeable sketch per group, with a rank error of at most 0.1%.
    """
    quantiles = percentile_approx("attended", [0.25, 0.5, 0.9], 1000)
    return sessions.groupBy(
        "category", truncate_to_month("session_date").alias("month_start")
    ).agg(
        count("*").alias("num_sessions"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p90"))
        ],
    )
