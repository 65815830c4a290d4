"""Rounding and display formatting for reports.

Means are rounded before they are compared. They are stored as integer tenths, so that a difference
is exact and never shows as -0.0 or 1.7000000000000002.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    replace,
    rint,
    when,
)

NO_SESSION = "—"


def mean_tenths(total: Column, count: Column) -> Column:
    """Return the mean in integer tenths, rounding half to even: 12.25 gives 122."""
    return rint(total / count * 10).cast("long")


def format_one_decimal(number: Column) -> Column:
    """Format a number to one decimal place, rounding half to even, without thousands separators."""
    return replace(format_number(number, 1), lit(","))


def format_thousands(number: Column) -> Column:
    """Format an integer with thousands separators, e.g. ``1,234``."""
    return format_number(number, 0)


def change_direction(change: Column) -> Column:
    """Classify a change as ``up``, ``down`` or ``flat``; return null if the change is null."""
    return when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")


def comparison_cell(current_tenths: Column, prior_tenths: Column) -> Column:
    """Format a cell as ``12.2  (+1.7)``, ``12.2`` (no prior mean) or a dash (no current mean)."""
    change = current_tenths - prior_tenths
    change_prefix = when(change > 0, "  (+").otherwise("  (")
    change_text = concat(change_prefix, format_one_decimal(change / 10), lit(")"))
    cell = concat(
        format_one_decimal(current_tenths / 10), coalesce(change_text, lit(""))
    )
    return coalesce(cell, lit(NO_SESSION))


def series_label(short: bool = False) -> Column:
    """Format a row's title and weekday as ``Title (Saturday)``, or ``Title (Sat)`` if ``short``."""
    weekday = col("session_day_of_week")
    weekday_label = weekday.substr(1, 3) if short else weekday
    return concat("session_name", lit(" ("), weekday_label, lit(")"))
