"""Date column expressions. A month is always represented by its first day."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    floor,
    lit,
    month,
    shiftright,
    split,
    trunc,
    unix_date,
    weekday,
    year,
)

_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def weekday_name(day: Column | str) -> Column:
    """Look up the full English weekday name, as date formatting is slow on member-level rows."""
    return split(lit(_WEEKDAYS), " ")[weekday(day)]


def truncate_to_month(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def year_month(day: Column | str) -> Column:
    """Format the month as a sortable string, such as ``2025-01``."""
    return date_format(day, "yyyy-MM")


def month_header(day: Column | str) -> Column:
    """Format the month as a header, such as ``Jan 2025``."""
    return date_format(day, "MMM yyyy")


def day_block(day: Column | str) -> Column:
    """Return the index of the 64-day block containing the date."""
    return shiftright(unix_date(day), 6)


def day_bit(day: Column | str) -> Column:
    """Return a single-bit mask for the date's position in its ``day_block``.

    Aggregating with ``bit_or`` builds a bitmap of a block's distinct days, and ``bit_count`` counts
    them. For weekly sessions this gives exact counts while shuffling one ninth as many rows.
    """
    return call_function(
        "shiftleft", lit(1).cast("long"), unix_date(day).bitwiseAND(63)
    )


def _week_index(day: Column | str) -> Column:
    # The Unix epoch is a Thursday, so offset by three days to start weeks on Monday.
    return floor((unix_date(day) + 3) / 7).cast("int")


def week_block(day: Column | str) -> Column:
    """Return the index of the 64-week block containing the date. Weeks run Monday to Sunday."""
    return shiftright(_week_index(day), 6)


def week_bit(day: Column | str) -> Column:
    """Return a single-bit mask for the position of the date's week in its ``week_block``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), _week_index(day).bitwiseAND(63)
    )
