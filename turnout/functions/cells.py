"""Parsers for export cells: session headers, titles, member names and attendance marks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    rpad,
    rtrim,
    substring_index,
    when,
)

from turnout.functions.text import trim_whitespace

# Fixed strings in an export: the member column header and the footer prefix.
NAME_HEADER = "Name"
FOOTER_PREFIX = "*Attendance"
# Placeholder for a session column with no title.
MISSING_TITLE = "nan"

# An ISO date with an optional time. Exports append ".1", ".2" to duplicate headers.
_SESSION_HEADER_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)?)(?:\.\d+)?\z"
)
# Captures the sign, integer part, fractional part and exponent of a decimal number.
_NUMBER_PATTERN = r"\A *([+-]?)(?=\.?\d)(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))? *\z"
# A number that can be truncated just by dropping its fractional part.
_PLAIN_NUMBER_PATTERN = r"\A-?\d{1,18}(?:\.\d*+)?\z"
_LONG_DIGITS = 19


def session_start(header: Column) -> Column:
    """Parse the start time from a column header, or return null if it is not a session header."""
    timestamp_str = regexp_extract(header, _SESSION_HEADER_PATTERN, 1)
    return nullif(timestamp_str, lit("")).try_cast("timestamp_ntz")


def clean_title(title: Column) -> Column:
    """Strip surrounding whitespace and trailing footnote asterisks from a title."""
    stripped = rtrim(trim_whitespace(title), lit("*"))
    return coalesce(trim_whitespace(stripped), lit(MISSING_TITLE))


def is_footer(name: Column) -> Column:
    """Return whether a cell in the name column contains the footer rather than a member name."""
    return name.startswith(FOOTER_PREFIX)


def mark_value(mark: Column) -> Column:
    """Parse a mark as a long, truncating toward zero. Return 0 if it is non-numeric or overflows.

    Truncation is done on the string because a double would round 0.99999999999999999 to 1.
    """
    sign, integer, fraction, exponent = (
        regexp_extract(mark, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    shift = when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    int_length = length(digits) - length(fraction) + shift
    truncated = concat(sign, rpad(digits, int_length.try_cast("int"), "0")).try_cast(
        "long"
    )
    value = (
        when(mark.isNull(), 0)
        .when(mark == "1", 1)
        .when(
            mark.rlike(_PLAIN_NUMBER_PATTERN),
            substring_index(mark, ".", 1).try_cast("long"),
        )
        .when(
            mark.rlike(_NUMBER_PATTERN) & int_length.between(1, _LONG_DIGITS), truncated
        )
    )
    return coalesce(value, lit(0))
