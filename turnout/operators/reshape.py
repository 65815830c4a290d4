"""Unpivot wide exports into one row per member and session.

An export has session start times in row 0, their titles in row 1 and a member in each further
row. Workbooks and cell grids both become *sheet rows*: ``sheet_id``, ``row_idx`` and the maps
``values`` and ``types`` from column index to cell. Row size is bounded by the spreadsheet width
limit (16,384 columns); long sheets are partitioned across tasks in bands of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    exists,
    explode,
    floor,
    get,
    inline_outer,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    pmod,
    sort_array,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
)

from turnout.cluster.skew import repartition_full_parallelism, estimate_num_partitions
from turnout.functions.cells import (
    NAME_HEADER,
    clean_title,
    is_footer,
    mark_value,
    session_start,
)
from turnout.functions.dates import weekday_name

HEADER_ROWS = 2
NO_SESSIONS = "no_sessions"
_ROWS_PER_BAND = 32
_BANDS = 4096
# A cell takes 2-3 bytes in Parquet, about 100 as its own row and about 40 within a sheet row.
_CELL_BYTES_PER_TASK = 1 << 20
_ROW_BYTES_PER_TASK = 4 << 20


def rows_from_cells(cells: DataFrame) -> DataFrame:
    """Build sheet rows from a table with one row per cell."""

    def collect_column_map(field: str) -> Column:
        return map_from_entries(collect_list(struct("col_idx", field)))

    # Repartition first: map-side aggregation would sort and spill all the cells of an input split.
    row_key = ("sheet_id", "row_idx")
    repartitioned = cells.repartition(
        estimate_num_partitions(cells, _CELL_BYTES_PER_TASK), *row_key
    )
    return repartitioned.groupBy(*row_key).agg(
        collect_column_map("cell_value").alias("values"),
        collect_column_map("cell_type").alias("types"),
    )


def rows_from_wide(wide_df: DataFrame, cell_columns: Sequence[str]) -> DataFrame:
    """Build sheet rows from a table with ``sheet_id``, ``row_idx`` and a text column per cell."""
    positions = lit(list(range(len(cell_columns))))
    values = map_from_arrays(positions, array(*cell_columns))
    types = transform_values(values, lambda _position, _value: lit("text"))
    return wide_df.select(
        "sheet_id", "row_idx", values.alias("values"), types.alias("types")
    )


def _header_cells(row_idx: int) -> Column:
    matching_rows = collect_list(when(col("row_idx") == row_idx, col("values")))
    return coalesce(get(matching_rows, 0), create_map().cast("map<int, string>"))


def _session_struct(col_idx: Column, starts_at: Column, title: Column) -> Column:
    return struct(
        clean_title(title).alias("session_name"),
        starts_at.cast("date").alias("session_date"),
        col_idx.alias("col_idx"),
        starts_at.alias("starts_at"),
    )


def _aggregate_layouts(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each sheet's ``name_col`` and ``sessions`` array, sorted by title, date and column."""
    headers = rows.groupBy("sheet_id").agg(
        _header_cells(0).alias("headings"),
        _header_cells(1).alias("titles"),
        *aggregates,
    )
    name_headings = map_filter("headings", lambda _, heading: heading == NAME_HEADER)
    start_times = transform_values(
        "headings", lambda _, heading: session_start(heading)
    )
    columns = map_values(map_zip_with(start_times, "titles", _session_struct))
    sessions = F.filter(columns, lambda column: column["starts_at"].isNotNull())
    return headers.withColumns(
        {
            "name_col": array_min(map_keys(name_headings)),
            "sessions": sort_array(sessions),
        }
    ).drop("headings", "titles")


def parse_sheet_layouts(rows: DataFrame) -> DataFrame:
    """Parse each sheet's ``name_col`` and ``sessions`` from its two header rows."""
    return _aggregate_layouts(rows.filter(col("row_idx") < HEADER_ROWS))


def header_status() -> Column:
    """Validate row 0 of a sheet, returning ``no_sessions``, ``no_name_column`` or ``ok``."""
    headings = array_compact(map_values("values"))
    has_sessions = exists(headings, lambda heading: session_start(heading).isNotNull())
    return (
        when(~has_sessions, NO_SESSIONS)
        .when(~array_contains(headings, NAME_HEADER), "no_name_column")
        .otherwise("ok")
    )


def unusable_sheets(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the sheets that lack a session column or a name column, with the ``reason``."""
    statuses = rows.filter("row_idx = 0").select(
        "sheet_id", header_status().alias("reason")
    )
    validated = sheets.join(statuses, "sheet_id", "left").fillna(
        {"reason": NO_SESSIONS}
    )
    return validated.filter("reason <> 'ok'")


def _explode_sessions(df: DataFrame) -> DataFrame:
    """Explode ``sessions`` into one row per entry, with its fields and its weekday."""
    # An inner explode makes Spark compute the whole array again just to test it for emptiness.
    exploded = df.select("*", inline_outer("sessions")).filter("col_idx is not null")
    return exploded.withColumn(
        "session_day_of_week", weekday_name("session_date")
    ).drop("sessions")


def extract_session_columns(rows: DataFrame) -> DataFrame:
    """Return one row per session column of each sheet."""
    return _explode_sessions(parse_sheet_layouts(rows)).select(
        "sheet_id",
        "col_idx",
        "starts_at",
        "session_date",
        "session_day_of_week",
        "session_name",
    )


def extract_member_rows(
    sheets: DataFrame, rows: DataFrame, **sheet_exprs: Column
) -> DataFrame:
    """Return the sheet rows that contain a member.

    Each row is enriched with ``member_name``, its sheet's ``sessions`` and the columns of
    ``sheets``. ``is_repeat`` flags names that also appear in an earlier row of the sheet, and
    ``leftmost`` holds the first of the ``sessions`` for each title and date. ``sheet_exprs`` adds
    or replaces columns in the given order, evaluating each once per sheet rather than per member.
    """
    band = pmod(floor(col("row_idx") / _ROWS_PER_BAND), lit(_BANDS))
    # Filter null keys up front so both uses of the rows get the same plan and share one shuffle.
    valid_rows = rows.filter(col("sheet_id").isNotNull() & col("row_idx").isNotNull())
    num_partitions = estimate_num_partitions(rows, _ROW_BYTES_PER_TASK)
    banded = repartition_full_parallelism(
        valid_rows.withColumn("band", zeroifnull(band)),
        ["sheet_id", "band"],
        num_partitions,
    )
    layouts = _aggregate_layouts(banded, collect_set("band").alias("bands")).join(
        sheets, "sheet_id"
    )
    leftmost = F.filter(
        "sessions", lambda session, i: ~_has_duplicate_at(session, i - 1)
    )
    for col_name, expr in (("leftmost", leftmost), *sheet_exprs.items()):
        layouts = layouts.withColumn(col_name, expr)
    layout_per_band = layouts.withColumn("band", explode("bands")).drop("bands")

    member_name = when(
        col("row_idx") >= HEADER_ROWS, try_element_at("values", "name_col")
    )
    joined = banded.join(layout_per_band.hint("merge"), ["sheet_id", "band"])
    members = joined.withColumn("member_name", member_name).filter(
        ~is_footer(col("member_name"))
    )

    # Shuffle only the names to detect duplicates; the wide rows stay partitioned by band.
    first_row_idx = F.min("row_idx").over(Window.partitionBy("sheet_id", "member_name"))
    name_positions = members.select(
        "sheet_id", "band", "row_idx", first_row_idx.alias("top_row")
    )
    duplicates = name_positions.filter("row_idx > top_row").groupBy("sheet_id", "band")
    duplicates = duplicates.agg(collect_set("row_idx").alias("repeats"))
    with_duplicates = members.join(
        duplicates.hint("merge"), ["sheet_id", "band"], "left"
    )
    is_duplicate = array_contains("repeats", col("row_idx")).eqNullSafe(True)
    return with_duplicates.withColumn("is_repeat", is_duplicate).drop(
        "band", "name_col", "repeats"
    )


def _has_duplicate_at(session: Column, index: Column) -> Column:
    """Check whether ``sessions[index]`` has the same date and title as ``session``."""
    other = get("sessions", index)
    same_day = session["session_date"].eqNullSafe(other["session_date"])
    return same_day & (session["session_name"] == other["session_name"])


def same_day_sessions() -> Column:
    """Filter a member row's ``sessions`` to those that share a title and date with another."""
    return F.filter(
        "sessions",
        lambda session, i: _has_duplicate_at(session, i - 1)
        | _has_duplicate_at(session, i + 1),
    )


def deduplicate_member_rows(members: DataFrame) -> DataFrame:
    """Keep each sheet's first row per name and its leftmost column per title and date.

    Unpivoting the result gives each key once per sheet, without shuffling individual cells.
    """
    return members.filter("not is_repeat").withColumn("sessions", col("leftmost"))


def to_bundles(members: DataFrame) -> DataFrame:
    """Bundle each member row into ``session_name``, ``session_date`` and ``attended`` arrays."""
    marks = transform(
        "sessions.col_idx",
        lambda col_idx: mark_value(try_element_at("values", col_idx)),
    )
    sessions = {
        name: col("sessions")[name] for name in ("session_name", "session_date")
    }
    return members.withColumns(sessions | {"attended": marks}).drop(
        "sessions", "leftmost"
    )


def unpivot(members: DataFrame) -> DataFrame:
    """Return one row per member row and session column, with ``attended`` 0 for missing marks."""
    marks = transform_values("values", lambda _, value: mark_value(value))
    attended = coalesce(try_element_at("marks", "col_idx"), lit(0))
    member_sessions = _explode_sessions(members.withColumn("marks", marks))
    return member_sessions.withColumn("attended", attended).drop("marks")


def tidy(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Convert exports to long format, with the columns of ``sheets`` and each cell's position."""
    return unpivot(extract_member_rows(sheets, rows)).select(
        *sheets.columns,
        "row_idx",
        "col_idx",
        "member_name",
        "session_name",
        "session_date",
        "session_day_of_week",
        "attended",
    )
