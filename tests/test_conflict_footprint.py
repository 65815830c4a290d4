"""Tests that conflict detection avoids shuffling individual marks. All data is synthetic."""

from datetime import date, datetime

from tests.support.shuffles import shuffled_rows
from tests.support.tables import assert_same_rows, frame, tuples
from turnout import schemas
from turnout.operators import export_audits, reshape


def test_conflict_detection_shuffles_marks_grouped_by_member(spark):
    days = [date(2025, 1, day) for day in range(1, 32)]
    names = [f"M{n}" for n in range(20)]
    sheets = [
        (month, 1, date(2025, month, 1), datetime(2025, 3, 1)) for month in (1, 2)
    ]
    headers = [("Name", *map(str, days)), (None, *["Pool"] * len(days))]
    wide_rows = [
        (sheet_id, row_idx, *cells)
        for sheet_id, mark in ((1, "1"), (2, None))
        for row_idx, cells in enumerate(
            [*headers, *((name, *[mark] * len(days)) for name in names)]
        )
    ]
    columns = [f"c{i}" for i in range(1 + len(days))]
    schema = ", ".join(
        ["sheet_id long, row_idx int", *(f"{name} string" for name in columns)]
    )
    rows_df = reshape.rows_from_wide(frame(spark, schema, wide_rows), columns)
    members_df = reshape.extract_member_rows(
        frame(spark, schemas.SHEETS, sheets), rows_df
    )
    with shuffled_rows(spark) as shuffle_counts:
        conflicts = tuples(export_audits.export_conflicts(members_df, days[-1]))
    assert 0 < max(shuffle_counts) <= len(wide_rows)
    expected = [
        (1, name, "Pool", day, 1, 1, 2, 0, 2, 1) for name in names for day in days[:-1]
    ]
    assert_same_rows(conflicts, expected)
