"""Tests for the registered jobs on a small synthetic club, against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.support.tables import assert_same_rows, write_tables

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))
JAN_4, FEB_8 = date(2025, 1, 4), date(2025, 2, 8)

POOL = ("2025-01-04 09:00", "Pool")
SECOND_POOL = ("2025-01-04 18:00", "Pool")
SPIN = ("2025-01-07 19:00", "Spin")
TURBO = ("2025-01-07 19:00", "Turbo")
LATER_POOL = ("2025-02-08 09:00", "Pool")
# Sheet ID -> (month, arrival date, session columns, member rows). January's sheet arrives late,
# after February's, and March has no sheet.
SHEETS = {
    1: (JAN, "2025-03-05", [POOL, SPIN], [("Ana", 0, 1), ("Bo", 1, 0), ("Cy", 1, 1)]),
    2: (FEB, "2025-03-01", [POOL, TURBO], [("Ana", 1, 1), ("Bo", 0, 1), ("Di", 0, 0)]),
    3: (
        APR,
        "2025-05-01",
        [POOL, SECOND_POOL, LATER_POOL],
        [("Ana", 0, 1, 1), ("Cy", 1, 0, 0), ("Cy", 1, 1, 1)],
    ),
}
MARKS = {
    ("Pool", "2025-01-04"): {"Ana": 1, "Bo": 1},
    ("Lido", "2025-01-05"): {"Ana": 1, "Bo": 0},
    ("Pool!", "2025-02-01"): {"Ana": 0, "Cy": 1},
    ("Pool", "2025-03-01"): {"Ana": 0, "Bo": 1, "Cy": 1},
    ("Spin", "2025-03-04"): {"Ana": 0, "Cy": 1},
}
HEAD_COUNTS = {
    "Pool": {
        "2024-03-02": 20,
        "2025-01-04": 8,
        "2025-02-01": 10,
        "2025-03-01": 11,
        "2025-03-08": 14,
    },
    "Lido": {"2024-03-02": 4, "2025-02-01": 5},
    "Spin": {"2024-03-05": 6, "2025-03-04": 7},
    "Track": {"2024-06-06": 3},
    "Quiz": {"2025-06-06": 1200},
}
MAPPINGS = [("Pool!", "Lido"), ("Pool!", "Pool"), ("Baths", "Pool!")]
TYPES = [
    ("Pool", "Swim"),
    ("Lido", "Run"),
    ("Lido", "Swim"),
    ("Spin", "Bike"),
    ("SPIN", "Run"),
]
TYPES += [("Track", "Run"), ("Quiz", "NA")]
PICKS = [("Swim", "Pool", "Water"), ("Swim", "Lido", "Water"), ("Bike", "Spin", None)]
VIEWS = [
    (1, 1, ["Swim", "Bike"], FEB, date(2025, 3, 4), [("Swim", "Pool (Saturday)")], 3),
    (2, 1, ["Other"], date(2025, 12, 1), None, None, 3),
    (3, 2, None, None, None, None, None),
]

YOY_CELLS = {
    ("Swim", "Pool (Sat)"): [("8.0", None), ("10.0", None), ("12.5  (-7.5)", "down")],
    ("Swim", "Lido (Sat)"): [("—", None), ("5.0", None), ("—", None)],
    ("Bike", "Spin (Tue)"): [("—", None), ("—", None), ("7.0  (+1.0)", "up")],
}
EXPECTED = {
    "roster_changes": [
        (1, FEB, "Cy", JAN, "left"),
        (1, FEB, "Di", JAN, "joined"),
        (1, APR, "Bo", FEB, "left"),
        (1, APR, "Di", FEB, "left"),
        (1, APR, "Cy", FEB, "returned"),
    ],
    # Incremental runs mark Ana and Cy present and a full refresh marks Bo and Cy, so totals match.
    "refresh_drift": [(1, "Pool", JAN_4, 2, 2, 2)],
    "export_conflicts": [
        (1, "Ana", "Pool", JAN_4, 1, 0, 3, 0, 3, 1),
        (1, "Bo", "Pool", JAN_4, 1, 1, 2, 0, 2, 1),
    ],
    "collapsed_keys": [
        (3, 1, "Ana", "Pool", JAN_4, 1, 2, 0, 1),
        (3, 1, "Cy", "Pool", JAN_4, 2, 2, 1, 2),
        (3, 1, "Cy", "Pool", FEB_8, 2, 1, 0, 1),
    ],
    "retitled_sessions": [(1, datetime(2025, 1, 7, 19), "Spin", "Turbo", 2, 1, False)],
    "incomplete_members": [
        (1, "Bo", 5, 3, JAN_4, MAR, 1, 1),
        (1, "Cy", 5, 3, FEB, date(2025, 3, 4), 0, 2),
    ],
    "member_retention": [
        (1, JAN, 0, 2, 2, 1.0),
        (1, JAN, 1, 2, 0, 0.0),
        (1, JAN, 2, 2, 1, 0.5),
        (1, FEB, 0, 1, 1, 1.0),
        (1, FEB, 1, 1, 1, 1.0),
    ],
    "competing_series": [
        (1, "Pool", "Saturday", "Swim", 3, "Lido", "Sunday", 1, 1, 2, 2.0, 1.5),
        (1, "Lido", "Sunday", "Swim", 1, "Pool", "Saturday", 1, 1, 0, 1.0, None),
        (1, "Spin", "Tuesday", "Bike", 1, *[None] * 7),
    ],
    "lookup_audit": [
        (1, "Pool!", "mapping_conflict"),
        (1, "Lido", "type_conflict"),
        *((1, "Baths", finding) for finding in ("chain", "untyped_target", "unused")),
        *((1, title, "case_clash") for title in ("Spin", "SPIN")),
    ],
    # The club's window is April 2024 to March 2025. Pool's monthly means are 8, 10 and 12.5.
    "series_trends": [
        (1, "Swim", "Pool", "Saturday", date(2025, 3, 8), 3, 2.25, True),
        (1, "Swim", "Lido", "Saturday", FEB, 1, None, True),
        (1, "Bike", "Spin", "Tuesday", date(2025, 3, 4), 1, None, True),
        (1, "Run", "Track", "Thursday", date(2024, 6, 6), 1, None, False),
    ],
    "monthly_roundup": [
        (1, "Swim", "Pool (Sat)", MAR, 12.5, 10.0, 20.0, 2.5, -7.5, False, True, True),
        (1, "Swim", "Lido (Sat)", MAR, None, 5.0, 4.0, None, None, True, False, False),
        (1, "Bike", "Spin (Tue)", MAR, 7.0, None, 6.0, None, 1.0, False, True, False),
    ],
    "combined_series": [
        (1, "Water", "Saturday", date(2024, 3, 1), 1, 24, 24.0, None, None),
        (1, "Water", "Saturday", JAN, 1, 8, 8.0, None, None),
        (1, "Water", "Saturday", FEB, 1, 15, 15.0, 8.0, None),
        (1, "Water", "Saturday", MAR, 2, 25, 12.5, 15.0, 24.0),
    ],
    # Series selections filter only the charts, and a date range with only one bound is ignored.
    "view_kpis": [
        (1, 1, 4, 33, 8.25, "4", "33", "8.2", "Feb 2025 – Mar 2025"),
        (2, 1, 1, 1200, 1200.0, "1", "1,200", "1200.0", "Jun 2025 – Jun 2025"),
        (3, 2, 0, 0, None, "0", "0", None, None),
    ],
    "view_trend_series": [
        (1, 1, "Swim", "Pool (Saturday)", "2025-02", 10.0),
        (1, 1, "Swim", "Pool (Saturday)", "2025-03", 11.0),
        (1, 1, "Bike", "Spin (Tuesday)", "2025-03", 7.0),
    ],
    "view_yoy_series": [
        (
            1,
            1,
            "Swim",
            "Pool",
            "Saturday",
            "Pool (Saturday)",
            "2025",
            2,
            "February",
            10.0,
        ),
        (1, 1, "Swim", "Pool", "Saturday", "Pool (Saturday)", "2025", 3, "March", 11.0),
        (1, 1, "Bike", "Spin", "Tuesday", "Spin (Tuesday)", "2025", 3, "March", 7.0),
    ],
    "view_session_stats": [
        (1, 1, "Pool", "Saturday", "Swim", 10.5, 21, 2, 11, 10, 1),
        (1, 1, "Spin", "Tuesday", "Bike", 7.0, 7, 1, 7, 7, 2),
        (1, 1, "Lido", "Saturday", "Swim", 5.0, 5, 1, 5, 5, 3),
        (2, 1, "Quiz", "Friday", "Other", 1200.0, 1200, 1, 1200, 1200, 1),
    ],
    "view_sessions": [
        (1, 1, 1, "Spin", date(2025, 3, 4), "Tuesday", "Bike", 7),
        (1, 1, 2, "Pool", MAR, "Saturday", "Swim", 11),
        (1, 1, 3, "Lido", FEB, "Saturday", "Swim", 5),
        (1, 1, 4, "Pool", FEB, "Saturday", "Swim", 10),
        (2, 1, 1, "Quiz", date(2025, 6, 6), "Friday", "Other", 1200),
    ],
    "view_yoy_cells": [
        (view_id, 1, *series, month.month, f"{month:%b %Y}", *cell)
        for view_id in (1, 2)
        for series, cells in YOY_CELLS.items()
        for month, cell in zip((JAN, FEB, MAR), cells)
    ],
}


def _date_and_weekday(day):
    return date.fromisoformat(day), f"{date.fromisoformat(day):%A}"


def _make_cell_rows(sheet_id, columns, members):
    start_times, titles = zip(*columns)
    return [
        (sheet_id, row_idx, col_idx, "text", str(value))
        for row_idx, row in enumerate(
            [("Name", *start_times), (None, *titles), *members]
        )
        for col_idx, value in enumerate(row)
        if value
    ]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("worked"),
        sheets=[
            (n, 1, sheet[0], datetime.fromisoformat(sheet[1]))
            for n, sheet in SHEETS.items()
        ],
        sheet_cells=[
            cell
            for n, sheet in SHEETS.items()
            for cell in _make_cell_rows(n, *sheet[2:])
        ],
        attendance=[
            (1, member, title, *_date_and_weekday(day), mark)
            for (title, day), marks in MARKS.items()
            for member, mark in marks.items()
        ],
        session_counts=[
            (1, title, *_date_and_weekday(day), count)
            for title, counts in HEAD_COUNTS.items()
            for day, count in counts.items()
        ],
        name_mappings=[(n, 1, *row) for n, row in enumerate(MAPPINGS)],
        session_types=[(n, 1, *row) for n, row in enumerate(TYPES)],
        report_titles=[(1, *row) for row in PICKS],
        saved_views=VIEWS,
    )
    return {"worked": folder}


@pytest.mark.parametrize("tables", ["worked"])
@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(result, job):
    assert_same_rows(result, EXPECTED[job])
