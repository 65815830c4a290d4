"""Test the monthly report and dashboard against hand-calculated values."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.tables import frame, tuples
from turnout.plans.dashboard import refresh_dashboard, write_yoy_report
from turnout.schemas import SESSIONS, TYPES

HEAD_COUNTS = {
    "Pool": {
        **{
            "2023-12-02": 9,
            "2024-01-06": 10,
            "2024-01-13": 11,
            "2024-11-04": 7,
            "2024-12-07": 9,
        },
        **{"2025-01-04": 12, "2025-01-11": 12, "2025-01-18": 12, "2025-01-25": 13},
    },
    "Spin": {"2023-11-07": 14, "2024-11-05": 12, "2024-01-04": 5},
    "Quiz": {"2025-06-06": 40},
}


@pytest.fixture
def sessions(spark):
    rows = [
        (1, title, date.fromisoformat(day), f"{date.fromisoformat(day):%A}", count)
        for title, counts in HEAD_COUNTS.items()
        for day, count in counts.items()
    ]
    return frame(spark, SESSIONS, rows)


@pytest.fixture
def types(spark):
    return frame(
        spark, TYPES, [(1, "Pool", "Swim"), (1, "Spin", "Bike"), (1, "Quiz", "NA")]
    )


def test_three_month_yoy_report_writes_expected_rows_in_order(
    sessions, types, tmp_path
):
    write_yoy_report(sessions, types, types, str(tmp_path), months=3)
    assert tuples(pq.read_table(tmp_path / "yoy_report")) == [
        (1, 0, "Session", "Nov 2024", "Dec 2024", "Jan 2025"),
        (1, 1, "── Swim ──", "", "", ""),
        (1, 2, "Pool (Mon)", "7.0", "—", "—"),
        (1, 3, "Pool (Sat)", "—", "9.0  (0.0)", "12.2  (+1.7)"),
        (1, 4, "── Bike ──", "", "", ""),
        (1, 5, "Spin (Tue)", "12.0  (-2.0)", "—", "—"),
    ]


@pytest.mark.parametrize("months", [2, 13])
def test_yoy_report_rejects_out_of_range_window(sessions, types, tmp_path, months):
    with pytest.raises(ValueError, match="3 to 12"):
        write_yoy_report(sessions, types, types, str(tmp_path), months)


def test_second_refresh_overwrites_dashboard_tables(sessions, types, tmp_path):
    refresh_dashboard(sessions, types, types, str(tmp_path))
    kpis = refresh_dashboard(
        sessions.filter("session_name <> 'Pool'"), types, types, str(tmp_path)
    )
    assert tuples(kpis) == [
        (1, 3, 31, 31 / 3, date(2023, 11, 7), date(2024, 11, 5), 3, 2, 6)
    ]
    assert {
        table.name: pq.read_table(table).num_rows for table in tmp_path.iterdir()
    } == {
        "headline_figures": 1,
        "monthly_trend": 3,
        "yoy_series": 3,
        "yoy_summary": 6,
        "session_stats": 2,
        "recent_sessions": 3,
    }
