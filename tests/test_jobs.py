"""Compare every registered job that has an exact result with a SQL or Python reference."""

import pytest
from tests.support.tables import (
    assert_same_rows,
    assert_same_table,
    run_sql,
    tuples,
)
from turnout.queries.registry import JOBS
from turnout.queries.statements import has_statement, load_statement

pytestmark = pytest.mark.parametrize("tables", ["awkward", "small"])


@pytest.mark.parametrize("job", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(result, job, tables, folders):
    assert result.num_rows or tables == "small"
    assert_same_table(result, run_sql(folders[tables], load_statement(job)))


@pytest.mark.parametrize("job", ["dashboard_refresh"])
def test_dashboard_kpis_match_dashboard_tables(result, tables, folders):
    sessions, *output_tables = (
        run_sql(folders[tables], load_statement(name)).to_pandas()
        for name in ("recent_sessions", "monthly_trend", "session_stats", "yoy_summary")
    )
    expected = [
        (
            *(club, len(club_df), club_df.attended.sum(), club_df.attended.mean()),
            *(club_df.session_date.min(), club_df.session_date.max()),
            *((table.club_id == club).sum() for table in output_tables),
        )
        for club, club_df in sessions.groupby("club_id")
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("job", "by_words"),
    [
        ("model_name_suggestions", "suggest_names"),
        ("model_category_suggestions", "suggest_types"),
    ],
)
def test_suggestions_fall_back_to_word_overlap_without_model(
    result, by_words, tables, folders
):
    suggestions = tuples(run_sql(folders[tables], load_statement(by_words)))
    assert_same_rows(result, [(*row[:3], "word_overlap") for row in suggestions])
