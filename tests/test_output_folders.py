"""Test the output files of registered jobs and reruns against the same output folder."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.tables import assert_same_rows, tuples
from turnout.queries.inputs import RUN_DATE_SETTING, RUN_DATE_VARIABLE, InputTables
from turnout.queries.registry import JOBS
from turnout.session import TUNING_SETTINGS


@pytest.fixture
def run(spark, folders, tmp_path):
    return lambda job: JOBS[job](spark, folders["awkward"], str(tmp_path))


@pytest.mark.parametrize(
    "job", ["merge_existing", "curate_types", "rewrite_session_types"]
)
def test_rerun_is_idempotent(run, job):
    first_result = tuples(run(job).drop("origin"))
    assert_same_rows(run(job).drop("origin"), first_result)


@pytest.mark.parametrize(
    ("job", "report", "reasons"),
    [
        (
            "tidy_export",
            "unusable_sheets",
            ["no_name_column", "no_sessions", "no_sessions"],
        ),
    ],
)
def test_unusable_exports_are_reported_with_their_reason(
    run, tmp_path, job, report, reasons
):
    run(job)
    assert (
        sorted(pq.read_table(tmp_path / "reports" / report)["reason"].to_pylist())
        == reasons
    )


def test_all_violations_are_quarantined_as_of_configured_run_date(
    run, settings, tmp_path
):
    settings({RUN_DATE_SETTING: "2000-01-01"})
    checks = run("quality_checks").toArrow().to_pandas()
    quarantined = pq.read_table(tmp_path / "reports/offending_rows").to_pandas()
    assert quarantined.copies.sum() == checks.violations.sum()
    future_checks = checks[checks.rule_name == "future_date"]
    assert list(future_checks.violations) == list(future_checks.checked_rows)


def test_job_preserves_session_config_and_defaults_run_date_to_today(
    spark, folders, monkeypatch
):
    monkeypatch.delenv(RUN_DATE_VARIABLE, raising=False)
    session = spark.newSession()
    for name in TUNING_SETTINGS:
        session.conf.unset(name)
    conf_before = session.conf.getAll
    JOBS["recent_sessions"](session, folders["awkward"]).collect()
    assert session.conf.getAll == conf_before
    assert InputTables(session, folders["awkward"]).run_date == date.today()
