"""End-to-end tests of successive CLI runs against one workspace."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support.tables import arrow_table, frame, tuples
from tests.support.workbook_writer import build_export
from turnout.cli import EXIT_CLUBS_REJECTED, main
from turnout.plans.workspace import Workspace
from turnout.schemas import ATTENDANCE, DECISIONS, UPLOADS

JAN_4 = date(2025, 1, 4)
FEB_1 = date(2025, 2, 1)
TODAY = date(2025, 3, 1)
JANUARY = build_export([("2025-01-04 08:00", "Pool!*")], Ana=[0], Bo=[1])
FEBRUARY = build_export(
    [
        (datetime(2025, 1, 4, 8), "Pool!"),
        ("2025-02-01", "Pool"),
        ("2025-03-01", "Pool"),
    ],
    Ana=[1, 1, 1],
    Cy=[1, None, 1],
)


def upload(folder, club, month, content):
    (folder / str(club)).mkdir(parents=True, exist_ok=True)
    (folder / str(club) / f"club_attendance_{month}_25.xlsx").write_bytes(content)


def report(folder, name, *columns):
    return sorted(
        tuples(pq.read_table(f"{folder}/reports/{name}", columns=list(columns)))
    )


def read_head_counts(workspace):
    return {row[:3]: row[4] for row in tuples(workspace.read_summary())}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def out(tmp_path):
    (tmp_path / "out").mkdir()
    return tmp_path / "out"


def test_carry_on_merges_uploads_into_each_clubs_published_files(spark, inbox, out):
    header = "name|session_name|session_date|session_day_of_week|attended\n"
    published = 'Ana|Pool|2025-01-04|Saturday|0\n"Gone ""G""|\nOne"|Pool|2025-01-04|Saturday|1\n'
    for club, text in ((1, published), (2, "cut|off")):
        upload(inbox, club, "feb", FEBRUARY)
        (out / str(club)).mkdir()
        (out / f"{club}/detail.csv").write_text(header + text)
    (out / "1/mappings.csv").write_text(
        "raw_session_name,parsed_session_name\r\nPool!,Pool\r\n"
    )
    added = "Ana|Pool|2025-02-01|Saturday|1\nCy|Pool|2025-02-01|Saturday|0\n"
    merged = (
        header
        + published.replace('"Gone', 'Cy|Pool|2025-01-04|Saturday|1\n"Gone')
        + added
    )
    for _ in range(2):
        status = main(["carry-on", str(inbox), str(out), "--run-date", "2025-03-01"])
        assert (
            status == EXIT_CLUBS_REJECTED
            and (out / "1/detail.csv").read_text() == merged
        )
        upload(inbox, 1, "mar", FEBRUARY)
    assert "Pool|2025-01-04|Saturday|2\n" in (out / "1/summary.csv").read_text()
    assert (out / "2/detail.csv").read_text() == header + "cut|off"
    assert report(out, "refused_files", "club_id", "reason") == [
        (2, "unreadable_detail")
    ]


def test_cli_runs_ingest_review_and_reporting_end_to_end(spark, inbox, out):
    ingest_args = ["ingest", str(inbox), str(out), "--run-date", "2025-03-01"]
    (out / "mappings.csv").write_text("raw_session_name,parsed_session_name\n")
    (out / "types.csv").write_text("session_name,category\nPool,Run\nPool,Swim\n")
    assert (
        main(
            ["import-lookups", str(out), "1", f"{out}/mappings.csv", f"{out}/types.csv"]
        )
        == 0
    )
    upload(inbox, 1, "jan", JANUARY)
    assert main(ingest_args) == 0

    assert main(["suggest", str(out)]) == 0
    suggestions = pq.read_table(out / "review/suggestion_replies.parquet")
    replies = {row[2]: row for row in tuples(suggestions)}
    assert (replies["name"][4], replies["category"][4]) == (
        '{"Pool!":"Pool"}',
        '{"Pool!":"Swim"}',
    )
    accepted = [(1, replies["name"][0], "Pool!", "", datetime(2025, 3, 1))]
    pq.write_table(
        arrow_table(DECISIONS, accepted), out / "review/review_decisions.parquet"
    )

    upload(inbox, 1, "feb", FEBRUARY)
    upload(inbox, 2, "june", FEBRUARY)
    assert main([*ingest_args, "--review", str(out / "review")]) == EXIT_CLUBS_REJECTED
    assert tuples(Workspace(spark, str(out)).mappings.read()) == [(1, "Pool!", "Pool")]
    assert report(out, "unmapped_titles", "session_name") == []

    filter_args = ["--categories", "Swim", "--dates", "2025-02-01", "2025-02-28"]
    assert main(["dashboard", str(out), "--months", "3", *filter_args]) == 0
    assert tuples(pq.read_table(out / "dashboard/filtered/headline"))[0][:4] == (
        1,
        1,
        1,
        1,
    )
    assert main(["club-files", str(out), f"{out}/clubs", "--club-id", "1"]) == 0
    assert (
        out / "clubs/1/types.csv"
    ).read_text() == "session_name,category\nPool,Swim\n"
    last_row = tuples(pq.read_table(out / "dashboard/yoy_report"))[-1]
    assert last_row == (1, 2, "Pool (Sat)", "—", "2.0", "1.0")


def test_cli_rejects_input_without_club_subfolders(spark, inbox, out):
    upload(inbox, 1, "jan", JANUARY)
    with pytest.raises(SystemExit, match="--club-id"):
        main(["ingest", str(inbox / "1"), str(out)])


def test_cli_runs_registered_job(spark, folders, tmp_path):
    assert (
        main(["job", "top_attenders", folders["awkward"], "--save", f"{tmp_path}/top"])
        == 0
    )
    assert pq.read_table(tmp_path / "top").num_rows == 40
