"""Test streaming jobs with late-arriving data, failures and batch replays."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.tables import arrow_table, assert_same_rows, frame, tuples
from tests.support.workbook_writer import build_export
from turnout import schemas
from turnout.operators.lookups import Lookups
from turnout.streaming.decisions import LookupStream
from turnout.streaming.sheets import ReconcileStream, UnmappedTitleStream
from turnout.streaming.summaries import HeadCountStream, MonthlyTrendStream
from turnout.streaming.workbooks import WorkbookStream

DAY, TODAY = date(2025, 1, 4), date(2025, 3, 1)
EARLY, LATE, LATEST = (datetime(2025, 2, day) for day in (1, 2, 3))


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Provide a helper that streams rows through a job as one micro-batch.

    With ``replayed``, the stream first fails after the job's writes but before Spark commits the
    batch, so the restarted query reprocesses the same batch.
    """
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_batch(job, schema, rows, replayed=False):
        pq.write_table(
            arrow_table(schema, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
        )
        stream = spark.readStream.schema(schema).parquet(str(inbox))
        apply_batch = job.apply_batch

        def apply_and_fail(batch, batch_id):
            apply_batch(batch, batch_id)
            raise RuntimeError("stopped on purpose")

        if replayed:
            with monkeypatch.context() as patch:
                patch.setattr(job, "apply_batch", apply_and_fail)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    job.start(stream).awaitTermination()
        job.start(stream).awaitTermination()
        return job.result()

    return run_batch


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def lookups(spark):
    mappings = frame(spark, schemas.MAPPINGS, [(1, "Pool!", "Pool")])
    return Lookups(mappings, frame(spark, schemas.TYPES, [(1, "Pool", "Swim")]))


@pytest.fixture
def cells(spark):
    """Build cells that mark Ana absent from Spin in sheet 1 and present in sheet 2."""
    shared = [(0, 0, "Name"), (0, 1, "2025-01-04"), (1, 1, "Spin"), (2, 0, "Ana")]
    rows = [
        (sheet, row, column, "text", text)
        for sheet in (1, 2)
        for row, column, text in shared
    ]
    return frame(spark, schemas.SHEET_CELLS, [*rows, (2, 2, 1, "number", "1")])


def test_head_counts_accumulate_exactly_once(spark, deliver, out, lookups):
    job = HeadCountStream(spark, out, lookups, TODAY)
    deliver(job, schemas.ATTENDANCE, [(1, "Ana", "Pool", DAY, "Saturday", 1)])
    new_rows = [
        (1, None, "Pool!", DAY, "Saturday", 2),
        (1, "Bo", "Pool", TODAY, "Saturday", 1),
    ]
    summary = deliver(job, schemas.ATTENDANCE, new_rows, replayed=True)
    assert tuples(summary) == [(1, "Pool", DAY, "Swim", 2, 3)]


def test_backfill_resumes_after_failure_and_is_idempotent(
    spark, out, lookups, monkeypatch
):
    df = frame(
        spark, schemas.ATTENDANCE, [(1, str(n), "Pool", DAY, "", 1) for n in range(40)]
    )
    job = HeadCountStream(spark, out, lookups, TODAY)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "apply_batch", None)
        job.backfill(df)
    for _ in range(2):
        assert tuples(job.backfill(df)) == [(1, "Pool", DAY, "Swim", 40, 40)]


def test_monthly_trend_state_is_consistent_after_replay(spark, deliver, out, lookups):
    job = MonthlyTrendStream(spark, out, lookups.types)
    deliver(
        job,
        schemas.SESSIONS,
        [(1, "Pool", date(2025, 1, 11), "Saturday", 5)],
        replayed=True,
    )
    trend = deliver(job, schemas.SESSIONS, [(1, "Pool", DAY, "Saturday", 0)])
    assert [row[5:] for row in tuples(trend)] == [(2, 5, 2.5, date(2025, 1, 11))]


def test_late_arriving_older_sheet_corrects_history(spark, deliver, out, cells):
    job = ReconcileStream(spark, out, cells, TODAY)
    january = date(2025, 1, 1)
    deliver(job, schemas.SHEETS, [(2, 1, date(2025, 2, 1), EARLY)])
    history = deliver(
        job, schemas.SHEETS, [(n, 1, january, LATE) for n in (1, 3)], replayed=True
    )
    assert tuples(history) == [(1, "Ana", "Spin", DAY, 0, january, 1, 2)]
    assert tuples(job.quarantined().select("sheet_id", "reason")) == [
        (3, "no_sessions")
    ]


def test_review_queue_keeps_earliest_occurrence(spark, deliver, out, cells, lookups):
    job = UnmappedTitleStream(spark, out, cells, lookups, TODAY)
    deliver(job, schemas.SHEETS, [(1, 1, date(2025, 1, 1), LATE)])
    queue = deliver(
        job, schemas.SHEETS, [(2, 1, date(2025, 2, 1), EARLY)], replayed=True
    )
    assert tuples(queue) == [(1, "Spin", 2, EARLY, 2)]


def test_skip_reverts_category_and_stale_decision_is_ignored(
    spark, deliver, out, lookups
):
    # Synthetic suggestion replies.
    replies = [
        (1, 1, "category", EARLY, '{"Pool": "Run", "Spin": "Bike"}'),
        (2, 1, "name", EARLY, '{"Lido": "Pool"}'),
    ]
    job = LookupStream(spark, out, frame(spark, schemas.REPLIES, replies), lookups)
    accepted = [
        (1, 1, "Pool", "", LATE),
        (2, 1, "Spin", "", LATE),
        (3, 2, "Lido", "", LATE),
    ]
    assert ("category", 1, "Spin", "Bike", 2) in tuples(
        deliver(job, schemas.DECISIONS, accepted)
    )
    skips = [
        (4, 1, "Pool", "s", LATEST),
        (5, 1, "Spin", "s", LATEST),
        (6, 2, "Lido", "s", EARLY),
    ]
    assert_same_rows(
        deliver(
            job, schemas.DECISIONS, [*skips, (7, 2, "Unasked", "", LATE)], replayed=True
        ),
        [("category", 1, "Pool", "Swim", None)]
        + [("name", 1, "Lido", "Pool", 3), ("name", 1, "Pool!", "Pool", None)],
    )
    assert tuples(job.quarantined().select("decision_id")) == [(7,)]


def test_late_arriving_earliest_upload_supersedes_same_month_upload(
    spark, deliver, out, lookups
):
    file_name = "club_attendance_{}_25.xlsx".format
    pool = ("2025-01-04", "Pool!")
    spin = ("2025-01-04", "Spin")
    later_jan = (
        2,
        1,
        file_name("jan"),
        LATE,
        build_export([pool, spin], Ana=[1, 1], Bo=[1, 1]),
    )
    feb = (3, 1, file_name("feb"), LATEST, build_export([pool], Ana=[20]))
    earliest_jan = (1, 1, file_name("jan"), EARLY, build_export([pool], Cy=[300]))
    job = WorkbookStream(spark, out, lookups.mappings, TODAY)
    assert_same_rows(
        deliver(job, schemas.UPLOADS, [later_jan, feb]),
        [(1, "Pool", DAY, "Saturday", 2, 2), (1, "Spin", DAY, "Saturday", 2, 2)],
    )
    invalid = [
        (4, 1, file_name("june"), LATE, feb[4]),
        (5, 1, file_name("mar"), LATE, b""),
    ]
    summary = deliver(
        job, schemas.UPLOADS, [earliest_jan, feb, *invalid], replayed=True
    )
    assert tuples(summary) == [(1, "Pool", DAY, "Saturday", 320, 2)]
    assert_same_rows(
        job.history.read().select("member_name", "file_id"), [("Ana", 3), ("Cy", 1)]
    )
    quarantined = job.quarantined().select("file_id", "reason")
    assert_same_rows(quarantined, [(4, "bad_month"), (5, "unreadable")])


def test_watch_ingests_workbooks_regardless_of_file_age(spark, tmp_path, out, lookups):
    (tmp_path / "clubs/1").mkdir(parents=True)
    job = WorkbookStream(spark, out, lookups.mappings)
    for member, modified in (("Ana", datetime(2025, 9, 1)), ("Bo", EARLY)):
        path = tmp_path / f"clubs/1/club_attendance_{modified:%b}_25.xlsx"
        path.write_bytes(
            build_export(
                [(str(DAY), "Pool!"), ("2025-10-04", "Pool")], **{member: [1, 1]}
            )
        )
        os.utime(path, (modified.timestamp(), modified.timestamp()))
        job.watch(str(tmp_path / "clubs")).awaitTermination()
    assert tuples(job.result()) == [(1, "Pool", DAY, "Saturday", 2, 2)]


def test_watch_processes_hidden_and_empty_files_and_recovers_from_failure(
    spark, tmp_path, out, lookups, monkeypatch
):
    folder = tmp_path / "club"
    folder.mkdir()
    job = WorkbookStream(spark, out, lookups.mappings, TODAY)
    job.watch(str(folder), club_id=1).awaitTermination()
    (folder / "_club_attendance_jan_25.xlsx").write_bytes(
        build_export([(str(DAY), "Pool!")], Ana=[1])
    )
    (folder / "club_attendance_feb_25.xlsx").touch()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("turnout.streaming.workbooks.decode_workbooks", None)
        job.watch(str(folder), club_id=1).awaitTermination()
    for _ in range(2):
        job.watch(str(folder), club_id=1).awaitTermination()
        assert tuples(job.result()) == [(1, "Pool", DAY, "Saturday", 1, 1)]
    assert tuples(job.quarantined().select("reason")) == [("unreadable",)]
