"""Test that jobs over member rows limit shuffle volume, task size and output file counts.

All clubs, members and titles are synthetic.
"""

import random
import time
from collections import Counter
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id

from tests.support.tables import assert_same_rows, frame, tuples, write_tables
from tests.support.workbook_writer import build_export
from turnout import schemas
from turnout.cluster.scratch import materialise
from turnout.learning import logistic, name_matches
from turnout.operators import export_audits, reconcile, reshape, retitling, spelling
from turnout.operators.lookups import Lookups
from turnout.queries.sheets import merge_existing
from turnout.sources.delimited import DETAIL_FORMAT
from turnout.sources.stored import StoredTable
from turnout.streaming.sheets import ReconcileStream
from turnout.streaming.summaries import HeadCountStream, MonthlyTrendStream
from turnout.streaming.workbooks import WorkbookStream

DAY = date(2025, 1, 4)
TODAY = date(2025, 3, 1)
ARRIVAL = datetime(2025, 2, 1)
NUM_TASKS = 4
# Each club falls in a different club group.
CLUBS = range(0, 512, 64)
NAMES = [f"Member {number}" for number in range(20)]


@pytest.fixture(autouse=True)
def as_on_large_data(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": str(NUM_TASKS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def lookups(spark):
    mappings = frame(spark, schemas.MAPPINGS, [(0, "Pool", "Lido")])
    return Lookups(
        mappings, frame(spark, schemas.TYPES, [(c, "Pool", "Swim") for c in CLUBS])
    )


@pytest.fixture
def uploads(spark):
    content = build_export([(str(DAY), "Pool")], **dict.fromkeys(NAMES, [1]))
    rows = [
        (club, club, "club_attendance_jan_25.xlsx", ARRIVAL, content) for club in CLUBS
    ]
    return frame(spark, schemas.UPLOADS, rows)


@pytest.fixture
def grids(spark):
    """Build two sheets per club: all members present at Pool in January's, absent in February's."""
    sheets, cells = [], []
    for club in CLUBS:
        for month, mark in ((1, "1"), (2, "0")):
            sheets.append((club + month, club, date(2025, month, 1), ARRIVAL))
            rows = [
                ("Name", str(DAY)),
                (None, "Pool"),
                *((name, mark) for name in NAMES),
            ]
            for i, row in enumerate(rows):
                cells += [
                    (club + month, i, j, "text", text) for j, text in enumerate(row)
                ]
    return frame(spark, schemas.SHEETS, sheets), frame(
        spark, schemas.SHEET_CELLS, cells
    )


def make_attendance_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        f"id % {len(CLUBS)} * 64 as club_id",
        "md5(string(id)) as member_name",
        "'Pool' as session_name",
        f"date'{DAY}' as session_date",
        "'Saturday' as session_day_of_week",
        "1L as attended",
    )


def assert_few_files(df):
    """Check the file count: range partitioning splits a club group only at task boundaries."""
    assert len(CLUBS) <= len(df.inputFiles()) < len(CLUBS) + NUM_TASKS


def assert_range_partitioned_by_club(df):
    partition_clubs = sorted(tuples(df.select(spark_partition_id(), "club_id")))
    assert partition_clubs[0][0] < partition_clubs[-1][0]
    assert all(prev[1] <= curr[1] for prev, curr in pairwise(partition_clubs))


def test_storing_and_publishing_clean_up_shuffle_files(spark, tmp_path):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            path
            for d in disk_manager.localDirsString()
            for path in Path(d).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    df = make_attendance_df(spark, 800).repartition(NUM_TASKS)
    StoredTable(spark, str(tmp_path / "history"), schemas.ATTENDANCE).overwrite(df)
    DETAIL_FORMAT.replace_groups(df, str(tmp_path / "detail"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_blockwise_training_and_prediction_match_all_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(name_matches, "_BLOCK_TITLES", 500)
    types = spark.range(520).selectExpr(
        "1L club_id", "concat('Squad ', id, ' Swim') session_name"
    )
    matches = types.selectExpr(
        "club_id",
        "concat(lower(session_name), ' (new)') session_name",
        "session_name true_name",
    )
    pairs = materialise(name_matches.candidate_pairs(matches, types))
    labelled = pairs.join(matches, list(schemas.TITLE_KEY))
    expected = labelled.groupBy("signals", expr("candidate = true_name")).count()
    examples = materialise(name_matches.training_examples(matches, types))
    assert examples.count() < 520**2 / 10
    assert_same_rows(examples.groupBy("signals", "label").sum("count"), expected)

    model = logistic.fit(examples, 9)
    model.save(path := str(tmp_path / "model"))
    scored = logistic.with_probability(pairs, model, "score").groupBy(
        *schemas.TITLE_KEY
    )
    best = scored.agg(
        expr("min_by(candidate, struct(-score, candidate))"), F.max("score")
    )
    assert_same_rows(name_matches.predict(matches, types, path), best)


def test_workbook_stream_range_partitions_history(spark, tmp_path, uploads, lookups):
    job = WorkbookStream(spark, str(tmp_path), lookups.mappings, TODAY)
    job.apply_batch(uploads, 0)
    assert_few_files(job.history.read())
    assert [row[-2:] for row in tuples(job.result())] == [(20, 20)] * len(CLUBS)


def test_publish_sort_parallelism_scales_with_history_size(spark, tmp_path):
    DETAIL_FORMAT.replace_groups(
        materialise(make_attendance_df(spark, 150_000).withColumn("club_id", lit(1))),
        str(tmp_path),
    )
    parts = sorted(tmp_path.rglob("*.csv"))
    lines = [line for part in parts for line in part.read_text().splitlines()[1:]]
    assert len(parts) > NUM_TASKS and len(lines) == 150_000 and lines == sorted(lines)


def test_nearest_only_search_prunes_pairs_and_keeps_best_matches(spark):
    rng = random.Random(7)
    queries, candidates = (
        frame(
            spark,
            "session_name string",
            [("".join(rng.choices("abc", k=14)),) for _ in ids],
        )
        for ids in (range(60), range(300))
    )

    def find_pairs(**options):
        search = spelling._SimilaritySearch(queries, candidates, (), 0.6, **options)
        pairs = search.titles.join(search.pairs, "profile").select(
            "session_name", "similarity"
        )
        return sorted(tuples(pairs))

    pruned = find_pairs(nearest_only=True)
    unpruned = find_pairs()
    assert 0 < len(pruned) < len(unpruned) / 5
    best_scores = [
        {title: s for title, s in pairs if s >= 0.6} for pairs in (pruned, unpruned)
    ]
    assert best_scores[0] == best_scores[1]


def test_deduplication_does_not_shuffle_member_rows(spark):
    wide = spark.range(202).selectExpr(
        "1L as sheet_id",
        "int(id) as row_idx",
        "if(id = 0, 'Name', concat('Member ', id % 100)) as a",
        "elt(least(int(id), 2) + 1, '2025-01-04', 'Pool', '1') as b",
    )
    rows = materialise(reshape.rows_from_wide(wide, ["a", "b"]))
    members = reshape.extract_member_rows(spark.range(1, 2).toDF("sheet_id"), rows)
    deduped = tuples(
        reshape.deduplicate_member_rows(members).select("row_idx", spark_partition_id())
    )
    assert sorted(row_idx for row_idx, _ in deduped) == list(range(2, 102))
    assert set(deduped) <= set(tuples(members.select("row_idx", spark_partition_id())))


def test_merged_history_is_written_from_range_partitions(spark, tmp_path, grids):
    sheets, cells, stored = map(tuples, (*grids, make_attendance_df(spark, 80)))
    folder = write_tables(tmp_path, sheets=sheets, sheet_cells=cells, attendance=stored)
    history = merge_existing(spark, folder, str(tmp_path / "out"))
    assert_few_files(history)
    assert_same_rows(
        history.groupBy("origin").sum("attended"), [("new", 160), ("stored", 80)]
    )


def test_reconcile_stream_range_partitions_output(spark, tmp_path, grids):
    sheets, cells = grids
    job = ReconcileStream(spark, str(tmp_path), cells, TODAY)
    job.apply_batch(sheets.filter("month(export_month) = 2"), 0)
    assert_few_files(job.result())
    job.apply_batch(sheets.filter("month(export_month) = 1"), 1)
    assert_range_partitioned_by_club(job.result())
    assert tuples(job.result().groupBy("attended", "sheet_count").count()) == [
        (1, 2, 160)
    ]


def test_merge_parallelism_scales_with_history_size(spark, lookups):
    published = materialise(make_attendance_df(spark, 150_000))
    merged = reconcile.merge_mapped_history(
        published, published.limit(0), lookups.mappings, TODAY
    )
    partition_sizes = Counter(tuples(merged.select(spark_partition_id())))
    assert partition_sizes.total() == 150_000 and max(partition_sizes.values()) < 30_000


def test_backfill_limits_rows_per_file(spark, tmp_path, lookups):
    job = HeadCountStream(spark, str(tmp_path), lookups, TODAY)
    summary = job.backfill(make_attendance_df(spark, 250_000), deliveries=1)
    assert tuples(summary.agg(F.sum("row_count"))) == [(250_000,)]
    inbox_files = (tmp_path / "inbox").rglob("*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in inbox_files) <= 200_000


def test_monthly_trend_avoids_one_file_per_task_per_group(spark, tmp_path, lookups):
    days = [date(2024, month, 6) for month in range(1, 13)]
    sessions = [(club, "Pool", day, f"{day:%A}", 3) for club in CLUBS for day in days]
    job = MonthlyTrendStream(spark, str(tmp_path), broadcast(lookups.types))
    trend = job.backfill(frame(spark, schemas.SESSIONS, sessions), deliveries=1)
    assert_few_files(trend)
    assert trend.count() == len(sessions)


def test_conflicting_slots_include_only_start_times_with_different_titles(spark):
    columns = frame(
        spark,
        "sheet_id long, club_id long, starts_at int, session_name string",
        [(sheet, 1, 8, title) for sheet in (1, 2) for title in ("Pool", "Spin")]
        + [(1, 1, 9, "Run"), (2, 1, 9, "Track"), (3, 2, 9, "Run")],
    )
    conflicts = retitling._find_conflicting_slots(columns)
    assert_same_rows(conflicts, [(1, 9, ["Run"]), (2, 9, ["Track"])])


def test_export_conflict_detection_preserves_range_partitioning(grids):
    sheets, cells = grids
    members = reshape.extract_member_rows(sheets, reshape.rows_from_cells(cells))
    conflicts = export_audits.export_conflicts(members, TODAY)
    assert_range_partitioned_by_club(conflicts)
    assert tuples(conflicts.groupBy("kept_attended", "latest_attended").count()) == [
        (1, 0, 160)
    ]
