"""Tests that bundling rows is lossless. Clubs, members and titles are synthetic."""

from datetime import date

import pytest

from tests.support.shuffles import shuffled_rows
from tests.support.tables import assert_same_rows, frame
from turnout import schemas
from turnout.cluster.bundles import bundle, unbundle
from turnout.operators.lookups import Lookups
from turnout.operators.reconcile import BUNDLE_KEY, merge_history
from turnout.plans.workspace import HISTORY, Workspace
from turnout.sources.tables import empty_table

TODAY = date(2025, 1, 3)


@pytest.fixture
def marks(spark):
    rows = [
        (club, member, title, date(2025, 1, day), None, mark)
        for club in (1, 2)
        for member in ("Ana", "", None)
        for title in ("Pool", "", None)
        for day, mark in ((1, 0), (1, 1), (1, 1), (2, None), (2, -3), (3, 1))
    ]
    return frame(spark, schemas.ATTENDANCE, rows)


def test_bundling_preserves_nulls_and_duplicates_across_batches(marks, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    bundled_df = bundle(marks.coalesce(1), BUNDLE_KEY)
    assert 18 < bundled_df.count() < 30
    assert_same_rows(unbundle(bundled_df).select(marks.columns), marks)


def test_merge_result_is_independent_of_input_bundling(marks):
    history_df = marks.filter("club_id = 1 and attended <= 0")
    expected = merge_history(history_df, marks, TODAY).toArrow()
    by_title_df = bundle(history_df, BUNDLE_KEY)
    by_member_df = bundle(marks, schemas.MEMBER_KEY)
    for inputs in (
        (by_title_df, marks),
        (history_df, by_member_df),
        (by_title_df, by_member_df),
    ):
        assert_same_rows(merge_history(*inputs, TODAY), expected)


def test_initial_history_load_does_not_shuffle_individual_rows(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    days = [date(2024, month, day) for month in range(1, 11) for day in range(1, 21)]
    rows = [
        (1, f"M{n}", "Pool", day, f"{day:%A}", n % 2) for day in days for n in range(10)
    ]
    mappings_df = frame(spark, schemas.MAPPINGS, [(1, "Pool", "Lido")])
    lookups = Lookups(mappings_df, empty_table(spark, schemas.TYPES))
    attendance_df = frame(spark, schemas.ATTENDANCE, rows)
    history = Workspace(spark, str(tmp_path), attendance_df, lookups=lookups).history
    with shuffled_rows(spark) as shuffle_counts:
        history.replace_clubs(
            spark.range(2, 3).toDF("club_id"), empty_table(spark, HISTORY)
        )
    assert 0 < sum(shuffle_counts) < len(rows) / 4
    expected = [(1, row[1], "Lido", *row[3:], "Pool", None, False) for row in rows]
    assert_same_rows(history.read(), expected)
