"""Test filtering rows by club. All test data is synthetic."""

from datetime import date

from tests.support.tables import assert_same_rows, frame
from turnout.sources import tables


def test_club_filters_handle_ids_at_group_boundaries(spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**40, 2**63 - 1]
    df = frame(spark, "club_id long", [(club,) for club in ids])
    for selected_ids, other_ids in (
        (ids[::2], ids[1::2]),
        (ids[1::2], ids[::2]),
        ([], ids),
    ):
        clubs = frame(spark, "club_id long", [(club,) for club in selected_ids * 2])
        assert_same_rows(
            tables.filter_to_clubs(df, clubs), [(club,) for club in selected_ids]
        )
        assert_same_rows(
            tables.exclude_clubs(df, clubs), [(club,) for club in other_ids]
        )
