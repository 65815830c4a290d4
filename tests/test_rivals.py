"""Test the search for the series with the most shared members against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import count

from tests.support.tables import assert_same_rows, frame
from turnout.operators.rivals import find_closest_series

LINKS_SCHEMA = "id long, club_id long, category string, member_name string"


@pytest.mark.parametrize("wide_above", [8, 1000])
def test_closest_series_is_independent_of_frequent_member_threshold(spark, wide_above):
    rng = random.Random(2)
    members = {
        n: {str(int(150 ** rng.random())) for _ in range(n % 6 + 1)} for n in range(120)
    }
    expected = []
    for n, names in members.items():
        closest = max(
            (m for m in members if m != n), key=lambda m: len(names & members[m])
        )
        if overlap := len(names & members[closest]):
            expected.append((n, closest, overlap))
    rows = [(n, 1, "Swim", name) for n, names in members.items() for name in names]
    assert_same_rows(
        find_closest_series(frame(spark, LINKS_SCHEMA, rows), wide_above), expected
    )


def test_member_in_every_series_does_not_cause_pair_explosion(spark):
    links = spark.range(100_000).selectExpr(
        "id", "1L as club_id", "'Swim' as category", "'Guest' as member_name"
    )
    actual = find_closest_series(links).groupBy("rival", "shared").agg(count("*"))
    assert_same_rows(actual, [(0, 1, 99_999), (1, 1, 1)])
