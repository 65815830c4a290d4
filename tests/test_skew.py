"""Test that hot keys are spread across tasks, with broadcasts disabled to simulate large inputs."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from tests.support.tables import assert_same_rows, frame, tuples
from turnout.cluster import skew
from turnout.cluster.scratch import materialise
from turnout.operators import reconcile, reshape
from turnout.operators.lookups import map_titles, mappings_in_force
from turnout.queries.inputs import InputTables
from turnout.schemas import MAPPING_LINES

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def as_on_large_data(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def lopsided(spark):
    """Build a skewed DataFrame in which every second row has the same club and title."""
    club = when(col("id") % 2 == 0, 1).otherwise(col("id") % 1001)
    return spark.range(NUM_ROWS, numPartitions=8).select(
        "id", club.alias("club_id"), lit("Pool!").alias("session_name")
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_join_with_aggregated_lookup_splits_hot_title(spark, lopsided):
    mappings = mappings_in_force(frame(spark, MAPPING_LINES, [(1, 1, "Pool!", "Pool")]))
    mapped = map_titles(lopsided, mappings)
    assert max_partition_fraction(mapped) < 0.15
    assert (
        mapped.filter("session_name = 'Pool'").count()
        == lopsided.filter("club_id = 1").count()
    )


def test_salted_sort_spreads_identical_rows_across_partitions(lopsided):
    assert (
        max_partition_fraction(
            skew.sort_salted(lopsided.drop("id"), ["club_id", "session_name"])
        )
        < 0.15
    )


def test_distributed_row_number_matches_window_function(lopsided):
    df = lopsided.select(
        nullif("club_id", lit(3)).alias("key"), (col("id") % 6).alias("n")
    )
    window_row_number = row_number().over(Window.partitionBy("key").orderBy(desc("n")))
    numbered = skew.with_row_number(df, ["key"], [desc("n")], "row_no")
    assert_same_rows(numbered, df.withColumn("row_no", window_row_number))
    assert max_partition_fraction(numbered) < 0.3


def test_top_per_key_limits_rows_before_shuffle(lopsided, capsys):
    top = skew.top_per_key(lopsided, ["club_id"], ["id"], 2, "place")
    top.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert tuples(top.filter("club_id = 1").select("id", "place")) == [(0, 1), (1, 2)]


def test_large_sheet_is_unpivoted_across_partitions(spark):
    wide = spark.range(NUM_ROWS).selectExpr(
        "id div 1000000 as sheet_id",
        "int(id) as row_idx",
        "if(id = 0, 'Name', concat('member ', id)) as a",
        "elt(least(int(id), 2) + 1, '2025-01-04', 'Pool*', '1') as b",
    )
    tidy = reshape.tidy(
        spark.range(1).toDF("sheet_id"), reshape.rows_from_wide(wide, ["a", "b"])
    )
    assert tuples(tidy.groupBy("session_name").agg(F.sum("attended"))) == [
        ("Pool", NUM_ROWS - 2)
    ]
    assert max_partition_fraction(tidy) < 0.15


def test_join_lookup_does_not_broadcast_highly_compressed_input(
    spark, settings, lopsided, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    df = materialise(lopsided.select("club_id"))
    matched = skew.join_lookup(
        df, spark.range(5, 10**6).toDF("club_id"), ["club_id"], "inner"
    )
    matched.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert matched.count() == df.filter("club_id >= 5").count()


def test_oldest_mark_is_selected_without_sorting(spark, folders, capsys):
    marks = materialise(InputTables(spark, folders["awkward"]).ranked_marks())
    reconcile.combine_exports(marks).explain()
    reconcile.merge_history(marks, marks, date(2025, 1, 4), "source_order").explain()
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "Sort" not in plans
