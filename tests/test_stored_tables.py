"""Test stored table updates, including failures, retries and compaction."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support.tables import assert_same_rows, frame
from turnout.schemas import LONG, STRING, make_schema
from turnout.sources.stored import KeyedTable, StoredTable

SCHEMA = make_schema(club_id=LONG, name=STRING, total=LONG)
KEY = ("club_id", "name")


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SCHEMA, values)


def test_replace_clubs_preserves_other_clubs(spark, rows, tmp_path):
    initial = rows((1, "a", 1), (2, "b", 2), (3, "c", 3), (3, "c", 3))
    table = StoredTable(spark, str(tmp_path), SCHEMA, initial)
    table.replace_clubs(rows((1, "", 0), (2, "", 0)), rows((1, "z", 9)))
    reopened = StoredTable(spark, str(tmp_path), SCHEMA)
    assert_same_rows(reopened.read(), [(1, "z", 9), (3, "c", 3), (3, "c", 3)])


def test_failed_overwrite_leaves_table_unchanged_and_can_be_retried(
    spark, rows, tmp_path
):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.overwrite(rows((1, "a", 1), (2, "b", 0)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(table.read().withColumn("total", expr("1 div total")))
    assert_same_rows(table.read(), [(1, "a", 1), (2, "b", 0)])
    table.overwrite(table.read().withColumn("total", col("total") + 1))
    assert_same_rows(table.read(), [(1, "a", 2), (2, "b", 1)])


def test_upsert_inserts_updates_and_deletes_by_key(spark, rows, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, KEY, rows((1, "a", 1), (1, None, 2), (2, "b", 3))
    )
    table.upsert(
        rows((1, None, 5), (1, "new", 6), (2, "b", 0)), deleted=col("total") == 0
    )
    table.upsert(rows((2, "b", None)))
    assert_same_rows(table.read(before=1), [(1, "a", 1), (1, None, 5), (1, "new", 6)])
    assert_same_rows(
        table.read(scope=rows((2, "", 0)).select("club_id")), [(2, "b", None)]
    )


def test_accumulate_is_idempotent_across_snapshots(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, KEY)
    table.changes_per_snapshot = 2
    for version in (0, 1, 1, 2, 2):
        batch = rows((1, "a", 10), (1, f"only {version}", 1))
        table.accumulate(
            batch, [F.sum("total").alias("total")], batch.select("club_id"), version
        )
    assert_same_rows(
        table.read(), [(1, "a", 30), *[(1, f"only {n}", 1) for n in range(3)]]
    )
    version_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert version_dirs == {"0000000001-snapshot", "0000000002-changes"}


def test_batch_reads_and_compacts_only_affected_club_group(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, KEY)
    table.changes_per_snapshot = 2
    table.upsert(rows((1, "a", 1), (1000, "b", 2)))
    for unrelated_file in table.read(
        scope=rows((1000, "", 0)).select("club_id")
    ).inputFiles():
        Path(urlparse(unrelated_file).path).write_text("damaged on purpose")
    batch = rows((1, "a", 10))
    table.accumulate(batch, [F.sum("total").alias("total")], batch.select("club_id"), 1)
    assert_same_rows(table.read(scope=batch.select("club_id")), [(1, "a", 11)])


def test_high_parallelism_write_coalesces_small_groups_and_splits_large(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "200"})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    skewed_df = spark.range(0, 60_000, 1, 20).selectExpr(
        "if(id % 500 = 0, 1000, 1) as club_id", "md5(string(id)) as name", "id as total"
    )
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    table.overwrite(skewed_df)
    file_counts = Counter(path.split("/")[-2] for path in table.read().inputFiles())
    large_group_files, small_group_files = (
        file_counts[group] for group in sorted(file_counts)
    )
    assert large_group_files > 1 and small_group_files == 1
    assert_same_rows(table.read(), skewed_df)
