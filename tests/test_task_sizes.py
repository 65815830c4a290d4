"""Test that task sizes stay bounded when merging larger sheets. All test data is synthetic."""

from datetime import date

from pyspark.sql.functions import spark_partition_id

from tests.support.shuffles import shuffled_rows
from tests.support.tables import assert_same_rows, frame, tuples
from turnout import schemas
from turnout.cluster.scratch import materialise
from turnout.operators import reconcile, reshape


def test_reshape_parallelism_scales_with_cell_count(spark, monkeypatch):
    for name in ("_CELL_BYTES_PER_TASK", "_ROW_BYTES_PER_TASK"):
        monkeypatch.setattr(reshape, name, 8192, raising=False)
    cells = spark.range(3000, numPartitions=1).selectExpr(
        "1L as sheet_id",
        "int(id) as row_idx",
        "0 as col_idx",
        "'text' as cell_type",
        "if(id = 0, 'Name', md5(string(id))) as cell_value",
    )
    rows = reshape.rows_from_cells(materialise(cells))
    members = reshape.extract_member_rows(spark.range(1, 2).toDF("sheet_id"), rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for df, num_rows in ((rows, 3000), (members, 2998)):
        partition_ids = tuples(df.select(spark_partition_id()))
        assert (
            len(partition_ids) == num_rows
            and len(set(partition_ids)) > 2 * shuffle_partitions
        )


def test_merge_packs_new_marks_to_reduce_shuffled_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    days = [date(2024, month, day) for month in range(1, 11) for day in range(1, 21)]
    rows = [
        (1, f"M{n}", "Pool", day, f"{day:%A}", 1) for day in days for n in range(10)
    ]
    new = frame(spark, schemas.ATTENDANCE, rows)
    published = frame(
        spark, schemas.ATTENDANCE, [(1, "M0", "Lido", days[0], "Monday", 0)]
    )
    mappings = frame(spark, schemas.MAPPINGS, [(1, "Pool", "Lido")])
    with shuffled_rows(spark) as shuffle_row_counts:
        merged = tuples(
            reconcile.merge_mapped_history(published, new, mappings, date(2025, 1, 1))
        )
    assert 0 < sum(shuffle_row_counts) < len(rows) / 4
    added = [(1, row[1], "Lido", *row[3:], "new") for row in rows[1:]]
    assert_same_rows(
        merged, [(1, "M0", "Lido", days[0], "Monday", 0, "stored"), *added]
    )
