"""Test delimited file I/O and the location of materialised tables."""

import csv
import io
import zipfile
from datetime import date

import pytest

from tests.support.tables import assert_same_rows, frame
from turnout.cluster.scratch import materialise
from turnout.operators.lookups import mappings_in_force
from turnout.schemas import ATTENDANCE, MAPPINGS
from turnout.sources.delimited import DETAIL_FORMAT, MAPPINGS_FORMAT, TYPES_FORMAT


def test_special_characters_round_trip_with_spark_and_python_csv_readers(
    spark, tmp_path
):
    tokens = ["", *" \t|,\"'\\\n\r#\0\x85\ufeff🏊", "\r\n", '""', "NA", "null"]
    texts = sorted({a + b + c for a in tokens for b in tokens for c in tokens} - {""})
    rows = [(1, value, "Pool", date(2025, 1, 4), value, 1) for value in texts]
    DETAIL_FORMAT.write(
        frame(spark, ATTENDANCE, [(9, *rows[0][1:])]), str(tmp_path / "out")
    )
    DETAIL_FORMAT.write(frame(spark, ATTENDANCE, reversed(rows)), str(tmp_path / "out"))
    assert_same_rows(DETAIL_FORMAT.read(spark, str(tmp_path / "out")), rows)

    written_names = []
    for part in sorted((tmp_path / "out").glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            written_names += [
                row["member_name"] for row in csv.DictReader(file, delimiter="|")
            ]
    assert written_names == texts


def test_empty_string_and_null_are_written_identically(spark, tmp_path):
    MAPPINGS_FORMAT.write(
        frame(spark, MAPPINGS, [(1, " a ", ""), (1, "b", None)]), f"{tmp_path}/out"
    )
    (part,) = (tmp_path / "out").glob("part-*")
    assert (
        part.read_text()
        == "club_id,raw_session_name,parsed_session_name\n1, a ,\n1,b,\n"
    )


def test_single_club_mappings_file_keeps_last_entry_per_title(spark, tmp_path):
    path = tmp_path / "mappings.csv"
    path.write_bytes(
        b'raw_session_name,parsed_session_name\r\n"a, b",X\r\nc,NA\r\n"a, b",Y\r\n'
    )
    lines = MAPPINGS_FORMAT.read_lines(spark, str(path), club_id=4)
    assert_same_rows(mappings_in_force(lines), [(4, "a, b", "Y"), (4, "c", "NA")])


def test_missing_file_reads_as_empty_and_header_mismatch_raises(spark, tmp_path):
    missing = TYPES_FORMAT.read(spark, str(tmp_path / "none"))
    assert missing.isEmpty() and missing.schema == TYPES_FORMAT.schema
    (tmp_path / "swapped.csv").write_text(
        "club_id,category,session_name\n1,Swim,Pool\n"
    )
    with pytest.raises(Exception, match="swapped.csv"):
        TYPES_FORMAT.read(spark, str(tmp_path / "swapped.csv")).collect()


def test_materialise_writes_to_session_scratch_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    files = materialise(spark.range(3)).inputFiles()
    assert all(
        (checkpoint_dir or "turnout-").removeprefix("file:") in path for path in files
    )
