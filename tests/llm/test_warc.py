import base64
import hashlib
import re
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm import support
from tests.support.tables import assert_same_rows, frame, tuples
from turnout.llm import queries, warc

# Synthetic pages. One payload mimics a record boundary, and one URL attempts header injection.
PAGES = [
    (5, "http://example.org/a", "<p>same</p>"),
    (2, "http://example.org/é", "<p>same</p>"),
    (9, None, None),
    (8, "http://example.org/empty", ""),
    (
        3,
        "http://example.org/x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "http://example.org/long", "é🙂\0" * 400_000),
    *((n, f"http://example.org/{n}", f"<p>page {n % 70}</p>") for n in range(10, 200)),
]


def make_pages_df(spark, rows):
    return frame(spark, "page_id long, url string, html string", rows).repartition(2)


def expected_records(rows, min_bytes=0):
    first_ids = {}
    for page_id, html in sorted((page_id, html or "") for page_id, _, html in rows):
        payload = html.encode()
        original_id = (
            first_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize("min_bytes", [0, 12])
def test_round_trip_stores_duplicates_as_revisit_records(spark, tmp_path, min_bytes):
    archive_dir = str(tmp_path / "an archive")
    pages_df = support.with_conflicting_columns(make_pages_df(spark, PAGES))
    index_df = warc.write_archive(
        pages_df, archive_dir, min_bytes, frame_bytes=3000, bundle_bytes=4000
    )
    assert (
        index_df.select("bundle").distinct().count() > 2
        and not index_df.filter("frame > 1").isEmpty()
    )
    records_df = warc.read_archive(spark, archive_dir)
    actual_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(actual_df, expected_records(PAGES, min_bytes))

    records_by_id = {
        row[0]: row[1:]
        for row in tuples(records_df.select("page_id", "url", "refers_to", "payload"))
    }
    for page_id, url, html in PAGES:
        assert records_by_id[page_id][0] == (
            url and url.replace("\r\n", "%0D%0A").replace(" ", "%20")
        )
        assert (
            records_by_id[records_by_id[page_id][1] or page_id][2]
            == (html or "").encode()
        )


def test_bundle_is_valid_zstandard_stream_with_seek_table(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, PAGES), str(tmp_path), frame_bytes=3000)
    record_ids, referenced_ids = [], set()
    for bundle in tmp_path.glob("bundles/*.warc.zst"):
        raw = bundle.read_bytes()
        stream = (
            zstandard.ZstdDecompressor()
            .stream_reader(raw, read_across_frames=True)
            .read()
        )
        num_frames, _, magic = struct.unpack("<IBI", raw[-9:])
        frame_sizes = list(struct.iter_unpack("<II", raw[-9 - 8 * num_frames : -9]))
        assert magic == 0x8F92EAB1 and sum(size for _, size in frame_sizes) == len(
            stream
        )
        assert sum(size for size, _ in frame_sizes) == len(raw) - 17 - 8 * num_frames
        while stream:
            header, _, rest = stream.partition(b"\r\n\r\n")
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            record_ids += re.findall(rb"WARC-Record-ID: (\S+)", header)
            referenced_ids.update(re.findall(rb"WARC-Refers-To: (\S+)", header))
            stream = rest[length + 4 :]
    assert len(set(record_ids)) == len(PAGES) and referenced_ids < set(record_ids)


def test_lookup_reads_only_requested_frames_and_ignores_orphan_files(spark, tmp_path):
    index_df = warc.write_archive(
        make_pages_df(spark, PAGES), str(tmp_path), frame_bytes=3000
    )
    # Corrupt the first frame of each bundle and simulate an orphan file from a failed task.
    for bundle in list(tmp_path.glob("bundles/*.warc.zst")):
        bundle.write_bytes(bytes(20) + bundle.read_bytes()[20:])
    (tmp_path / "bundles" / "stray.warc.zst").write_bytes(b"cut off")
    requested_df = index_df.filter("frame = 2")
    actual_df = warc.read_archive(spark, str(tmp_path), requested_df)
    assert_same_rows(
        actual_df.select("record_id", "page_id"),
        requested_df.select("record_id", "page_id"),
    )
    with pytest.raises(PythonException):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_null_and_duplicate_ids(spark, tmp_path):
    rows = [
        (None, "u", "x"),
        (1, "u", "x"),
        (1, "u", "x"),
        (2, "u", "x"),
        (2, "u", "y"),
    ]
    warc.write_archive(make_pages_df(spark, rows), str(tmp_path))
    actual_df = warc.read_archive(spark, str(tmp_path)).select("page_id", "refers_to")
    assert_same_rows(actual_df, [(None, None), (1, None), (1, None), (2, 1), (2, None)])


def test_empty_table(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()


def test_round_trip_job_returns_metadata_for_every_page(spark, folders):
    rows = support.read_sample_rows(
        folders["sample"], "pages", "page_id", "url", "html"
    )
    assert_same_rows(
        queries.warc_round_trip(spark, folders["sample"]), expected_records(rows)
    )
