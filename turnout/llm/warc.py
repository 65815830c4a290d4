"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, indexed for random access.

An archive is a directory: ``bundles`` holds the ``.warc.zst`` files, and ``index`` is a Parquet
table mapping each record ID to its bundle, frame and offset within the frame. Each task attempt
writes its own bundles, which only become part of the archive when Spark commits the index. An
executor failure can therefore leave an orphaned file, but never a missing or duplicate record.

Executors access the directory through Arrow file systems: a shared mount, HDFS or an object store.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.cluster import filesystem
from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup, semi_join, repartition_full_parallelism
from turnout.llm.batches import Batches, slice_batches
from turnout.llm.seekable import FrameReader, FrameWriter

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:turnout:no-url"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"
_MAX_RECORDS_PER_BUNDLE = 200_000
_FRAMES_PER_READ = 16


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"urn:turnout:page:{page_id}:{digest}").urn


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record ID and WARC record. Revisits have HTTP headers but no payload."""
    payload = page["payload"]
    refers_to = page["refers_to"]
    digest = _payload_digest(payload)
    record_id = _record_id(page["page_id"], digest)
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda m: quote(m[0]), page["url"] or _NO_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{_record_id(refers_to, digest)}>"
        fields["Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    fields, body = _parse_message(record)
    headers, payload = _parse_message(body[: int(fields["Content-Length"])])
    record_id = fields["WARC-Record-ID"].strip("<>")
    record_type = fields["WARC-Type"]
    size = int(headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "response" and (len(payload), _payload_digest(payload)) != (
        size,
        digest,
    ):
        raise ValueError(f"The payload of {record_id} does not match its digest")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    url = None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
    payload = payload if record_type == "response" else None
    return record_id, page_id, url, record_type, refers_to, size, digest, payload


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _bundle_folder_uri(spark: SparkSession, archive_dir: str) -> str:
    return filesystem.arrow_uri(spark, f"{archive_dir}/bundles")


def _write_bundles(
    batches: Batches, uri: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Batches:
    fs, bundle_dir = FileSystem.from_uri(uri)
    pages = _iter_rows(slice_batches(batches, "payload"))
    for first_page in pages:
        name, index = f"{uuid.uuid4().hex}.warc.zst", []
        fs.create_dir(bundle_dir)
        with fs.open_output_stream(f"{bundle_dir}/{name}", compression=None) as file:
            writer = FrameWriter(file, frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = _format_record(page, date)
                index.append(
                    (record_id, page["page_id"], name, *writer.add(record), len(record))
                )
                if file.tell() >= bundle_bytes or len(index) >= _MAX_RECORDS_PER_BUNDLE:
                    break
            writer.finish()
        yield _to_record_batch(index, _INDEX_SCHEMA)


def _read_frames(batches: Batches, uri: str) -> Batches:
    fs, bundle_dir = FileSystem.from_uri(uri)
    for name, entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{bundle_dir}/{name}") as file:
            reader = FrameReader(file)
            for frame_idx, rows in groupby(entries, itemgetter("frame")):
                frame = reader.frame(frame_idx)
                records = (
                    frame[row["offset"] : row["offset"] + row["length"]] for row in rows
                )
                yield _to_record_batch([*map(_parse_record, records)], _RECORD_SCHEMA)


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to`` for duplicate payloads, matching on SHA-256 to avoid shuffling them."""
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    eligible = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests = materialise(eligible.select("page_id", "content"))
    originals = digests.groupBy("content").agg(F.min("page_id").alias("refers_to"))
    revisits = (
        join_lookup(digests, originals, ["content"])
        .where("page_id > refers_to")
        .distinct()
    )
    return join_lookup(pages, materialise(revisits), ["page_id", "content"]).drop(
        "content"
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    revisit_min_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the index.

    Among pages with identical payloads of at least ``revisit_min_bytes``, the lowest ID is written
    as a response and the rest as revisits. ``archive_dir`` must not already contain an archive.

    Null HTML is written as an empty payload. Whitespace and control characters in URLs are
    percent-encoded, and a null or empty URL reads back as null. Duplicate rows are all written,
    with the same record ID. Rows with a null ID are always responses. Other columns are ignored.
    """
    spark = pages.sparkSession
    df = pages.selectExpr(
        "bigint(page_id) page_id", "url", "binary(coalesce(html, '')) payload"
    )
    write = partial(
        _write_bundles,
        uri=_bundle_folder_uri(spark, archive_dir),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    index = _mark_revisits(df, revisit_min_bytes).mapInArrow(
        write, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset``, ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those whose ``record_id`` is in ``ids``, loading only their frames.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload and are
    verified for responses. Revisits have a null ``payload``; ``refers_to`` is the original page.
    """
    index = read_index(spark, archive_dir)
    if ids is not None:
        index = semi_join(index, ids, ["record_id"])
    locations = index.selectExpr(
        "bundle",
        "frame",
        "offset",
        "length",
        f"frame div {_FRAMES_PER_READ} as stretch",
    )
    repartitioned = repartition_full_parallelism(locations, ["bundle", "stretch"])
    ordered = repartitioned.sortWithinPartitions("bundle", "frame", "offset")
    read = partial(_read_frames, uri=_bundle_folder_uri(spark, archive_dir))
    return ordered.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
