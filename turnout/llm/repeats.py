"""Exact substring deduplication: keep each long byte sequence only in its first document.

``passages`` assigns all candidate text a partition key, ``home``. The keys are packed into shards
of bounded size, and each shard's enhanced suffix array yields its maximal repeats and occurrences.

A skewed key with too much text for one shard, such as that of a passage in a third of all
documents, is salted across several. Each shard resolves all but the first occurrence of a string,
like a partial aggregate. Only those first occurrences are then compared across shards.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup, repartition_full_parallelism
from turnout.llm.batches import (
    SLICE_BYTES,
    Batches,
    binary_column,
    flatten_bytes,
    list_column,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    rebatch_by_group,
)
from turnout.llm.passages import find_candidate_passages
from turnout.llm.suffix_array import build_interval_tree

SHARD_BYTES = 2 << 20
_OCCURRENCES_PER_BATCH = 1 << 18
_SPARK_HASH_SEED = 42
_OCCURRENCE = ["repeat_id", "length", "first_doc_id", "doc_id", "text_hash", "start"]


class _ShardIndex:
    """A shard's passages and interval tree, with a mapping back to document offsets."""

    def __init__(self, passages: pa.RecordBatch, min_length: int):
        self.passages = passages
        self.min_length = min_length
        self.data, self.offsets = flatten_bytes(passages["data"])
        doc_ids = passages["doc_id"].to_numpy()
        self.tree = build_interval_tree(self.data, self.offsets, doc_ids, min_length)
        self.later = self.tree.later_occurrences()

    def all_occurrences(self) -> Batches:
        """Yield every occurrence of every maximal repeat, in batches."""
        groups = self.tree.groups()
        group_offsets = sizes_to_offsets(
            self.tree.stop[groups] - self.tree.first[groups]
        )[:-1]
        for start, stop in pairwise(
            find_run_offsets(group_offsets // _OCCURRENCES_PER_BATCH)
        ):
            yield self.rows(*self.tree.occurrences(groups[start:stop]))

    def rows(self, positions: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        """Convert the given occurrences to a record batch."""
        unique_groups, inverse = np.unique(groups, return_inverse=True)
        starts = self.tree.suffixes[self.tree.first[unique_groups]]
        spans = zip(
            starts.tolist(), (starts + self.tree.length[unique_groups]).tolist()
        )
        hashes = [
            xxhash.xxh64_intdigest(self.data[a:b], _SPARK_HASH_SEED) for a, b in spans
        ]
        repeat_ids = np.array(hashes, np.uint64).view(np.int64)[inverse]
        repeat_columns = [
            repeat_ids,
            self.tree.length[groups],
            self.tree.first_doc[groups],
        ]
        return self._located(
            repeat_columns, positions, pa.nulls(len(positions), pa.binary())
        )

    def unsettled(self) -> pa.RecordBatch:
        """Return segments of skewed keys whose windows are in no earlier document of this shard."""
        is_skewed = self.passages["crowded"].to_numpy(zero_copy_only=False)
        positions, groups = self.later
        overlap = self.min_length - 1
        unresolved_mask = _coverage_mask(
            self.offsets[:-1][is_skewed],
            self.offsets[1:][is_skewed] - overlap,
            self.data,
        )
        unresolved_mask &= ~_coverage_mask(
            positions, positions + self.tree.length[groups] - overlap, self.data
        )
        bounds = np.flatnonzero(np.diff(unresolved_mask, prepend=False, append=False))
        starts = bounds[::2]
        sizes = bounds[1::2] - bounds[::2] + overlap
        segments = binary_column(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        return self._located([pa.nulls(len(starts), pa.int64())] * 3, starts, segments)

    def _located(
        self, repeat_columns: list, positions: np.ndarray, unresolved: pa.Array
    ) -> pa.RecordBatch:
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        doc_columns = [
            self.passages[name].take(rows) for name in ("doc_id", "text_hash")
        ]
        starts = (
            self.passages["start"].to_numpy()[rows] + positions - self.offsets[rows]
        )
        return pa.record_batch(
            [*repeat_columns, *doc_columns, starts, unresolved],
            [*_OCCURRENCE, "unsettled"],
        )


def _coverage_mask(
    starts: np.ndarray, stops: np.ndarray, data: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions in ``data`` covered by at least one range."""
    deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _scan_shards(batches: Batches, min_length: int, later_only: bool) -> Batches:
    for batch, group_offsets in rebatch_by_group(batches, ["home", "block"]):
        byte_offsets = flatten_bytes(batch["data"])[1][group_offsets[:-1]]
        for start, stop in pairwise(
            group_offsets[find_run_offsets(byte_offsets // SLICE_BYTES)]
        ):
            shard = _ShardIndex(batch.slice(start, stop - start), min_length)
            yield from (
                [shard.rows(*shard.later)] if later_only else shard.all_occurrences()
            )
            if shard.passages["crowded"].true_count:
                yield shard.unsettled()


def _find_cross_shard_repeats(segments: DataFrame, min_length: int) -> DataFrame:
    """Find repeats among the windows no shard could resolve. All are ``min_length`` bytes long."""
    shift = explode(sequence(lit(0), length("unsettled") - min_length)).alias("shift")
    windows = segments.select(
        "doc_id", "text_hash", "start", "unsettled", shift
    ).select(
        "doc_id",
        "text_hash",
        (col("start") + col("shift")).alias("start"),
        substring("unsettled", col("shift") + 1, min_length).alias("data"),
    )
    groups = windows.groupBy("data").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
    )
    duplicates = join_lookup(
        windows, groups.filter("first_doc_id < last_doc_id"), ["data"], "inner"
    )
    repeat_columns = {
        "repeat_id": xxhash64("data"),
        "length": lit(min_length).cast("long"),
    }
    return duplicates.withColumns(repeat_columns).select(*_OCCURRENCE)


def _encode_documents(docs: DataFrame) -> DataFrame:
    texts = docs.selectExpr(
        "bigint(doc_id) as doc_id", "binary(coalesce(text, '')) as data"
    )
    return texts.selectExpr("doc_id", "xxhash64(data) as text_hash", "data")


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 50,
    later_only: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_length`` UTF-8 bytes.

    A group has a ``repeat_id`` (the hash of its bytes), a ``length`` and a ``first_doc_id`` (the
    smallest id among its occurrences). An occurrence has ``doc_id``, ``text_hash`` and ``start``.
    Repeats are maximal within their shard. A repeat that spans several partition keys is returned
    as overlapping groups that together cover it.

    Nested repeats can have far more occurrences than the corpus has bytes. ``later_only`` returns
    only those outside a group's first document that are not contained in a longer one; these
    still cover the same duplicate bytes.
    """
    passages = materialise(find_candidate_passages(_encode_documents(docs), min_length))
    n_blocks = ceil(F.sum(length("data")) / shard_bytes).alias("blocks")
    skewed_keys = materialise(
        passages.groupBy("home").agg(n_blocks).filter("blocks > 1")
    )
    salted = join_lookup(passages, skewed_keys, ["home"]).selectExpr(
        *passages.columns,
        "blocks is not null as crowded",
        "pmod(xxhash64(doc_id, text_hash, start), coalesce(blocks, 1)) as block",
    )
    shards = repartition_full_parallelism(
        salted, ["home", "block"]
    ).sortWithinPartitions("home", "block")
    scan = partial(_scan_shards, min_length=min_length, later_only=later_only)
    schema = "".join(f"{name} long, " for name in _OCCURRENCE) + "unsettled binary"
    shard_results = materialise(shards.mapInArrow(scan, schema))
    cross_shard = _find_cross_shard_repeats(
        shard_results.filter("unsettled is not null"), min_length
    )
    cross_shard = materialise(
        cross_shard.filter("doc_id > first_doc_id") if later_only else cross_shard
    )
    return (
        shard_results.filter("unsettled is null")
        .select(*_OCCURRENCE)
        .unionByName(cross_shard)
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        repeats = batch["found"].flatten()
        counts = batch["found"].value_lengths().fill_null(0).to_numpy()
        starts = np.repeat(offsets[:-1], counts) + repeats.field("start").to_numpy()
        removal_mask = _coverage_mask(
            starts, starts + repeats.field("length").to_numpy(), data
        )

        bounds = np.union1d(find_run_offsets(removal_mask), offsets)
        is_removed_run = removal_mask[bounds[:-1]]
        starts = bounds[:-1][is_removed_run]
        stops = bounds[1:][is_removed_run]
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        output_offsets = offsets - sizes_to_offsets(stops - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_column(spans, span_offsets),
                "kept": binary_column(data[~removal_mask], output_offsets),
            }
        )


def remove_repeats(
    docs: DataFrame, min_length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes per row.

    A byte is removed if it is in a substring of ``min_length`` bytes that also occurs in a document
    with a smaller id. Matches are computed on the original input and never cross document
    boundaries; text repeated only within one document is retained. A span can end inside a
    multi-byte character, so ``kept`` is binary.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other,
    and a row with a null id is neither matched nor modified. Other columns are ignored.
    """
    duplicates = find_repeat_groups(
        docs, min_length, later_only=True, shard_bytes=shard_bytes
    )
    spans_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set(struct("start", "length")).alias("found")
    )
    docs_with_spans = join_lookup(
        _encode_documents(docs), spans_by_doc, ["doc_id", "text_hash"]
    )
    return docs_with_spans.mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary",
    )
