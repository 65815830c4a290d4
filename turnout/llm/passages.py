"""Partition a corpus so that all occurrences of a repeated substring are co-located.

Each text window selects an *anchor*, a shorter substring chosen by content alone, and adjacent
windows usually select the same one (mod-minimizers; Groot Koerkamp and Pibiri, 2024). A window can
repeat only if its anchor does. Each repeated anchor is assigned a shard key (the ``home`` column)
identifying the first segment that contains it. Consecutive windows with the same shard key form a
passage, so a duplicated paragraph is shuffled whole to the same shard as its original, while unique
text is left out of that shuffle.

There is roughly one anchor per 15 bytes, too many to store one per row. Texts are therefore packed
into slabs, and each slab emits its distinct anchors as one packed block per hash range.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import repartition_full_parallelism
from turnout.llm.batches import (
    Batches,
    binary_column,
    flatten_bytes,
    list_column,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_batches,
)
from turnout.llm.shingles import GOLDEN_GAMMA, uint64_windows, mix64

_PROBE_BYTES = 5
_SEGMENT_BYTES = 1 << 14
_SLAB_BYTES = 1 << 20
_SLABS_PER_RANGE = 8
_SEGMENT_COLUMNS = ("doc_id", "text_hash", "start")

_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u8"), ("segment", "<u2")])
_ASSIGNMENT_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<i8")])


def _split_into_segments(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping segments of bounded size, with each window in exactly one."""

    def build_segment(start: Column) -> Column:
        data = substring("data", start + 1, _SEGMENT_BYTES + window - 1)
        return struct(start.cast("long").alias("start"), data.alias("data"))

    starts = sequence(lit(0), length("data") - window, lit(_SEGMENT_BYTES))
    eligible_docs = docs.filter(col("doc_id").isNotNull() & (length("data") >= window))
    return eligible_docs.select(
        "doc_id", "text_hash", inline(transform(starts, build_segment))
    )


def _pack_slabs(batches: Batches) -> Batches:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in slice_batches(batches, "data", _SLAB_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        columns = {name: batch[name] for name in _SEGMENT_COLUMNS} | {
            "offsets": offsets
        }
        slab = {
            name: list_column(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
        yield pa.record_batch(slab | {"data": [compressor.compress(data)]})


class _Slab:
    """A decompressed slab, split into runs of consecutive windows that share an anchor."""

    def __init__(self, slabs: pa.RecordBatch | pa.Table, row: int, window: int):
        self.id = slabs["slab"][row].as_py()
        self.data = np.frombuffer(
            zstandard.decompress(slabs["data"][row].as_py()), np.uint8
        )
        self.offsets = slabs["offsets"][row].values.to_numpy()
        n_candidates = (window - _PROBE_BYTES + 1) // 2
        byte_ngrams = uint64_windows(self.data)
        shifts = _anchor_offsets(byte_ngrams, n_candidates)[
            : len(self.data) - window + 1
        ]

        ends = self.offsets[1:] - window + 1
        is_boundary = np.ones(len(shifts) + 1, bool)
        is_boundary[1:-1] = shifts[1:] + 1 != shifts[:-1]
        is_boundary[self.offsets[:-1]] = is_boundary[ends] = True
        bounds = np.flatnonzero(is_boundary)
        segments = np.searchsorted(self.offsets, bounds[:-1], "right") - 1
        in_segment = bounds[:-1] < ends[segments]
        self.starts = bounds[:-1][in_segment]
        self.stops = bounds[1:][in_segment]
        self.segments = segments[in_segment]

        anchor_starts = self.starts + shifts[self.starts]
        anchor_length = window - n_candidates + 1
        self.anchors = np.zeros(len(anchor_starts), np.uint64)
        for offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
            self.anchors = mix64(self.anchors + byte_ngrams[anchor_starts + offset])

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate the anchors.

        Returns the sorted distinct anchors, the first segment and run count of each, and the
        inverse index mapping each run to its anchor.
        """
        order = np.argsort(self.anchors)
        offsets = find_run_offsets(self.anchors[order])
        counts = np.diff(offsets)
        inverse = np.empty(len(order), np.int64)
        inverse[order] = np.repeat(np.arange(len(counts)), counts)
        segments = np.minimum.reduceat(self.segments[order], offsets[:-1])
        return self.anchors[order[offsets[:-1]]], segments, counts, inverse


def _anchor_offsets(byte_ngrams: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return each window's anchor offset: its minimum probe hash position mod ``n_candidates``."""
    positions = np.arange(len(byte_ngrams), dtype=np.uint32)
    min_keys = (byte_ngrams & np.uint64((1 << 8 * _PROBE_BYTES) - 1)) * GOLDEN_GAMMA
    min_keys &= np.uint64(0xFFFFFFFF << 32)
    min_keys |= positions
    covered = 1
    while step := min(covered, 2 * n_candidates - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    shifts = min_keys.astype(np.uint32) - positions[: len(min_keys)]
    return np.minimum(shifts, shifts - n_candidates)


def _shard_key(slab_ids: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return a shard key per segment. Collisions are harmless: the passages just share a shard."""
    return (mix64(slab_ids.astype(np.uint64)) << 16).view(np.int64) | segments


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype=dtype))


def _emit_anchors(batches: Batches, window: int, n_ranges: int) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            slab = _Slab(batch, row, window)
            anchors, segments, _, _ = slab.distinct()
            range_ids = ((anchors >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)
            offsets = find_run_offsets(range_ids)
            blocks = binary_column(
                _to_structured_array(_OCCURRENCE_DTYPE, anchors, segments), offsets
            )
            slab_ids = np.full(len(blocks), slab.id)
            yield pa.record_batch(
                {"range": range_ids[offsets[:-1]], "slab": slab_ids, "block": blocks}
            )


def _assign_shard_keys(blocks: pa.Table) -> pa.Table:
    """Return each slab's shard key assignments for anchors that also occur in another slab."""
    data, offsets = flatten_bytes(blocks["block"].combine_chunks())
    occurrences = data.view(_OCCURRENCE_DTYPE)
    offsets = offsets // _OCCURRENCE_DTYPE.itemsize
    shard_keys = _shard_key(
        np.repeat(blocks["slab"].to_numpy(), np.diff(offsets)), occurrences["segment"]
    )
    order = np.argsort(occurrences["anchor"])
    run_offsets = find_run_offsets(occurrences["anchor"][order])
    counts = np.diff(run_offsets)
    shard_keys[order] = np.repeat(
        np.minimum.reduceat(shard_keys[order], run_offsets[:-1]), counts
    )
    shared = np.sort(order[np.repeat(counts > 1, counts)])
    assignments = _to_structured_array(
        _ASSIGNMENT_DTYPE, occurrences["anchor"][shared], shard_keys[shared]
    )
    offsets = np.searchsorted(shared, offsets)
    assignment_blocks = pa.table(
        {"slab": blocks["slab"], "block": binary_column(assignments, offsets)}
    )
    return assignment_blocks.filter(np.diff(offsets) > 0)


def _extract_passages(
    slabs: pa.Table, assignment_blocks: pa.Table, window: int
) -> pa.Table:
    slab = _Slab(slabs, 0, window)
    anchors, segments, counts, inverse = slab.distinct()
    shard_keys = _shard_key(np.array([slab.id]), segments)
    repeated = counts > 1
    assignments = np.frombuffer(
        b"".join(assignment_blocks["block"].to_pylist()), _ASSIGNMENT_DTYPE
    )
    assigned_indices = np.searchsorted(anchors, assignments["anchor"])
    shard_keys[assigned_indices], repeated[assigned_indices] = assignments["home"], True

    shard_keys = shard_keys[inverse]
    repeated = repeated[inverse]
    bounds = find_run_offsets(slab.segments, repeated, shard_keys)
    is_candidate = repeated[bounds[:-1]]
    first = bounds[:-1][is_candidate]
    last = bounds[1:][is_candidate] - 1
    starts, segments = slab.starts[first], slab.segments[first]
    sizes = slab.stops[last] - starts + window - 1
    passages = {
        name: slabs[name][0].values.to_numpy()[segments] for name in _SEGMENT_COLUMNS
    }
    passages["start"] += starts - slab.offsets[segments]
    data = binary_column(
        slab.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    )
    return pa.table(passages | {"home": shard_keys[first], "data": data})


def find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Find passages that may contain repeated substrings.

    ``docs`` must have ``doc_id``, ``text_hash`` and a binary ``data`` column. The result has
    ``doc_id``, ``text_hash``, ``start``, ``home`` and ``data``. Each occurrence of a repeated
    ``window``-byte substring lies in exactly one passage, and all of those passages have the same
    shard key (``home``).
    """
    if window < 16:
        raise ValueError("Repeats must be at least 16 bytes long")
    array_fields = "".join(
        f"{name} array<long>, " for name in (*_SEGMENT_COLUMNS, "offsets")
    )
    slabs = _split_into_segments(docs, window).mapInArrow(
        _pack_slabs, f"{array_fields}data binary"
    )
    slabs = materialise(slabs.withColumn("slab", monotonically_increasing_id()))

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(2 * n_partitions, slabs.count() // _SLABS_PER_RANGE)
    emit_anchors = partial(_emit_anchors, window=window, n_ranges=n_ranges)
    blocks = slabs.mapInArrow(emit_anchors, "range long, slab long, block binary")
    assignments = blocks.groupBy("range").applyInArrow(
        _assign_shard_keys, "slab long, block binary"
    )
    cogrouped = (
        repartition_full_parallelism(slabs, ["slab"])
        .groupBy("slab")
        .cogroup(materialise(assignments).groupBy("slab"))
    )
    return cogrouped.applyInArrow(
        lambda slab, assignment_blocks: _extract_passages(
            slab, assignment_blocks, window
        ),
        "doc_id long, text_hash long, start long, home long, data binary",
    )
