"""Utilities for processing Arrow batches in bounded slices and text as flat arrays.

Variable-length sequences are stored as one values array plus ``offsets``, where sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
# Minimum size counted per row, which also bounds the number of rows in a slice.
_ROW_BYTES = 256


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sequence sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array containing each sequence's raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices holding at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            row_sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
                8
            )
        else:
            row_sizes = pc.binary_length(values).fill_null(0).to_numpy()
        byte_offsets = sizes_to_offsets(np.maximum(row_sizes, _ROW_BYTES))[:-1]
        for start, stop in pairwise(find_run_offsets(byte_offsets // max_bytes)):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by a numeric key so that no group spans two batches.

    Yields each batch with its group offsets. The caller must ensure group sizes are bounded.
    """
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = find_run_offsets(*(batch[name].to_numpy() for name in key))[:-1]
        pending = batch.slice(offsets[-1])
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def add_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    added_schema: str,
    keep_input: bool = False,
) -> DataFrame:
    """Add the columns that ``compute`` derives from slices of ``input_col``, without a shuffle.

    ``added_schema`` is their schema as DDL. They replace existing columns of the same name.
    """
    fields = StructType.fromDDL(added_schema)
    df = df.drop(*fields.names)
    retained_schema = df.schema if keep_input else df.drop(input_col).schema
    indices = [
        idx for idx, name in enumerate(df.columns) if name in retained_schema.names
    ]
    names = [*retained_schema.names, *fields.names]
    source = str(df.columns.index(input_col))

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, source):
            yield pa.record_batch(
                [*batch.select(indices).columns, *compute(batch[source])], names
            )

    # Rename columns by position, since PySpark cannot pass a column with a dot in its name.
    renamed = df.toDF(*map(str, range(len(df.columns))))
    return renamed.mapInArrow(append_columns, StructType([*retained_schema, *fields]))
