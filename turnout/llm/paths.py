"""Viterbi decoding of conversations, including those too long for one task.

Each segment of lines is summarised by a *transfer*: two matrices holding, for every pair of entry
and exit states, the best path score and the number of turns started along that path. Transfers are
composable, so a conversation's segments are merged in blocks, level by level, until one block
remains. Its best path is then propagated back down. No task processes more than one block of a
conversation at a time.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import join_lookup, semi_join

START_STATE = 0
_BLOCK_KEY = ["conv_id", "block"]


def viterbi(
    steps: Iterable[np.ndarray], start_state: int, end_state: int | None = None
) -> list[int]:
    """Return the state after each step on the best path from ``start_state`` to ``end_state``.

    If ``end_state`` is None, the path may end in any state.
    """
    scores, backpointers = None, []
    for step in steps:
        if scores is None:
            scores = np.where(np.arange(len(step)) == start_state, 0.0, -np.inf)
        candidates = scores[:, None] + step
        backpointers.append(candidates.argmax(axis=0).astype(np.uint8).tobytes())
        scores = candidates.max(axis=0)
    if not backpointers:
        return []
    states = [int(scores.argmax()) if end_state is None else end_state]
    for prev_states in reversed(backpointers[1:]):
        states.append(prev_states[states[-1]])
    return states[::-1]


def compose_transfers(
    transfers: Iterable[Sequence[np.ndarray]], n_states: int
) -> np.ndarray:
    """Compose the score and turn count matrices of consecutive segments into a flattened transfer.

    Addition order and tie-breaking match ``viterbi``, so turns are counted along the same paths.
    """
    source, target = np.indices((n_states, n_states))
    best_scores = np.where(source == target, 0.0, -np.inf)
    turn_counts = np.zeros((n_states, n_states))
    for scores, turns in transfers:
        candidates = best_scores[:, :, None] + scores
        via = candidates.argmax(axis=1)
        best_scores = candidates[source, via, target]
        turn_counts = turn_counts[source, via] + turns[via, target]
    return np.stack([best_scores, turn_counts]).ravel()


def default_boundary_states() -> dict[str, Column]:
    """Return the boundary columns for a segment that spans an entire conversation."""
    defaults = {"before": START_STATE, "last": None, "earlier": 0}
    return {name: lit(value).cast("long") for name, value in defaults.items()}


def decode_boundary_states(
    segments: DataFrame, n_states: int, block_size: int
) -> DataFrame:
    """Replace each segment's ``transfer`` with its decoded boundary columns.

    These are ``before`` (entry state), ``last`` (exit state) and ``earlier`` (number of preceding
    turns). ``place`` is the zero-based index of a segment within its ``conv_id``. ``segments``
    should already be materialised.
    """

    def sort_and_unpack(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
        ordered = block.sort_by("place")
        values = ordered["transfer"].combine_chunks().flatten().to_numpy()
        return ordered.drop_columns("transfer"), values.reshape(
            -1, 2, n_states, n_states
        )

    def merge_block(block: pa.Table) -> pa.Table:
        rows, transfers = sort_and_unpack(block)
        merged = (
            rows.slice(0, 1).select(_BLOCK_KEY).rename_columns(["conv_id", "place"])
        )
        return merged.append_column(
            "transfer", pa.array([compose_transfers(transfers, n_states)])
        )

    def decode_block(block: pa.Table) -> pa.Table:
        rows, transfers = sort_and_unpack(block)
        (first_row,) = rows.slice(0, 1).to_pylist()
        path = [
            first_row["before"],
            *viterbi(transfers[:, 0], first_row["before"], first_row["last"]),
        ]
        turn_counts = transfers[range(len(rows)), 1, path[:-1], path[1:]].astype(
            np.int64
        )
        turn_offsets = first_row["earlier"] + turn_counts.cumsum() - turn_counts
        boundaries = {"before": path[:-1], "last": path[1:], "earlier": turn_offsets}
        return pa.table(
            {name: boundaries.get(name, rows[name]) for name in rows.column_names}
        )

    blocks = segments.withColumn("block", expr(f"place div {block_size}"))
    overflow = segments.filter(col("place") == block_size)
    if overflow.isEmpty():
        blocks = blocks.withColumns(default_boundary_states())
    else:
        transfer_schema = segments.select("conv_id", "place", "transfer").schema
        multi_block_groups = semi_join(blocks, overflow, ["conv_id"]).groupBy(
            _BLOCK_KEY
        )
        block_states = decode_boundary_states(
            materialise(multi_block_groups.applyInArrow(merge_block, transfer_schema)),
            n_states,
            block_size,
        )
        blocks = join_lookup(
            blocks, block_states.withColumnRenamed("place", "block"), _BLOCK_KEY
        )
        blocks = blocks.fillna({"before": START_STATE, "earlier": 0})
    output_schema = blocks.drop("transfer").schema.toNullable()
    return (
        blocks.groupBy(_BLOCK_KEY)
        .applyInArrow(decode_block, output_schema)
        .drop("block")
    )
