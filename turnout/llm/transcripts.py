"""Parse raw chat transcripts into turns and roles, and render them in a single format.

Lines are labelled with a hidden Markov model. Each role has two states, one for the first line of
a turn and one for continuation lines, and the states emit the features from ``transcript_lines``.
As a result, a line that only resembles a speaker marker is kept as text, and the role of an unknown
speaker is inferred from context. Viterbi decoding finds the most likely state sequence.

Single-row transcripts are decoded without a shuffle. For multipart transcripts, ``paths`` resolves
the states and turn offsets at the part boundaries, and each part is then decoded independently.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_sort,
    asc_nulls_last,
    btrim,
    col,
    collect_list,
    concat,
    inline,
    lit,
    replace,
    struct,
    xxhash64,
)

from turnout.cluster.scratch import materialise
from turnout.cluster.skew import anti_join, join_lookup, with_row_number, semi_join
from turnout.llm.batches import Batches, add_columns, slice_batches
from turnout.llm.paths import (
    START_STATE,
    decode_boundary_states,
    compose_transfers,
    default_boundary_states,
    viterbi,
)
from turnout.llm.transcript_lines import FEATURES, MISSING, ParsedLines, read_lines

ROLES = ("system", "user", "assistant")

_PART_KEY = ["conv_id", "part", "text_hash"]
_FRAGMENT_TYPE = pa.struct(
    {"opened": pa.int64(), "role": pa.string(), "content": pa.string()}
)


@dataclass(frozen=True)
class SpeakerModel:
    """HMM transition and per-feature emission log probabilities.

    State 0 is the start state. Role r starts a turn in state 2r + 1 and continues it in 2r + 2.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: list[np.ndarray]

    def steps(self, lines: ParsedLines) -> Iterator[np.ndarray]:
        """Yield a state-to-state matrix of transition plus emission scores for each line."""
        log_probs = sum(
            table[values] for table, values in zip(self.emissions, lines.features.T)
        )
        return (self.transitions + scores for scores in log_probs)

    def transfer(self, text: str) -> np.ndarray:
        """Return the best path score and its turn count for each (preceding, final) state pair."""
        starts = np.indices(self.transitions.shape)[1] % 2
        return compose_transfers(
            ((step, starts) for step in self.steps(read_lines(text))), len(starts)
        )

    def fragments(
        self, text: str, prev_state: int, last_state: int | None
    ) -> list[tuple]:
        """Split the text into turns numbered from 1. Fragment 0 continues the previous part."""
        lines = read_lines(text)
        states = viterbi(self.steps(lines), prev_state, last_state)
        boundaries = [(0, prev_state)]
        for line_idx, marker_length, state in zip(
            lines.numbers, lines.marker_lengths, states
        ):
            if state % 2:
                lines.texts[line_idx] = lines.texts[line_idx][marker_length:]
                boundaries.append((line_idx, state))
        spans = enumerate(pairwise([*boundaries, (len(lines.texts), None)]))
        return [
            (turn_idx, self.roles[(state - 1) // 2], "\n".join(lines.texts[start:stop]))
            for turn_idx, ((start, state), (stop, _)) in spans
            if state != START_STATE and start < stop
        ]


def _count_events(examples: DataFrame, roles: tuple[str, ...]) -> DataFrame:
    """Count the feature emissions and state transitions in the labelled examples."""
    start_states = {role: 2 * role_idx + 1 for role_idx, role in enumerate(roles)}

    def count_partition(batches: Batches) -> Batches:
        counts = Counter()
        for batch in slice_batches(batches, "text"):
            for example in batch.to_pylist():
                lines = read_lines(example["text"])
                state = START_STATE
                starts = {
                    turn["line"]: start_states.get(turn["role"])
                    for turn in example["turns"]
                }
                for line_idx, features in zip(lines.numbers, lines.features.tolist()):
                    continuation_state = state + state % 2 if state else None
                    prev_state = state
                    state = starts.get(line_idx, continuation_state)
                    for table_idx, value in enumerate([*features, prev_state]):
                        if state is not None and value not in (None, MISSING):
                            counts[table_idx, value, state] += 1
        if counts:
            columns = [*zip(*counts), [*counts.values()]]
            yield pa.record_batch(columns, ["table", "value", "state", "seen"])

    valid = examples.select("text", array_compact("turns").alias("turns")).dropna()
    events = valid.mapInArrow(
        count_partition, "table long, value long, state long, seen long"
    )
    return events.groupBy("table", "value", "state").agg(F.sum("seen"))


def _log_emissions(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return emission log probabilities (values by states), smoothed towards the marginal.

    An extra final row represents ``MISSING``.
    """
    marginal = (counts.sum(axis=1, keepdims=True) + 1e-9) / (
        counts.sum() + 1e-9 * len(counts)
    )
    conditional = (counts + marginal) / (counts.sum(axis=0) + 1)
    scores = np.log((1 - smoothing) * conditional + smoothing * marginal)
    # Unseen values carry no information about the state.
    scores[counts.sum(axis=1) == 0] = 0
    return np.vstack([scores, np.zeros(counts.shape[1])])


def fit_speakers(examples: DataFrame, roles: tuple[str, ...] = ROLES) -> SpeakerModel:
    """Fit the model on ``text`` labelled with ``turns``, each with its first ``line`` and ``role``.

    Counts are aggregated in Spark, so the collected result is bounded by feature cardinality.
    Rows containing a null are skipped, as are the lines of turns whose role is not in ``roles``.
    """
    num_states = 2 * len(roles) + 1
    cardinalities = [feature.values for feature in FEATURES]
    counts = [np.zeros((size, num_states)) for size in (*cardinalities, num_states)]
    for table_idx, value, state, count in _count_events(examples, roles).collect():
        counts[table_idx][value, state] = count

    # A turn can start after any state, but a continuation must follow a line of the same turn.
    source, target = np.indices((num_states, num_states))
    allowed = (target % 2 == 1) | (target > START_STATE) & (
        target == source + source % 2
    )
    transition_counts = (counts.pop() + 1) * allowed
    probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    transitions = np.log(probs, out=np.full(probs.shape, -np.inf), where=allowed)
    emissions = [
        _log_emissions(table, feature.doubt) for table, feature in zip(counts, FEATURES)
    ]
    return SpeakerModel(roles, transitions, emissions)


def _resolve_boundary_states(
    parts: DataFrame, model: SpeakerModel, block_size: int
) -> DataFrame:
    """Return each part's position (``place``) and boundary states on the Viterbi path."""

    def compute_transfers(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([*map(model.transfer, texts.to_pylist())])]

    order = [asc_nulls_last("part"), "text_hash"]
    positions = with_row_number(
        parts.select(*_PART_KEY), ["conv_id"], order, "place", start=0
    )
    transfers = add_columns(parts, "text", compute_transfers, "transfer array<double>")
    indexed_transfers = materialise(join_lookup(transfers, positions, _PART_KEY))
    return decode_boundary_states(indexed_transfers, len(model.transitions), block_size)


def _decode_parts(parts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Decode parts with known boundary states into turn fragments."""
    passthrough_schema = parts.select("conv_id", "place", "earlier").schema.toNullable()
    passthrough_cols = passthrough_schema.names

    def decode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            inputs = (batch[name].to_pylist() for name in ("text", "before", "last"))
            fragments = pa.array(
                [*map(model.fragments, *inputs)], pa.list_(_FRAGMENT_TYPE)
            )
            yield batch.select(passthrough_cols).append_column("fragments", fragments)

    fragments_ddl = (
        "fragments array<struct<opened: long, role: string, content: string>>"
    )
    decoded = parts.mapInArrow(decode, f"{passthrough_schema.toDDL()}, {fragments_ddl}")
    exploded = decoded.select(*passthrough_cols, inline("fragments"))
    return exploded.selectExpr(
        "conv_id", "earlier + opened - 1 as turn", "role", "content", "place"
    )


def _parse_single_part(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Parse single-row transcripts into turns without a shuffle."""
    return _decode_parts(
        transcripts.withColumns({"place": lit(0), **default_boundary_states()}), model
    ).drop("place")


def _parse_multipart(
    parts: DataFrame, model: SpeakerModel, block_size: int
) -> DataFrame:
    """Parse transcripts that span multiple rows into turns."""
    parts = materialise(parts.distinct())
    boundary_states = materialise(_resolve_boundary_states(parts, model, block_size))
    fragments = _decode_parts(join_lookup(parts, boundary_states, _PART_KEY), model)
    sorted_fragments = array_sort(collect_list(struct("place", "content")))
    turns = fragments.groupBy("conv_id", "turn", "role")
    return turns.agg(array_join(sorted_fragments["content"], "\n").alias("content"))


def render_turn(role: Column, content: Column) -> Column:
    """Render a turn as ChatML, escaping control tokens so the content cannot end the turn."""
    escaped = replace(content, lit("<|im_"), lit("< |im_"))
    return concat(lit("<|im_start|>"), role, lit("\n"), escaped, lit("<|im_end|>\n"))


def parse_transcripts(
    transcripts: DataFrame, model: SpeakerModel, block_size: int = 1024
) -> DataFrame:
    """Return one row per turn: ``conv_id``, ``turn``, ``role``, ``content`` and ``rendered``.

    A transcript consists of the rows sharing a ``conv_id``, ordered by ``part``, each holding
    complete lines of ``text``. Turns are numbered from 0 and may span several parts. The speaker
    marker and leading and trailing line breaks are stripped from the content. No step aggregates
    more than ``block_size`` parts of a transcript, unless they form a single turn.

    Null and blank texts produce no turns, while text without markers produces at least one.
    Rows are deduplicated. Null ``part`` values sort last, ties are broken deterministically, and
    rows with a null ``conv_id`` are treated as one conversation. Other columns are ignored.
    """
    if block_size < 2:
        raise ValueError("A block needs at least two parts")
    multipart_ids = materialise(
        transcripts.groupBy("conv_id").count().filter("count > 1")
    )
    parts = transcripts.select(
        "conv_id", "part", xxhash64("text").alias("text_hash"), "text"
    )
    parts = parts.filter("text is not null")
    turns = _parse_single_part(anti_join(parts, multipart_ids, ["conv_id"]), model)
    if not multipart_ids.isEmpty():
        merged = _parse_multipart(
            semi_join(parts, multipart_ids, ["conv_id"]), model, block_size
        )
        turns = turns.unionByName(merged)
    turns = turns.withColumn("content", btrim("content", lit("\r\n")))
    return turns.withColumn("rendered", render_turn(col("role"), col("content")))
