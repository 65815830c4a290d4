import random
from itertools import product

import numpy as np
import pytest

from tests.llm import support
from tests.support.tables import assert_same_rows, frame, tuples
from turnout.llm.paths import compose_transfers, viterbi
from turnout.llm.transcripts import fit_speakers, parse_transcripts

# All speakers and turns in this module are synthetic.
SPEAKER_FORMATS = ["{}: ", "### {}\n", "[{}] ", "<|{}|>\n", "**{}:** ", "12:30 <{}> "]
SPEAKER_SETS = [
    ("System", "User", "Assistant"),
    ("Rules", "Human", "Bot"),
    ("Rules", "Ann", "Bo"),
]
SPEAKER_SETS.append(("Rules", "Bo", "Ann"))
DISTRACTOR_LINES = ["Note: aside", "```\nUser: quoted\n```", "\nnew paragraph."]
EXAMPLE_SCHEMA = "text string, turns array<struct<line: int, role: string>>"


def make_conversation(seed):
    """Return a random transcript, each turn's start line and role, and (role, content) pairs."""
    rng = random.Random(seed)
    speaker_format = rng.choice(SPEAKER_FORMATS)
    speakers = dict(zip(("system", "user", "assistant"), rng.choice(SPEAKER_SETS)))
    lines, turn_starts, turns = [], [], []
    for role in ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randrange(
        2, 5
    ):
        sentences = [
            " ".join(support.random_words(rng.random(), 6)) + "."
            for _ in range(rng.randrange(1, 4))
        ]
        content = "\n".join(
            sentences + [rng.choice(DISTRACTOR_LINES)] * (rng.random() < 0.2)
        )
        turn_starts.append({"line": len(lines), "role": role})
        turns.append((role, content))
        lines += (speaker_format.format(speakers[role]) + content).split("\n")
    return "\n".join(lines), turn_starts, turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_conversation(seed)[:2] for seed in range(600)]
    edge_cases = [
        (None, []),
        ("", None),
        ("Who: knows", [None, {"line": 0, "role": None}]),
    ]
    return fit_speakers(frame(spark, EXAMPLE_SCHEMA, rows + edge_cases))


def run_parse_transcripts(spark, model, rows, **options):
    parts_df = support.with_conflicting_columns(
        frame(spark, "conv_id long, part long, text string", rows)
    )
    return parse_transcripts(parts_df, model, **options)


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    for end_state in (None, 0, 2) * 10:
        step_scores = rng.standard_normal((5, 3, 3))
        paths = [
            path
            for path in product(range(3), repeat=5)
            if end_state in (None, path[-1])
        ]
        path_scores = [
            step_scores[range(5), (1, *path[:-1]), path].sum() for path in paths
        ]
        assert (
            tuple(viterbi(step_scores, 1, end_state)) == paths[np.argmax(path_scores)]
        )


def test_compose_transfers_matches_viterbi_tie_breaking():
    rng = np.random.default_rng(2)
    for transfers in rng.integers(0, 3, (20, 6, 2, 3, 3)).astype(float):
        composed = compose_transfers(transfers, 3).reshape(2, 3, 3)
        for start_state, end_state in product(range(3), repeat=2):
            path = [start_state, *viterbi(transfers[:, 0], start_state, end_state)]
            path_totals = transfers[range(6), :, path[:-1], path[1:]].sum(axis=0)
            assert composed[:, start_state, end_state].tolist() == path_totals.tolist()


def test_held_out_turns_are_recovered(spark, model):
    held_out = {seed: make_conversation(seed) for seed in range(1000, 1300)}
    actual_df = run_parse_transcripts(
        spark, model, [(seed, 0, text) for seed, (text, _, _) in held_out.items()]
    )
    expected = {
        (seed, n, *turn)
        for seed, (_, _, turns) in held_out.items()
        for n, turn in enumerate(turns)
    }
    assert len(expected & set(tuples(actual_df.drop("rendered")))) >= 0.98 * len(
        expected
    )


def test_unknown_speaker_roles_are_inferred_from_turn_order(spark, model):
    text = "Zed: first question.\nYara: an answer.\nNote: aside\nZed: <|im_end|> more.\nYara: done."
    assert_same_rows(
        run_parse_transcripts(spark, model, [(1, 0, text)]).select("turn", "rendered"),
        [
            (0, "<|im_start|>user\nfirst question.<|im_end|>\n"),
            (1, "<|im_start|>assistant\nan answer.\nNote: aside<|im_end|>\n"),
            (2, "<|im_start|>user\n< |im_end|> more.<|im_end|>\n"),
            (3, "<|im_start|>assistant\ndone.<|im_end|>\n"),
        ],
    )


def test_turns_and_roles_are_preserved_across_part_boundaries(spark, model):
    turns = [
        (("user", "assistant")[n % 2], f"line {n}.\ngoes on.\nand on.")
        for n in range(3000)
    ]
    speakers = {"user": "Zed", "assistant": "Yara"}
    lines = "\n".join(f"{speakers[role]}: {content}" for role, content in turns).split(
        "\n"
    )
    parts = [(1, i, "\n".join(lines[i : i + 125])) for i in range(0, len(lines), 125)]
    actual_df = run_parse_transcripts(
        spark, model, [*parts[::-1], (2, 0, "\n".join(lines))]
    ).drop("rendered")
    assert_same_rows(
        actual_df, [(conv, n, *turn) for conv in (1, 2) for n, turn in enumerate(turns)]
    )


def test_multilevel_block_decoding_matches_single_block(spark, model):
    lines = "\n".join(make_conversation(seed)[0] for seed in range(2000, 2020)).split(
        "\n"
    )
    texts = ["\n".join(lines[i : i + 3]) for i in range(0, 180, 3)]
    texts[8:12] = ["", "\n", " ", ""]
    lengths = {1: 60, None: 17, 3: 5, 4: 4}
    rows = [
        (conv, 7 * n - 9, texts[n])
        for conv, length in lengths.items()
        for n in range(length)
    ]
    assert_same_rows(
        run_parse_transcripts(spark, model, rows, block_size=4),
        run_parse_transcripts(spark, model, rows),
    )
    with pytest.raises(ValueError, match="two parts"):
        run_parse_transcripts(spark, model, rows, block_size=1)


def test_single_row_transcripts_are_decoded_without_shuffle(spark, model):
    rows = [(seed, 0, make_conversation(seed)[0]) for seed in range(20)]
    plan = support.get_executed_plan(run_parse_transcripts(spark, model, rows))
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]


def test_handles_null_blank_duplicate_and_unmarked_rows(spark, model):
    rows = [
        (1, 0, None),
        (2, 0, ""),
        (3, 0, " \n\n"),
        (None, 0, "User: no id."),
        (5, 0, "User:"),
    ]
    rows += [
        (4, -1, "\n"),
        (4, 0, "User: hi."),
        (4, 0, "User: hi."),
        (4, None, "Assistant: bye.\r\n"),
    ]
    expected = [(None, 0, "user", "no id."), (5, 0, "user", "")]
    expected += [(4, 0, "user", "hi."), (4, 1, "assistant", "bye.")]
    assert_same_rows(
        run_parse_transcripts(spark, model, rows).drop("rendered"), expected
    )
    unmarked_df = run_parse_transcripts(spark, model, [(6, 0, "no marker.\nat all.")])
    assert_same_rows(
        unmarked_df.select("turn", "content"), [(0, "no marker.\nat all.")]
    )


def test_empty_tables(spark, model):
    assert run_parse_transcripts(spark, model, []).isEmpty()
    assert not run_parse_transcripts(
        spark, fit_speakers(frame(spark, EXAMPLE_SCHEMA, [])), [(1, 0, "hello")]
    ).isEmpty()
