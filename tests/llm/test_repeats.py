import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_words,
)
from tests.support.tables import assert_same_rows, tuples
from turnout.llm import queries, repeats
from turnout.llm.batches import sizes_to_offsets
from turnout.llm.suffix_array import build_interval_tree


def reference_remove_repeats(rows, width):
    """Yield the expected (doc_id, n_bytes, spans, kept) rows by indexing every byte window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"\1" * width
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def run_remove_repeats(docs, *args):
    for doc_id, n_bytes, spans, kept_bytes in tuples(
        repeats.remove_repeats(docs, *args)
    ):
        yield doc_id, n_bytes, [
            (span["start"], span["stop"]) for span in spans
        ], kept_bytes


def reference_maximal_repeats(passages, min_length):
    occurrences_by_substring = defaultdict(list)
    offset = 0
    for passage_id, data in enumerate(passages):
        for start in range(len(data)):
            for stop in range(start + min_length, len(data) + 1):
                left = data[start - 1] if start else ("edge", passage_id)
                right = data[stop] if stop < len(data) else ("edge", passage_id)
                occurrences_by_substring[data[start:stop]].append(
                    (offset + start, left, right)
                )
        offset += len(data)
    return sorted(
        (len(substring), [position for position, _, _ in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if len({left for _, left, _ in occurrences}) > 1
        and len({right for _, _, right in occurrences}) > 1
    )


PASSAGES = st.lists(
    st.sampled_from([b"aaaa", b"abab", b"abcab", b"\0\0\0\0"]), min_size=2, max_size=9
)


@settings(deadline=None, max_examples=300)
@given(st.lists(PASSAGES.map(b"".join), min_size=1, max_size=5))
def test_interval_tree_matches_reference_maximal_repeats(passages):
    data = np.frombuffer(b"".join(passages), np.uint8)
    tree = build_interval_tree(
        data, sizes_to_offsets([*map(len, passages)]), np.arange(len(passages)), 8
    )
    positions, groups = tree.occurrences(tree.groups())
    actual = [
        (tree.length[group], sorted(positions[groups == group]))
        for group in tree.groups()
    ]
    assert sorted(actual) == reference_maximal_repeats(passages, 8)


def make_corpus():
    rng = random.Random(4)
    passage = " ".join(random_words("passage", 60))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 40_000,
        "a" * 49,
        "a" * 50,
        "ab" * 300,
        "ba" * 200,
    ]
    texts += [
        f"{' '.join(random_words(n, 9, 4))} {passage} {' '.join(random_words(-n, 9, 4))}"
        for n in range(80)
    ]
    texts += [
        " ".join(replace_random_words(random_words("near", 150), n, n % 5))
        for n in range(40)
    ]
    texts += [
        " ".join(replace_random_words(random_words("long", 12_000), n, 20))
        for n in range(3)
    ]
    texts += [f"<{passage[:size]}>" for size in (48, 49, 50, 51)]
    texts += [" ".join(random_words("own", 30) * 3), "é" * 30 + "à", "é" * 30 + "á"]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -9),
        (None, passage),
        (3, passage),
        (3, passage),
        (-50, None),
    ]


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(50, repeats.SHARD_BYTES), (50, 900), (17, 4000)]
)
def test_remove_repeats_matches_brute_force(spark, width, shard_bytes):
    docs = support.with_conflicting_columns(make_documents_df(spark, make_corpus()))
    actual = run_remove_repeats(docs, width, shard_bytes)
    assert_same_rows(actual, reference_remove_repeats(make_corpus(), width))


def test_repeat_group_includes_all_occurrences(spark):
    shared_text = " ".join(random_words(1, 40))
    docs = make_documents_df(
        spark, [(4, shared_text), (2, shared_text), (9, shared_text), (5, "other " * 3)]
    )
    groups_df = repeats.find_repeat_groups(docs)
    assert groups_df.select("repeat_id").distinct().count() == 1
    occurrences_df = groups_df.select("length", "first_doc_id", "doc_id", "start")
    assert_same_rows(
        occurrences_df, [(len(shared_text), 2, doc_id, 0) for doc_id in (2, 4, 9)]
    )


def test_handles_empty_input(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, folders):
    rows = support.read_sample_rows(folders["sample"], "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_remove_repeats(rows, 50)
    ]
    assert_same_rows(queries.repeated_substrings(spark, folders["sample"]), expected)
