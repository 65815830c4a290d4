import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_words,
)
from tests.support.tables import assert_same_rows, assert_same_table, frame, tuples
from turnout.llm import minhash, queries, tiles
from turnout.llm.minhash import SignatureLayout


def brute_force_clusters(rows, shingle_words, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    labels = support.reference_component_labels(shingles, edges)
    return [
        (doc, len(shingles[doc]), labels[doc], labels[doc] == doc) for doc in shingles
    ]


def make_corpus():
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "z" * 100_000, "z" * 99_999 + "y"]
    for group in range(25):
        words = random_words(group, 120)
        texts += [
            " ".join(replace_random_words(words, group * 10 + n_edits, n_edits))
            for n_edits in range(7)
        ]
    chain_words = random_words("chain", 400)
    texts += ["\n".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    # These pairs are exactly at the Jaccard thresholds: 17/20 three-word, 16/20 five-word shingles.
    texts += [
        " ".join(random_words(seed, size))
        for seed, size in ((-91, 22), (-91, 19), (92, 24), (92, 20))
    ]
    texts += [
        " ".join(replace_random_words(random_words("long", 60_000), seed, 300))
        for seed in range(2)
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_clusters_match_brute_force(spark, width, percent):
    rows = make_corpus()
    docs = support.with_conflicting_columns(make_documents_df(spark, rows))
    clusters_df = minhash.cluster_near_duplicates(docs, width, percent / 100)
    assert_same_rows(clusters_df, brute_force_clusters(rows, width, percent))


def test_group_exceeding_block_size_keeps_edges_not_involving_first_document(spark):
    words = random_words("crowd", 100)
    rows = [(0, " ".join(replace_random_words(words, 0, 4)))]
    rows += [
        (n, " ".join(replace_random_words(words, n, 1 + n % 4))) for n in range(1, 1200)
    ]
    clusters_df = minhash.cluster_near_duplicates(
        make_documents_df(spark, rows), 3, 0.85
    )
    assert_same_rows(clusters_df, brute_force_clusters(rows, 3, 85))


def test_hamming_join_includes_worst_case_pairs_and_excludes_pairs_beyond_radius(spark):
    layout = SignatureLayout(chunks=5, symbols=6)
    rng = np.random.default_rng(1)
    rows, expected = [], []
    for pair in range(60):
        first = rng.integers(0, 1 << 60, layout.chunks)
        second, exceeds_radius = first.copy(), pair % 2
        for chunk in range(layout.chunks):
            n_mismatches = 2 if exceeds_radius or chunk != pair % layout.chunks else 1
            for symbol in rng.choice(layout.symbols, n_mismatches, replace=False):
                second[chunk] ^= (
                    rng.integers(1, 1 << layout.bits) << symbol * layout.bits
                )
        rows += [(2 * pair, first.tolist()), (2 * pair + 1, second.tolist())]
        expected += (
            [] if exceeds_radius else [(2 * pair, 2 * pair), (2 * pair + 1, 2 * pair)]
        )
    signatures_df = frame(spark, "id long, signature array<long>", rows)
    assert_same_rows(minhash.hamming_neighbourhoods(signatures_df, layout), expected)


def test_tiles_cover_each_pair_once_unless_both_are_core(spark):
    rows = [(n % 2, n, n % 3 > 0, n, 0.2) for n in range(60)]
    members_df = frame(
        spark, "group long, id long, core boolean, payload long, weight double", rows
    )
    assignments = tuples(
        tiles.assign_tiles(members_df).select("group", "low", "high", "side", "id")
    )
    actual = [
        tuple(sorted((a[4], b[4])))
        for a, b in combinations(assignments, 2)
        if a[:3] == b[:3] and (a[1] == a[2] or a[3] != b[3])
    ]
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and not a[2] & b[2]
    ]
    assert sorted(actual) == expected


def test_handles_null_and_duplicate_ids(spark):
    text_a = " ".join(random_words(1, 30))
    text_b = " ".join(random_words(2, 30))
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (8, "alone"),
    ]
    docs = support.with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = minhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), [(None,), (1,), (1,), (8,)])


def test_handles_empty_input(spark):
    assert minhash.cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, folders):
    expected = support.run_sql_on_documents(
        folders["sample"], queries.NEAR_DUPLICATE_DOCUMENTS_SQL
    )
    assert_same_table(
        queries.near_duplicate_documents(spark, folders["sample"]).toArrow(), expected
    )
