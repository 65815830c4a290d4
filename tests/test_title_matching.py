"""Tests for word overlap, fuzzy matching, components and mapping chains against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support.tables import assert_same_rows, frame, tuples
from turnout.learning.name_matches import candidate_pairs
from turnout.operators.components import connected_components
from turnout.operators.lookup_audits import resolve_chains
from turnout.operators.spelling import find_nearest_spelling, find_similar_spellings
from turnout.operators.word_overlap import find_nearest_titles, cluster_titles
from turnout.schemas import MAPPINGS

TITLES_SCHEMA = "club_id long, session_name string"


@pytest.fixture
def titles(spark):
    return lambda names, club=1: frame(
        spark, TITLES_SCHEMA, [(club, name) for name in names]
    )


def random_titles(seed, count):
    """Generate titles of 1 to 18 words, many of them small edits of an earlier title."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(45)]
    generated = [[]]
    for i in range(count):
        retained = [word for word in rng.choice(generated) if rng.random() < 0.85]
        edited = retained + rng.sample(
            [*vocabulary, *[f"own{i}"] * 20], rng.randrange(3)
        )
        generated.append(
            rng.choice([edited, edited, rng.sample(vocabulary, rng.randint(1, 18))])
        )
    return list(dict.fromkeys(" ".join(words) for words in generated))


def overlap(a, b):
    words_a, words_b = set(a.split()), set(b.split())
    return Fraction(len(words_a & words_b), len(words_a | words_b) or 1)


def groups_from_labels(labels):
    groups = {}
    for member, label in labels:
        groups.setdefault(label, set()).add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def groups_from_edges(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return groups_from_labels(components.items())


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4)])
def test_nearest_titles_match_brute_force(titles, threshold):
    names = random_titles(1, 900)
    queries = names[::2]
    candidates = names[1::2] + names[:20:2]
    best = [
        min((-overlap(query, c), c, query) for c in candidates) for query in queries
    ]
    other_club_df = titles(queries, club=2)
    assert_same_rows(
        find_nearest_titles(
            titles(queries), titles(candidates).union(other_club_df), threshold
        ),
        [
            (
                (1, query, match, float(-neg_sim))
                if -neg_sim >= threshold
                else (1, query, None, None)
            )
            for neg_sim, match, query in best
        ],
    )


def test_title_clusters_match_brute_force(titles):
    names = random_titles(2, 700)
    threshold = Fraction(2, 3)
    clusters_df = cluster_titles(titles(names), threshold).select(
        "session_name", "family"
    )
    edges = [pair for pair in combinations(names, 2) if overlap(*pair) >= threshold]
    assert groups_from_labels(tuples(clusters_df)) == groups_from_edges(edges)


def test_nearest_titles_avoids_pairwise_join_on_near_duplicates(spark):
    """Enumerating all similar pairs in this input would produce billions of rows."""
    note = " ".join(f"note{i}" for i in range(30))
    candidates = spark.range(100_000).selectExpr(
        "1L as club_id",
        f"concat('town', id, if(id < 90000, ' swim drills', ' {note}')) as session_name",
    )
    queries = candidates.selectExpr(
        "club_id", "concat('new', session_name) as session_name"
    )
    df = (
        find_nearest_titles(queries, candidates, Fraction(1, 2))
        .groupBy("nearest_title")
        .count()
    )
    assert dict(tuples(df)) == {
        "town0 swim drills": 90_000,
        f"town90000 {note}": 10_000,
    }


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1001 + n) for n in range(50)]
        + [(-1, -1)]
    )
    labels = tuples(connected_components(frame(spark, "a long, b long", edges)))
    assert groups_from_labels(labels) == groups_from_edges(edges)
    assert (-1, -1) in labels


def test_resolves_long_chains_and_flags_all_paths_into_cycles(spark):
    chain = [(1, f"t{n}", f"t{n + 1}") for n in range(37)]
    cyclic = [(2, "t0", "t1"), (2, "t1", "t2"), (2, "t2", "t3"), (2, "t3", "t1")]
    inactive = [(1, "t37", "__SKIP__"), (1, "same", "same"), (1, "blank", None)]
    assert_same_rows(
        resolve_chains(frame(spark, MAPPINGS, chain + cyclic + inactive)),
        [(*mapping, "t37", 37 - n, False) for n, mapping in enumerate(chain)]
        + [(*mapping, None, None, True) for mapping in cyclic],
    )


def test_matches_typos_among_near_duplicates(titles):
    rng = random.Random(3)
    towns = ["".join(rng.choices("abcdefghijklmnop", k=10)) for _ in range(3000)]
    canonical = titles([f"{town} Open Water Endurance Swim" for town in towns], club=2)
    typos = titles(
        [f"{town} Open Water Endurnce Swim" for town in towns[:100]] + ["", "Quiz"]
    )
    matches = {
        row[1]: row[2] for row in tuples(find_nearest_spelling(typos, canonical, 0.6))
    }
    assert matches.pop("") is None and matches.pop("Quiz") is None
    assert sum(typo[:10] == nearest[:10] for typo, nearest in matches.items()) >= 90


def test_finds_case_insensitive_exact_match_among_near_duplicates(titles):
    note = "".join(random.Random(4).choices("abcdefghijklmnop ", k=900))
    names = [f"{note} {i}" for i in range(400)]
    df = find_nearest_spelling(
        titles([name.upper() for name in names[::20]]), titles(names), 0.6
    )
    assert {row[3] for row in tuples(df)} == {1.0}


def test_abbreviation_candidates_are_independent_of_club_size(titles):
    expansions = {
        "OWS": "Open Water Swim",
        "HRR": "Hill Repeat Run",
        "ITR": "Indoor Turbo Ride",
    }
    queries = titles(["Quiz"], club=32)
    candidates = titles(["Quiz"], club=2)
    for size in (32, 33, 5000):
        queries = queries.union(titles(list(expansions), club=size))
        fillers = [f"Squad {i}" for i in range(size - len(expansions))]
        candidates = candidates.union(
            titles([*expansions.values(), *fillers], club=size)
        )
    expected = [
        (size, *pair, 0.0) for size in (32, 33, 5000) for pair in expansions.items()
    ]
    assert_same_rows(find_similar_spellings(queries, candidates, ["club_id"]), expected)


SPRINTS = [
    "Sprint Pedals",
    "Sprint Pedals Junior",
    "Sprint Pedals Senior",
    "Rowing",
    "Late Swim",
]


def test_finds_substring_match_despite_unrelated_rare_trigram(titles):
    queries = titles(["Sprint Pedals - bring water, a pump and two spare tubes"])
    matches = find_similar_spellings(queries, titles(SPRINTS), ["club_id"])
    assert "Sprint Pedals" in {row[2] for row in tuples(matches)}


def test_scores_each_canonical_title_in_club_once(titles):
    queries = ["Sprint Pedals - bring water", "Sprnt Pedls - bring water", ""]
    queries += [f"Group {i}" for i in range(130)]
    candidates = SPRINTS + [f"Squad {i}" for i in range(260)]
    pairs = candidate_pairs(
        titles(queries * 2), titles(candidates).union(titles(["Quiz"], club=2))
    )
    assert_same_rows(
        pairs.drop("signals"), [(1, a, b) for a in queries for b in candidates]
    )


def test_nearest_spelling_avoids_pairwise_join_on_near_duplicates(spark):
    ids = spark.range(100_000, 200_000)
    candidates = ids.selectExpr(
        "concat('Open Water Endurance Swim ', id) as session_name"
    )
    queries = candidates.selectExpr(
        "translate(session_name, '0123456789', 'αβγδεζηθικ') session_name"
    )
    assert (
        find_nearest_spelling(queries, candidates, 0.6)
        .filter("similarity > 0.7")
        .count()
        == 100_000
    )
