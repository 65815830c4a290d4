import math

import numpy as np
import pytest

from tests.llm import support
from tests.support.tables import assert_same_rows, frame
from turnout.llm import queries
from turnout.llm.embeddings import near_duplicate_vectors, passes_needed

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_clusters(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    cluster_ids = support.reference_component_labels(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (n, degree, cluster_ids[n], cluster_ids[n] == n)
        for n, degree in zip(ids.tolist(), degrees)
    ]


def make_synthetic_vectors():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((400, 32))
    near_threshold = centres + 0.39 * rng.standard_normal(centres.shape)
    dense_cluster = centres[0] + rng.uniform(
        0.05, 0.45, (1800, 1)
    ) * rng.standard_normal((1800, 32))
    arc = [
        math.cos(0.3 * step) * centres[1] + math.sin(0.3 * step) * centres[2]
        for step in range(9)
    ]
    vectors = [
        *centres,
        *near_threshold,
        *dense_cluster,
        *arc,
        *[dense_cluster[7]] * 300,
        *[centres[9]] * 2,
    ]
    labelled = [(vector.tolist(), 1) for vector in vectors] + [
        (c.tolist(), 2) for c in centres[:50]
    ]
    return [
        (int(n), *row) for n, row in zip(rng.permutation(len(labelled)) - 5, labelled)
    ]


@pytest.mark.parametrize("window", [32, 256])
def test_edge_counts_and_components_match_brute_force(spark, window):
    rows = make_synthetic_vectors()
    result_df = near_duplicate_vectors(frame(spark, SCHEMA, rows), window=window)
    assert_same_rows(result_df, brute_force_clusters(rows))


@pytest.mark.parametrize("spike", [0, 200])
def test_classifies_pairs_within_quantisation_error_of_threshold(spark, spike):
    rng, rows = np.random.default_rng(5), []
    for pair in range(200):
        plane = rng.standard_normal((300, 2))
        plane[pair, 0] += spike
        base, orthogonal = np.linalg.qr(plane)[0].T
        angle = math.acos(0.93 + (1e-6 if pair % 2 else -1e-6))
        neighbour = math.cos(angle) * base + math.sin(angle) * orthogonal
        rows += [
            (2 * pair, base.tolist(), pair % 3),
            (2 * pair + 1, neighbour.tolist(), pair % 3),
        ]
    expected = brute_force_clusters(rows)
    assert sum(n_links for _, n_links, _, _ in expected) == 200
    assert_same_rows(near_duplicate_vectors(frame(spark, SCHEMA, rows)), expected)


@pytest.mark.parametrize("cones", [1, 6])
def test_finds_isolated_pairs_in_dense_regions_exceeding_window_size(spark, cones):
    rng = np.random.default_rng(8)
    vectors = 14 * np.eye(64)[np.arange(3000) % cones] + rng.standard_normal((3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    base, orthogonal = vectors[:300], vectors[300:600]
    orthogonal = orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbours = 0.931 * base + math.sqrt(1 - 0.931**2) * orthogonal
    rows = [
        (n, vector.tolist(), 1)
        for n, vector in enumerate([*base, *vectors[600:], *neighbours])
    ]
    result_df = near_duplicate_vectors(frame(spark, SCHEMA, rows), window=4)
    assert_same_rows(result_df, brute_force_clusters(rows))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (120, [1.0, 2.0], None),
        (121, [1.0, 2.0], None),
        (122, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (4, [1e300, 2e300], 1),
    ]
    rows += [(5, [1e-300, 2e-300], 1), (6, [1.0] * 5000, 1), (7, [2.0] * 5000, 1)]
    vectors_df = frame(spark, SCHEMA.replace("float", "double"), rows)
    duplicates = [(3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False), (5, 2, 3, False)]
    expected = [
        *singletons,
        (None, 0, None, True),
        *duplicates,
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    assert_same_rows(
        near_duplicate_vectors(support.with_conflicting_columns(vectors_df)), expected
    )


def test_pass_count_grows_with_vectors_per_label():
    assert (
        passes_needed(10**3, 256, 0.93, 1e-4)
        < passes_needed(10**9, 256, 0.93, 1e-4)
        < 200
    )


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(frame(spark, SCHEMA, [])).isEmpty()


def test_job_matches_brute_force(spark, folders):
    rows = support.read_sample_rows(
        folders["sample"], "embeddings", "vec_id", "embedding", "label"
    )
    result_df = queries.near_duplicate_embeddings(spark, folders["sample"])
    assert_same_rows(result_df, brute_force_clusters(rows))
