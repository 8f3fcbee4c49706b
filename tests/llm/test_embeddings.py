"""Test embedding deduplication against exact all-pairs cosine similarity."""

import numpy as np
import pytest

from tests.helpers import to_multiset, create_df
from tests.llm import corpus
from tierline.llm import jobs
from tierline.llm.binary_codes import Quantizer, may_reach_threshold, normalize_rows
from tierline.llm.embeddings import CosineSimilarityConfig, group_similar_embeddings

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def clustered():
    """Generate labelled vectors with a mix of similarities.

    A third form one dense cluster; the rest are near-threshold clusters, duplicates and noise.
    """
    rng = np.random.default_rng(8)
    noise_scales = [0.03] * 220 + [0.14] * 120 + [0.2] * 40
    centroids = np.repeat(rng.normal(size=(4, 24)), [260, 40, 40, 40], axis=0)
    points = (
        centroids + rng.normal(size=centroids.shape) * np.array(noise_scales)[:, None]
    )
    vectors = rng.permutation(
        np.vstack([points, points[210:250], rng.normal(size=(240, 24))])
    )
    return vectors, (rng.random(len(vectors)) < 0.15).astype(int)


@pytest.mark.parametrize(
    "closeness",
    [
        CosineSimilarityConfig(cell_points=1_000),
        CosineSimilarityConfig(cell_points=20),
        CosineSimilarityConfig(0.98, 1e-7, 20, 1),
    ],
    ids=["one_cell", "many_cells", "many_cells_without_cliques"],
)
def test_neighbour_counts_and_groups_match_brute_force(spark, closeness):
    vectors, labels = clustered()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    group_ids = corpus.find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    df = create_df(
        spark, VECTORS_SCHEMA, list(zip(group_ids, vectors.tolist(), labels.tolist()))
    )
    actual = group_similar_embeddings(df, "label", closeness).collect()
    assert to_multiset(actual) == to_multiset(
        (n, adjacency[n].sum() - 1, group_ids[n], group_ids[n] == n) for n in group_ids
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [
        (33, [1.0, 2.0], 2),
        (34, [-1.0, -2.0], 1),
        (None, [1.0, 2.0], 1),
        (35, [4.0], 1),
    ]
    duplicates = [(2, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (1, [1e300, 2e300], 1)]
    df = corpus.with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, singletons + duplicates)
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (n, 2, 1, n == 1) for n in (1, 2, 2)
    ]
    assert to_multiset(group_similar_embeddings(df, "label").collect()) == to_multiset(
        expected
    )
    assert group_similar_embeddings(df.limit(0)).isEmpty()


def test_estimates_are_unbiased_over_rotations():
    left, right = normalize_rows(np.random.default_rng(1).normal(size=(2, 16)) + 1)[
        :, None
    ]

    def round_trip(seed, unit_vector):
        quantizer = Quantizer.of(16, seed)
        return quantizer.reconstruct(*quantizer.encode(unit_vector))[0]

    estimates = [
        round_trip(2 * n, left) @ round_trip(2 * n + 1, right) for n in range(500)
    ]
    assert np.mean(estimates) == pytest.approx((left @ right.T).item(), abs=0.01)


def test_bounds_keep_pairs_at_threshold_and_prune_unrelated_pairs():
    rng = np.random.default_rng(2)
    left = normalize_rows(rng.normal(size=(1_500, 64)))
    orthogonal = rng.normal(size=(1_500, 64))
    orthogonal = normalize_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    sides = left, 0.98 * left + np.sqrt(1 - 0.98**2) * orthogonal
    quantizers = Quantizer.of(64, 0), Quantizer.of(64, 1)
    reconstructed = [
        q.reconstruct(*q.encode(side)) for q, side in zip(quantizers, sides)
    ]
    candidate_mask = may_reach_threshold(*reconstructed, 0.98, 1e-7)
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 1_510
    assert may_reach_threshold(*reconstructed, 0.98, 0.1).diagonal().mean() > 0.9


def test_job_matches_reference_sql(spark, small_book):
    corpus.assert_matches_sql(spark, jobs.embedding_dedup, small_book, "embeddings")
