"""Tests for near-duplicate vector detection against a brute-force cosine similarity baseline."""

import math

import numpy as np
import pytest

from marquee.llm import embeddings
from marquee.llm.cones import NO_CONE, Cones
from marquee.llm.embeddings import estimate_pair_recall, near_duplicate_vectors
from marquee.llm.quantizer import ProductQuantizer, nearest_centroids
from marquee.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import lowest_ids
from tests.support import assert_rows_equal, connect_duckdb, make_dataframe

VECTORS = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_dedup(ids, matrix):
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = lowest_ids(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(adjacency)))]
    )
    return [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1).tolist())
    ]


@pytest.fixture(scope="module")
def matrix():
    """Generate vector pairs near the similarity threshold, one large cluster and a large group of exact duplicates."""
    rng = np.random.default_rng(13)
    bases = normalize_rows(rng.normal(size=(800, 30)))
    orthogonal = rng.normal(size=(800, 30))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    )
    cosines = rng.uniform(0.945, 0.96, (800, 1))
    neighbours = 7 * (cosines * bases + np.sqrt(1 - cosines**2) * orthogonal)
    cluster = bases[0] + rng.normal(scale=0.045, size=(200, 30))
    return rng.permutation(
        np.concatenate([bases, neighbours, cluster, np.tile(cluster[0], (100, 1))])
    )


def test_probing_all_lists_matches_brute_force(spark, matrix, large_plans, monkeypatch):
    monkeypatch.setattr(
        ProductQuantizer, "sufficient_probes", lambda self, *_: len(self.centres)
    )
    result_df = near_duplicate_vectors(
        make_dataframe(spark, enumerate(matrix.tolist()), VECTORS),
        max_sample_rows=32,
        tile_rows=300,
    )
    assert_rows_equal(result_df, brute_force_dedup(range(len(matrix)), matrix))


def test_default_probes_have_high_recall_near_threshold_and_no_false_positives(
    spark, matrix
):
    vectors_df = make_dataframe(spark, enumerate(matrix.tolist()), VECTORS)
    result_df = near_duplicate_vectors(vectors_df)
    expected_rows = brute_force_dedup(range(len(matrix)), matrix)
    link_counts = [
        (row.n_links, expected_row[1])
        for row, expected_row in zip(sorted(result_df.collect()), expected_rows)
    ]
    assert all(actual <= expected for actual, expected in link_counts)
    assert (
        np.mean([actual / expected for actual, expected in link_counts if expected])
        >= 0.97
    )
    actual, expected = np.sum(link_counts[::2], axis=0)
    assert (
        estimate_pair_recall(vectors_df, result_df, every=2, tile_rows=700)
        == actual / expected
    )


def test_recall_stays_high_when_table_is_much_larger_than_sample(spark):
    """With only eight sample rows per inverted list, training rows are much easier to retrieve than unseen rows."""
    rng = np.random.default_rng(21)
    bases = normalize_rows(rng.normal(size=(4000, 64)))
    orthogonal = rng.normal(size=(4000, 64))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    )
    cosines = rng.uniform(0.95, 0.96, (4000, 1))
    matrix = rng.permutation(
        np.concatenate([bases, cosines * bases + np.sqrt(1 - cosines**2) * orthogonal])
    )
    expected_counts = np.concatenate(
        [
            (chunk @ matrix.T >= 0.95).sum(axis=1) - 1
            for chunk in np.array_split(matrix, 16)
        ]
    )

    result_df = near_duplicate_vectors(
        make_dataframe(spark, enumerate(matrix.tolist()), VECTORS), max_sample_rows=512
    )
    actual_counts = np.array([row.n_links for row in sorted(result_df.collect())])
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() / expected_counts.sum() >= 0.99


def test_probes_all_lists_when_calibration_sample_is_empty(matrix):
    points = normalize_rows(matrix).astype(np.float32)
    rng = np.random.default_rng(0)
    assert (
        ProductQuantizer.fit(points, 5, rng).sufficient_probes(
            points[:0], 0.95, 0.995, rng
        )
        == 5
    )


def test_adjacent_cones_and_nearby_outliers_match_brute_force(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(
        ProductQuantizer, "sufficient_probes", lambda self, *_: len(self.centres)
    )
    rng = np.random.default_rng(5)
    axes = np.pad(
        [[math.cos(angle), math.sin(angle)] for angle in (0, 0.31, 0.62, 2)],
        [(0, 0), (0, 10)],
    )
    clusters = np.repeat(axes, 100, axis=0) + rng.normal(scale=0.01, size=(400, 12))
    outliers = axes[0] + rng.normal(scale=0.09, size=(100, 12))
    matrix = rng.permutation(np.concatenate([clusters, clusters[:20], outliers]))
    dimensions = np.full(len(matrix), 12)
    assigned_cones, candidate_mask = Cones.fit(
        normalize_rows(matrix), dimensions, 0.95
    ).place(normalize_rows(matrix), dimensions)
    assert (
        candidate_mask[assigned_cones == NO_CONE].any()
        and candidate_mask[assigned_cones != NO_CONE].any()
    )

    higher_dim_rows = [(1000, [*axes[0].tolist(), 0.0])]
    result_df = near_duplicate_vectors(
        make_dataframe(spark, [*enumerate(matrix.tolist()), *higher_dim_rows], VECTORS),
        tile_rows=60,
    )
    assert_rows_equal(
        result_df,
        [*brute_force_dedup(range(len(matrix)), matrix), (1000, 0, 1000, True)],
    )


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    original_tiles = embeddings._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tiled_df = original_tiles(*args)
        tile_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(embeddings, "_tiles", tiles_spy)
    cluster = 1 + np.random.default_rng(3).normal(scale=0.02, size=(3000, 8))
    result_df = near_duplicate_vectors(
        make_dataframe(spark, enumerate(cluster.tolist()), VECTORS), max_sample_rows=200
    )
    assert_rows_equal(
        result_df, [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)]
    )
    assert tile_row_counts == [0]


def test_pq_distances_are_within_quantization_error_and_prune_most_pairs(matrix):
    points = normalize_rows(matrix).astype(np.float32)
    quantizer = ProductQuantizer.fit(points, 1, np.random.default_rng(0))
    codes, errors = quantizer.encode(
        points, nearest_centroids(points, quantizer.centres)[:, 0]
    )
    estimates = np.sqrt(
        np.maximum(quantizer.squared_distances(codes, 0, points[:50]), 0)
    )
    assert (
        np.abs(estimates - np.linalg.norm(points[:, None] - points[:50], axis=2))
        <= errors[:, None] + 1e-3
    ).all()
    assert np.mean(estimates > math.sqrt(0.1) + errors[:, None]) > 0.9


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [
        *(
            (vec_id, vector, 0, vec_id, True)
            for vec_id, vector in enumerate(invalid_vectors * 2)
        ),
        (20, [3.0, 4.0], 4, 20, True),
        (21, [3e300, 4e300], 4, 20, False),
        (22, [3e-320, 4e-320], 4, 20, False),
        (23, [3.0, 4.1], 4, 20, False),
        (23, [3.0, 4.1], 4, 20, False),
        (24, [3.0, 4.0, 0.0], 0, 24, True),
        (25, [-3.0, -4.0], 0, 25, True),
        (None, [3.0, 4.0], 0, None, True),
    ]
    result_df = near_duplicate_vectors(
        make_dataframe(spark, [case[:2] for case in cases], VECTORS)
    )
    assert_rows_equal(result_df, [(case[0], *case[2:]) for case in cases])


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    ids, vectors = zip(
        *connect_duckdb(small_data)
        .sql("SELECT vec_id, embedding FROM embeddings")
        .fetchall()
    )
    assert_rows_equal(
        near_duplicate_embeddings(spark, small_data),
        brute_force_dedup(ids, np.array(vectors)),
    )
