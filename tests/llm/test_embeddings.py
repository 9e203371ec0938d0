"""Test embedding near-deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from roomtally.definitions import load_definition
from roomtally.llm import queries
from roomtally.llm.embeddings.dedup import (
    SimilaritySearchConfig,
    find_near_duplicate_vectors,
)
from roomtally.llm.embeddings.quantisation import (
    Quantiser,
    fit_rotation,
    normalize_rows,
)
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines
) -> np.ndarray:
    """Return a random vector with the given cosine similarity to each unit vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def search_with_ground_truth(
    spark, vectors: np.ndarray, config: SimilaritySearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the search results sorted by ID and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32)
    result_df = find_near_duplicate_vectors(
        corpus.table(spark, enumerate(vectors), EMBEDDINGS_SCHEMA), config
    )
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return np.array(sorted(collect_sorted_rows(result_df))), adjacency


def test_fitted_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(1)
    points = (
        rng.choice([-1.0, 1.0], (2000, 6)) @ np.linalg.qr(rng.standard_normal((6, 6))).Q
    )
    rotation = fit_rotation(points, rng, steps=30)
    mse_before, mse_after = (
        ((np.abs(vectors) - 1) ** 2).mean() for vectors in (points, points @ rotation)
    )
    assert (
        np.allclose(rotation @ rotation.T, np.eye(6)) and mse_after < 0.7 * mse_before
    )


@pytest.mark.parametrize("key_bits", [8, 20])
def test_longer_hash_keys_preserve_recall(key_bits):
    rng = np.random.default_rng(2)
    sample, held_out = np.split(normalize_rows(rng.standard_normal((6000, 64))), [1000])
    quantiser = Quantiser.fit(sample, key_bits, cosine=0.95, recall=0.99)
    keys, rotated_keys = (
        quantiser.encode(vectors)[0]
        for vectors in (held_out, rotate_vectors(rng, held_out, 0.95))
    )
    assert (keys == rotated_keys).any(axis=1).mean() >= 0.98


@pytest.mark.parametrize(
    "width, offset", [(64, 0.0), (200, 1.0)], ids=["even", "narrow_cone"]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, width, offset):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.standard_normal((1500, width)) + offset)
    vectors = np.vstack(
        [
            unit_vectors,
            3
            * rotate_vectors(
                rng, unit_vectors, rng.uniform(0.945, 0.96, len(unit_vectors))
            ),
        ]
    )
    actual, adjacency = search_with_ground_truth(
        spark, vectors, SimilaritySearchConfig(sample_vectors=1000)
    )
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all()
    assert actual[:, 1].sum() >= 0.99 * adjacency.sum()


@pytest.mark.parametrize(
    "block_vectors", [1024, 30], ids=["whole_buckets", "split_buckets"]
)
def test_dense_clusters_duplicates_and_chains_match_ground_truth(spark, block_vectors):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.standard_normal((300, 32)))
    chain = [base_vectors[:1]]
    while len(chain) < 10:
        chain.append(rotate_vectors(rng, chain[-1], 0.97))
    cluster = rotate_vectors(
        rng, np.repeat(base_vectors[1:2], 300, axis=0), rng.uniform(0.975, 1, 300)
    )
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, *chain, cluster, cluster[:20], *[base_vectors[2]] * 200]
        )
    )
    actual, adjacency = search_with_ground_truth(
        spark, vectors, SimilaritySearchConfig(recall=1.0, block_vectors=block_vectors)
    )
    assert actual[:, 2].tolist() == corpus.find_component_roots(
        len(vectors), np.argwhere(adjacency)
    )
    false_negatives = adjacency.sum(axis=1) - actual[:, 1]
    assert (
        false_negatives.min() == 0 and false_negatives.sum() <= 0.001 * adjacency.sum()
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ] * 2
    vectors = [
        *invalid_vectors,
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0],
        [1e-30, 0.0],
        [3e38, 1e37],
    ]
    result_df = find_near_duplicate_vectors(
        corpus.table(spark, corpus.with_edge_case_ids(vectors), EMBEDDINGS_SCHEMA)
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(16)]
    assert_rows(
        result_df,
        [*singletons, (16, 2, 16, True), (17, 2, 16, False), (18, 2, 16, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        find_near_duplicate_vectors(corpus.table(spark, [], EMBEDDINGS_SCHEMA)), []
    )


def test_query_matches_sql_definition(spark, data_dir):
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert_matches_sql(
        result_df, load_definition("near_duplicate_embeddings"), data_dir
    )
