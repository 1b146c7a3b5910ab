"""Test that tiled cosine comparison finds the same pairs as a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.brute_force import compute_degrees_and_components
from tests.llm.samples import with_conflicting_columns
from weirwatch.llm import cosine_tiles
from weirwatch.llm.cosine_tiles import Panel, normalize_rows, compute_principal_axes
from weirwatch.llm.embedding_dedup import find_near_duplicate_vectors
from weirwatch.sources.small import create_small_dataframe


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    """Generate vectors with a decaying spectrum and many pairs with cosine similarity near 0.9."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(count // 8, dim))[rng.integers(count // 8, size=count)]
    return (centroids + 0.35 * rng.normal(size=(count, dim))) / np.arange(
        1, dim + 1
    ) ** 0.5


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.9, 0.99])
@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_early_pruning_preserves_all_matching_pairs(monkeypatch, size, threshold):
    monkeypatch.setattr(cosine_tiles, "TILE_ROWS", 23)
    matrix = generate_clustered_vectors(200, size)
    unit_vectors = normalize_rows(matrix)
    panel = Panel(
        matrix,
        compute_principal_axes(np.atleast_2d(np.cov(unit_vectors.T)), threshold),
        threshold,
    )
    index_groups = np.arange(90), np.arange(90, 200)
    tiles = [
        *panel.links(index_groups[0]),
        *panel.links(index_groups[1]),
        *panel.links(*index_groups),
    ]
    actual_pairs = sorted(
        sorted(pair) for tile in tiles for pair in np.column_stack(tile).tolist()
    )
    assert (
        actual_pairs
        == np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)).tolist()
    )


def test_degrees_and_components_across_panels_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = generate_clustered_vectors(400, 16)
    dense_cluster = base_vectors[0] + 0.001 * rng.normal(size=(150, 16))
    matrix = np.vstack(
        [base_vectors, dense_cluster, np.tile(base_vectors[1], (250, 1))]
    )
    ids = rng.permutation(len(matrix)).tolist()
    unit_vectors = normalize_rows(matrix)
    expected = compute_degrees_and_components(ids, unit_vectors @ unit_vectors.T >= 0.9)
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, zip(ids, matrix.tolist())), panel_rows=60
    )
    assert_rows_equal(
        result_df,
        [
            (vec_id, degree, min_id, vec_id == min_id)
            for vec_id, (degree, min_id) in zip(ids, expected)
        ],
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    similar_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
    ]
    other_rows = [
        (21, [0.0, 1.0]),
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [2.0, 0.1, 0.0]),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_embeddings_df(
                spark, [*enumerate(invalid_vectors), *similar_rows, *other_rows]
            )
        ),
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
            *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows),
            *[
                (21, 0, 21, True),
                (None, 0, None, True),
                (30, 1, 30, True),
                (31, 1, 30, False),
            ],
        ],
    )


def test_similarity_threshold_is_inclusive():
    matrix = np.array([[1.0, 0.0], [4.0, 3.0]])
    [(left, right)] = Panel(matrix, compute_principal_axes(np.eye(2), 0.8), 0.8).links(
        np.arange(2)
    )
    assert (left.tolist(), right.tolist()) == ([0], [1])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()
