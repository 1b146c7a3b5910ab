"""Test that the metric-space join finds the same pairs as a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.brute_force import compute_degrees_and_components
from tests.llm.samples import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from weirwatch.llm import voronoi
from weirwatch.llm.corpus import ROW_KEY_TYPE
from weirwatch.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_documents,
)
from weirwatch.llm.regions import FIRST_GUESTS, join_regions
from weirwatch.session import scratch_tables
from weirwatch.sources.small import create_small_dataframe


def build_adjacency_matrix(sets: list[set], threshold: Fraction) -> np.ndarray:
    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    return np.array([[is_similar(a, b) for b in sets] for a in sets])


def reference_shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def generate_sliding_sets(count: int) -> list[set]:
    """Generate overlapping integer ranges so similar pairs cross every Voronoi cell boundary."""
    rng = random.Random(count)
    return [
        set(range(start, start + rng.randint(38, 42)))
        for start in rng.choices(range(count), k=count)
    ]


def generate_corpus() -> list[tuple]:
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    words = generate_text(2, 400).split()
    texts = [
        *(
            replace_words(base_text, *rng.sample(range(150), n % 4), word=f"w{n}")
            for n in range(120)
        ),
        *(" ".join(words[start : start + 80]) for start in range(0, 60, 3)),
        *(f"{generate_text(3, 90)} {generate_text(10 + n, n)}" for n in range(25)),
        *(generate_text(50 + n, n) for n in range(20)),
        *[
            "Two Words",
            "two\twords ",
            "TWO WÖRDS",
            "two wörds",
            "a " * 9,
            "a " * 99,
            "a a a",
        ],
    ]
    return [
        *zip(rng.sample(range(1_000), len(texts)), texts),
        *make_edge_case_rows(),
        (None, base_text),
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(19, 20), 1]
)
def test_cells_within_a_task_emit_each_pair_once(monkeypatch, threshold):
    for name, value in {
        "LEAF_SETS": 16,
        "TILE_SETS": 25,
        "MATRIX_CELLS": 2_000,
    }.items():
        monkeypatch.setattr(voronoi, name, value)
    sets = generate_sliding_sets(300)
    empty_marks = pa.array([[]] * len(sets), pa.list_(pa.int64()))
    tiles = voronoi.Region(
        pa.array(map(list, sets)), empty_marks, Fraction(threshold)
    ).links()
    actual_pairs = sorted(
        pair for tile in tiles for pair in np.column_stack(tile).tolist()
    )
    assert (
        actual_pairs
        == np.argwhere(np.triu(build_adjacency_matrix(sets, threshold), 1)).tolist()
    )


def test_cells_across_tasks_count_each_pair_once(spark):
    sets = generate_sliding_sets(150)
    threshold = Fraction(17, 20)
    members_df = create_small_dataframe(
        spark,
        [
            ("all", (node_id, 0), 1, list(shingles), [])
            for node_id, shingles in enumerate(sets)
        ],
        f"region string, node {ROW_KEY_TYPE}, copies bigint, shingles array<bigint>, marks array<bigint>",
    )
    level_row_counts = []
    with scratch_tables(spark) as materialize:

        def materialize_and_track(df):
            materialized_df = materialize(df)
            if materialized_df.columns == members_df.columns:
                level_row_counts.append(materialized_df.count())
            return materialized_df

        degrees_df = (
            join_regions(members_df, threshold, 12_000, materialize_and_track)
            .groupBy("node.id")
            .sum("n_links")
        )
        expected = enumerate(build_adjacency_matrix(sets, threshold).sum(axis=1) - 1)
        assert_rows_equal(
            degrees_df,
            [(node_id, int(degree)) for node_id, degree in expected if degree],
        )
    assert level_row_counts[1] > level_row_counts[0] == len(sets)


def test_dense_cluster_excludes_pairs_with_overlapping_marks(spark):
    sets = [
        {*range(100), *range(-20 * n - (1 if n % 7 else 14), -20 * n)}
        for n in range(42)
    ]
    marks = [
        [[], [1], [2], [1, 2], [FIRST_GUESTS], [2, FIRST_GUESTS]][n % 6]
        for n in range(42)
    ]
    duplicate_counts = [1 + n % 5 for n in range(42)]
    threshold = Fraction(4, 5)
    members_df = create_small_dataframe(
        spark,
        [
            ("all", (n, 0), duplicate_counts[n], list(sets[n]), marks[n])
            for n in range(42)
        ],
        f"region string, node {ROW_KEY_TYPE}, copies bigint, shingles array<bigint>, marks array<bigint>",
    )
    adjacency = build_adjacency_matrix(sets, threshold) & [
        [set(a).isdisjoint(b) for b in marks] for a in marks
    ]
    np.fill_diagonal(adjacency, False)
    with scratch_tables(spark) as materialize:
        degrees_df = (
            join_regions(members_df, threshold, 4_000, materialize)
            .groupBy("node.id")
            .sum("n_links")
        )
        assert_rows_equal(
            degrees_df, list(enumerate((adjacency @ duplicate_counts).tolist()))
        )


def test_dense_cluster_in_two_regions_counts_each_pair_once(spark):
    sets = [{*range(100), 100 + n} for n in range(60)]
    threshold = Fraction(4, 5)
    first_region_rows = [("1", (n, 0), 1, list(sets[n]), []) for n in range(40)]
    second_region_rows = [
        ("2", (n, 0), 1, list(sets[n]), [1] if n < 40 else []) for n in range(60)
    ]
    members_df = create_small_dataframe(
        spark,
        first_region_rows + second_region_rows,
        f"region string, node {ROW_KEY_TYPE}, copies bigint, shingles array<bigint>, marks array<bigint>",
    )
    with scratch_tables(spark) as materialize:
        degrees_df = (
            join_regions(members_df, threshold, 4_000, materialize)
            .groupBy("node.id")
            .sum("n_links")
        )
        assert_rows_equal(
            degrees_df,
            list(
                enumerate(
                    (build_adjacency_matrix(sets, threshold).sum(axis=1) - 1).tolist()
                )
            ),
        )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 0.85), SimilarityConfig(5, 0.8, task_load=20_000)],
)
def test_document_degrees_and_components_match_brute_force(spark, similarity):
    rows = generate_corpus()
    ids = [doc_id for doc_id, _ in rows]
    sets = [reference_shingles(text, similarity.width) for _, text in rows]
    expected = compute_degrees_and_components(
        ids, build_adjacency_matrix(sets, similarity.ratio)
    )
    assert_rows_equal(
        find_near_duplicate_documents(documents(spark, rows), similarity),
        [
            (doc_id, len(shingles), min_id, degree)
            for doc_id, shingles, (degree, min_id) in zip(ids, sets, expected)
        ],
    )


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = generate_text(1, 14).split()
    at_threshold_row = (7, " ".join(words[:12]))
    below_threshold_row = (5, " ".join(words[3:]))
    rows = [
        at_threshold_row,
        (3, " ".join(words)),
        below_threshold_row,
        *make_edge_case_rows(),
    ]
    expected = [row for row in dict.fromkeys(rows) if row != at_threshold_row]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_documents(documents(spark, [])).isEmpty()
