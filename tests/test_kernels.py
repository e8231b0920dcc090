"""Test the NumPy block kernels against brute-force matrix arithmetic on inputs with many tied scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from marquee.kernels.descent import compare_pools, merge_candidates
from marquee.kernels.effort import NOOP_METRICS
from marquee.kernels.prefixes import prefix_matches, suffix_matches
from marquee.kernels.search import bounded_matches, dense_matches, feature_matches
from marquee.kernels.sparse import pack_features

seeds = st.integers(0, 2**32)
examples = settings(max_examples=40, deadline=None, database=None)


def best(scores: np.ndarray, allowed: np.ndarray, depth: int) -> list[tuple[int, int]]:
    return [
        (row, column)
        for row in range(len(scores))
        for column in sorted(
            np.flatnonzero(allowed[row]),
            key=lambda column: -round(scores[row, column], 9),
        )[:depth]
    ]


def assert_matches_expected(
    actual: pa.Table, scores: np.ndarray, expected: list[tuple[int, int]]
) -> None:
    assert list(zip(actual["id"].to_pylist(), actual["target"].to_pylist())) == expected
    assert actual["score"].to_pylist() == pytest.approx(
        [scores[pair] for pair in expected]
    )


def create_query_table(
    allowed: np.ndarray, depth: int, min_score: float, **vectors: list
) -> pa.Table:
    excluded = pa.array(
        [[*np.flatnonzero(~row), 10_000] for row in allowed], pa.list_(pa.int64())
    )
    count = len(allowed)
    return pa.table(
        {
            "id": range(count),
            "depth": [depth] * count,
            "floor": [min_score] * count,
            "excluded": excluded,
            **vectors,
        }
    )


def to_sparse_rows(matrix: np.ndarray) -> pa.Array:
    rows = [[(key, row[key]) for key in np.flatnonzero(row)] for row in matrix]
    return pa.array(
        rows, pa.list_(pa.struct([("key", pa.int64()), ("weight", pa.float64())]))
    )


def find_sparse_matches(
    unit_vectors: np.ndarray,
    depth: int,
    min_scores=None,
    crowded: int = 0,
    shards: int = 1,
) -> pa.Table:
    """Run an all-pairs search in small batches, one cell per record. The first ``crowded`` columns form the suffix."""
    records = [
        {
            "tile": 0,
            "shard": shard,
            "crowded": column < crowded,
            "floor": min_scores[row] if min_scores else 0.0,
            "cells": [
                {"id": row, "column": column, "weight": unit_vectors[row, column]}
            ],
        }
        for shard in range(-1, shards)
        for row, column in np.argwhere(unit_vectors).tolist()[::-1]
        if shard in (-1, row % shards)
    ]
    cell_type = pa.struct(
        [("id", pa.int64()), ("column", pa.int64()), ("weight", pa.float64())]
    )
    table = pa.Table.from_pylist(
        records,
        pa.Table.from_pylist(records[:1]).schema.set(
            4, pa.field("cells", pa.list_(cell_type))
        ),
    )
    return pa.Table.from_batches(prefix_matches(iter(table.to_batches(50)), depth))


def make_random_unit_vectors(
    rng: np.random.Generator, num_rows: int, densities: list[float]
) -> np.ndarray:
    matrix = rng.integers(1, 4, (num_rows, len(densities))) * (
        rng.random((num_rows, len(densities))) < densities
    )
    matrix[np.arange(num_rows), rng.integers(1, len(densities), num_rows)] = 2
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@examples
@given(seeds, st.sampled_from([1, 7, 300]), st.integers(1, 30), st.integers(1, 12))
def test_dense_matches(seed, num_queries, num_targets, depth):
    rng = np.random.default_rng(seed)
    left = rng.integers(-2, 3, (num_queries, 3)) / 10
    right = rng.integers(-2, 3, (num_targets, 3)) / 10
    allowed = rng.random((num_queries, num_targets)) < 0.8
    shuffled_targets = pa.table(
        {"id": range(num_targets), "vector": right.tolist()}
    ).take(rng.permutation(num_targets))
    actual = dense_matches(
        create_query_table(allowed, depth, -0.025, vector=left.tolist()),
        shuffled_targets,
    )
    scores = left @ right.T
    assert_matches_expected(
        actual, scores, best(scores, allowed & (scores > -0.025), depth)
    )


@examples
@given(
    seeds,
    st.sampled_from([1, 7, 300]),
    st.sampled_from([3, 700]),
    st.sampled_from([1, 6]),
    st.booleans(),
)
def test_bounded_matches_equal_dense_matches(
    seed, num_queries, num_targets, dim, has_min_score
):
    rng = np.random.default_rng(seed)
    left = rng.integers(-2, 3, (num_queries, dim)) / 10
    right = rng.integers(-2, 3, (num_targets, dim)) / 10
    right *= rng.choice([0, 1, 2, 8], (num_targets, 1), p=[0.2, 0.5, 0.25, 0.05])
    queries = create_query_table(
        rng.random((num_queries, num_targets)) < 0.9,
        0,
        0.055 if has_min_score else -1e300,
        vector=left.tolist(),
    )
    queries = queries.drop_columns("depth").append_column(
        "depth", [rng.choice([1, 5, 200], num_queries)]
    )
    shuffled_targets = pa.table(
        {"id": range(num_targets), "vector": right.tolist()}
    ).take(rng.permutation(num_targets))
    actual = bounded_matches(queries, shuffled_targets)
    expected = dense_matches(queries, shuffled_targets)
    assert actual.drop_columns("score") == expected.drop_columns("score")
    assert np.allclose(actual["score"], expected["score"])


@examples
@given(
    seeds, st.sampled_from([1, 7, 300]), st.integers(1, 30), st.sampled_from([5, 600])
)
def test_feature_matches(seed, num_queries, num_targets, num_features):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.choice([0, 0.1, 0.3], (num_rows, num_features), p=[0.9, 0.05, 0.05])
        for num_rows in (num_queries, num_targets)
    )
    allowed = rng.random((num_queries, num_targets)) < 0.9
    targets = pa.table({"id": range(num_targets), "features": to_sparse_rows(right)})
    actual = feature_matches(
        create_query_table(allowed, 4, 0.005, features=to_sparse_rows(left)), targets
    )
    scores = left @ right.T
    assert_matches_expected(actual, scores, best(scores, allowed & (scores > 0.005), 4))


@examples
@given(seeds, st.integers(1, 150), st.integers(1, 5), st.sampled_from([0.0, 0.6, 1.0]))
def test_sparse_matches_with_and_without_hot_column(
    seed, num_rows, depth, hot_column_density
):
    unit_vectors = make_random_unit_vectors(
        np.random.default_rng(seed), num_rows, [hot_column_density, *[0.02] * 59]
    )
    actual = find_sparse_matches(unit_vectors, depth, shards=1 + seed % 3)
    scores = unit_vectors @ unit_vectors.T
    overlap_counts = (unit_vectors > 0).astype(int) @ (unit_vectors > 0).T
    expected = best(scores, (overlap_counts > 0) & ~np.eye(num_rows, dtype=bool), depth)
    assert_matches_expected(actual, scores, expected)
    assert actual["shared"].to_pylist() == [overlap_counts[pair] for pair in expected]


@examples
@given(seeds, st.integers(1, 150), st.integers(1, 5))
def test_prefix_match_scores_include_suffix_columns(seed, num_rows, depth):
    unit_vectors = make_random_unit_vectors(
        np.random.default_rng(seed), num_rows, [0.7, *[0.1] * 19]
    )
    actual = find_sparse_matches(unit_vectors, depth, crowded=1, shards=3)
    nonzero = (unit_vectors > 0).astype(int)
    expected = best(
        unit_vectors @ unit_vectors.T,
        (nonzero[:, 1:] @ nonzero[:, 1:].T > 0) & ~np.eye(num_rows, dtype=bool),
        depth,
    )
    assert_matches_expected(actual, unit_vectors @ unit_vectors.T, expected)
    assert actual["shared"].to_pylist() == [
        (nonzero @ nonzero.T)[pair] for pair in expected
    ]


@examples
@given(seeds, st.sampled_from([2, 40, 400]), st.integers(1, 5))
def test_early_termination_on_hot_column_preserves_matches(seed, num_rows, depth):
    rng = np.random.default_rng(seed)
    suffix_norms = rng.integers(1, 9, num_rows) / 8
    suffixes = (
        make_random_unit_vectors(rng, num_rows, [1, 0.3, 0.3, 0.3])
        * suffix_norms[:, None]
    )
    allowed = ~np.eye(num_rows, dtype=bool)
    queries = create_query_table(
        allowed, depth, 0.0, features=to_sparse_rows(suffixes), tail=suffix_norms
    )
    actual = suffix_matches(queries, queries.select(["id", "features", "tail"]), depth)
    assert_matches_expected(
        actual, suffixes @ suffixes.T, best(suffixes @ suffixes.T, allowed, depth)
    )


@examples
@given(seeds, st.integers(8, 200), st.integers(1, 5))
def test_compare_pools_emits_candidates_in_both_directions(seed, num_rows, top_k):
    rng = np.random.default_rng(seed)
    unit_vectors = make_random_unit_vectors(rng, num_rows, [0.2] * 30)
    eligible = rng.random(num_rows) < 0.8
    compared = np.zeros((num_rows, num_rows), bool)
    query_ids, member_ids = (
        rng.integers(num_rows, size=(20, size)).tolist() for size in (9, 4)
    )
    for pool in zip(query_ids, member_ids):
        compared[np.ix_(*pool)] = True
    packed = pack_features(to_sparse_rows(unit_vectors))
    vectors = {
        "id": range(num_rows),
        "floor": [0.11] * num_rows,
        "eligible": eligible,
        "packed": packed,
    }
    candidates = compare_pools(
        pa.table({"visitors": query_ids, "members": member_ids}),
        pa.table(vectors),
        top_k,
        NOOP_METRICS,
    )
    allowed = (
        (compared | compared.T)
        & ~np.eye(num_rows, dtype=bool)
        & eligible
        & (unit_vectors @ unit_vectors.T >= 0.11)
    )
    actual = [
        (row["id"], target)
        for row in candidates.sort_by("id").to_pylist()
        for target in row["targets"]
    ]
    assert actual == best(unit_vectors @ unit_vectors.T, allowed, top_k)


def test_merge_candidates_expands_each_neighbour_once_in_score_order():
    existing = {
        "id": 5,
        "targets": [1, 2],
        "scores": [0.9, 0.2],
        "followed": [True, False],
    }
    candidates = {
        "id": 5,
        "targets": [1, 4, 3],
        "scores": [0.9, 0.5, 0.5],
        "followed": [False] * 3,
    }
    assert merge_candidates(
        pa.Table.from_pylist([candidates, existing]), width=3, hops=1
    ).to_pylist() == [
        {
            "id": 5,
            "targets": [1, 3, 4],
            "scores": [0.9, 0.5, 0.5],
            "followed": [True, True, False],
            "hops": [3],
        }
    ]


def test_ties_after_rounding_are_broken_by_id():
    weights = np.array([[0.5 - 1e-11] + [0.5] * 40])
    assert find_sparse_matches(weights.T, 1)["target"].to_pylist() == [1] + [0] * 40


def test_min_scores_filter_matches_and_skip_rows_with_unreachable_thresholds():
    unit_vectors = np.array([[0.6, 0.8], [0.8, 0.6], [1.0, 0.0]])
    assert_matches_expected(
        find_sparse_matches(unit_vectors, 5, [0.96, 0.0, 1.5]),
        unit_vectors @ unit_vectors.T,
        [(0, 1), (1, 0), (1, 2)],
    )
