"""Tests for how neighbour search cost scales with data size, and that its optimizations meet the target recall."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from marquee.config import APPROXIMATE, TASK_SIZES, Settings, TaskMemoryLimits
from marquee.kernels.effort import SearchMetrics
from marquee.operators.content_similarity import content_similarity
from marquee.operators.neighbour_pools import deal_pools
from marquee.operators.rating_similarity import nearest_rows, update_nearest_rows
from marquee.operators.ratings import KEY_COLUMNS
from marquee.operators.vector_search import find_top_unseen
from marquee.runtime import checkpoint, run_concurrently
from tests.compare import assert_same_tables
from tests.matrices import (
    create_cells_df,
    find_exact_neighbours,
    make_clustered_ratings,
)
from tests.rows import values


def compute_recall(
    actual, matrix: np.ndarray, depth: int = 50, rows: int = 150
) -> float:
    """Return recall on the first `rows` rows, a sample unknown to the search. Assert their scores are true cosines."""
    source, _, target, score = (
        column.to_numpy()
        for column in actual.where(f"id < {rows}").toArrow().columns[:4]
    )
    left = matrix[source].astype(float)
    right = matrix[target].astype(float)
    assert score == pytest.approx(
        (left * right).sum(1) / np.sqrt((left**2).sum(1) * (right**2).sum(1))
    )
    exact = find_exact_neighbours(matrix, depth, rows)
    min_score_by_id = dict(zip(exact["id"].to_pylist(), exact["score"].to_pylist()))
    return (
        sum(
            value >= min_score_by_id[row_id] - 1e-9
            for row_id, value in zip(source, score)
        )
        / exact.num_rows
    )


def test_comparisons_per_user_grow_sublinearly(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")

    def measure_comparisons_per_user(num_users: int) -> float:
        matrix = make_clustered_ratings(num_users, tastes=40)
        metrics = SearchMetrics(spark)
        actual = nearest_rows(
            create_cells_df(session, matrix), APPROXIMATE, TASK_SIZES, effort=metrics
        )
        assert compute_recall(actual, matrix) >= 0.9
        return metrics.pairs / num_users

    small_cost, large_cost = run_concurrently(
        spark, [partial(measure_comparisons_per_user, n) for n in (20_000, 80_000)]
    )
    assert large_cost < 2 * small_cost < 20_000 / 8


def test_stalled_descent_widens_search_until_target_recall(spark):
    matrix = make_clustered_ratings(300, tastes=1, movies=300, rated=20, blockbusters=0)
    actual = nearest_rows(
        create_cells_df(spark, matrix),
        Settings(neighbours=3, approximate=True, recall=1.0),
        TASK_SIZES,
    )
    assert compute_recall(actual, matrix, depth=3, rows=300) == 1


def test_descent_handles_many_duplicate_rows(spark):
    matrix = make_clustered_ratings(6000, tastes=20)
    metrics = SearchMetrics(spark)
    matrix[::3] = matrix[0]
    assert (
        compute_recall(
            nearest_rows(
                create_cells_df(spark, matrix), APPROXIMATE, TASK_SIZES, effort=metrics
            ),
            matrix,
        )
        >= 0.9
    )
    assert metrics.pairs / len(matrix) < 1000


@pytest.mark.parametrize("one_list_for_all", [False, True])
def test_overlapping_pools_are_colocated_without_skewing_tiles(spark, one_list_for_all):
    rng = np.random.default_rng(3)
    offsets = np.arange(4000) // 100 * 100
    query_ids, members = (
        [offset + rng.choice(100, size, replace=False) for offset in offsets]
        for size in (12, 40)
    )
    members = [members[0]] * 4000 if one_list_for_all else members
    pools = spark.createDataFrame(
        pa.table({"pool": range(4000), "visitors": query_ids, "members": members})
    )
    assigned_pools, num_tiles = deal_pools(
        pools, spark.range(4000).selectExpr("id", "34 AS size"), 1000, 200_000
    )
    rows = assigned_pools.toArrow().to_pylist()
    assert sorted(row["visitors"] for row in rows) == sorted(
        ids.tolist() for ids in query_ids
    )
    assert (
        num_tiles == 52
        and np.bincount([row["tile"] for row in rows]).max() < 2 * 4000 / num_tiles
    )
    # Random assignment would replicate each vector in the overlapping pools to about 32 tiles.
    assert (
        len(
            {
                (row["tile"], vector_id)
                for row in rows
                for vector_id in row["visitors"] + row["members"]
            }
        )
        < 24 * 4000
    )


def test_popular_movies_do_not_make_exact_search_quadratic(spark):
    def measure_search(num_users: int) -> SearchMetrics:
        matrix = make_clustered_ratings(
            num_users, num_users // 100, movies=20, rated=6, blockbusters=2
        )
        metrics = SearchMetrics(spark)
        limits = TaskMemoryLimits(ratings=6000, vectors=1024)
        actual = nearest_rows(
            create_cells_df(spark, matrix),
            Settings(neighbours=10),
            limits,
            effort=metrics,
        )
        assert_same_tables(
            checkpoint(actual).where("id < 300").toArrow(),
            find_exact_neighbours(matrix, 10, 300),
        )
        return metrics

    small_metrics, large_metrics = run_concurrently(
        spark, [partial(measure_search, n) for n in (3000, 12_000)]
    )
    # The larger matrix spans 16 tasks, and its popular movies alone produce 58 million pairs.
    assert (
        large_metrics.pairs < 5 * small_metrics.pairs
        and large_metrics.pairs < 3_000_000
    )
    assert large_metrics.tiles <= 16 * 16 / 5


@pytest.mark.parametrize("stars", [1, 5])
def test_exact_search_with_only_frequent_columns_and_many_duplicate_rows(spark, stars):
    matrix = np.minimum(make_clustered_ratings(900, tastes=1, movies=1, rated=1), stars)
    actual = nearest_rows(
        create_cells_df(spark, matrix),
        Settings(neighbours=12),
        TaskMemoryLimits(ratings=500),
    )
    assert_same_tables(actual.toArrow(), find_exact_neighbours(matrix, 12, 900))


@pytest.mark.parametrize("without_text", [0.0, 0.02])
def test_exact_content_search_prunes_most_pairs_in_large_genre(spark, without_text):
    rng = np.random.default_rng(8)
    num_movies = 6000
    num_terms = 300
    term_probs = 0.9 / np.arange(1, num_terms + 1) ** 0.8
    tfidf = (
        (rng.random((num_movies, num_terms)) < term_probs)
        * (1 - np.log(term_probs))
        * (rng.random((num_movies, 1)) >= without_text)
    )
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1)
    vectors = np.hstack(
        [tfidf, rng.uniform(0.5, 0.9, (num_movies, 1)), np.full((num_movies, 1), 2)]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    feature_names = np.array(
        [*(f"text:{term}" for term in range(num_terms)), "num:quality", "genre:War"]
    )
    movie, feature = np.nonzero(vectors)
    cells = pa.table(
        {
            "movie_id": movie,
            "feature": feature_names[feature],
            "weight": vectors[movie, feature],
        }
    )
    movies = spark.range(num_movies).selectExpr("id AS movie_id", "7D AS vote_average")
    metrics = SearchMetrics(spark)
    features = checkpoint(spark.createDataFrame(cells))
    limits = TaskMemoryLimits(vectors=2048)
    actual = checkpoint(
        content_similarity(
            features, movies, Settings(neighbours=10), limits, effort=metrics
        )
    )
    expected = find_exact_neighbours(vectors, 10, 500).drop_columns("shared")
    assert_same_tables(
        actual.toDF(*expected.column_names).where("id < 500").toArrow(), expected
    )
    assert metrics.pairs < num_movies**2 / 5


def test_latent_vector_search_fully_scores_few_movies(spark):
    rng = np.random.default_rng(9)
    metrics = SearchMetrics(spark)
    users = rng.normal(size=(200, 50)) / np.arange(1, 51) ** 0.3
    movies = (
        rng.normal(size=(6000, 50))
        / rng.permutation(np.arange(1, 6001))[:, None] ** 0.5
    )
    tables = [
        pa.table({key: range(len(vectors)), "vector": list(vectors)})
        for key, vectors in zip(KEY_COLUMNS, (users, movies))
    ]
    seen = spark.range(200).selectExpr("id AS user_id", "id AS movie_id")
    actual = find_top_unseen(
        spark.createDataFrame(tables[0]).selectExpr("*", "10 AS depth"),
        spark.createDataFrame(tables[1]),
        seen,
        TaskMemoryLimits(vectors=1024),
        metrics,
    )
    scores = np.where(np.eye(200, 6000), -np.inf, users @ movies.T)
    assert [row[-1] for row in values(actual, "user_id", "rank", "movie_id")] == [
        *np.argsort(-scores)[:, :10].ravel()
    ]
    assert metrics.pairs < 0.08 * scores.size


def test_incremental_update_matches_full_search_with_fewer_comparisons(spark):
    settings = Settings(neighbours=5)
    limits = TaskMemoryLimits(block=300)
    matrix = make_clustered_ratings(
        3000, tastes=100, movies=12, rated=4, blockbusters=0
    )
    matrix[7, 10::3], matrix[2999] = 2, 0
    fit_metrics = SearchMetrics(spark)
    update_metrics = SearchMetrics(spark)
    stored = checkpoint(
        nearest_rows(
            create_cells_df(spark, matrix), settings, limits, effort=fit_metrics
        )
    )

    # Row 1 moves away from its neighbours, 2 changes cluster, 2999 is inserted, 3 is deleted and 7 is oversized.
    matrix[1, :10], matrix[2], matrix[2999], matrix[3], matrix[7, 11] = (
        5,
        matrix[50],
        matrix[60],
        0,
        5,
    )
    changed_ids = spark.createDataFrame(zip([1, 2, 2999, 3, 7, 7]), "id bigint")
    updated = update_nearest_rows(
        stored,
        create_cells_df(spark, matrix),
        changed_ids,
        settings,
        limits,
        update_metrics,
    )
    assert_same_tables(updated.toArrow(), find_exact_neighbours(matrix, 5, 3000))
    assert update_metrics.pairs < fit_metrics.pairs / 20
