"""Test alternating least squares (ALS) shuffle volume, checkpoint cleanup and agreement with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from marquee.config import TaskMemoryLimits
from marquee.kernels.products import Objective
from marquee.operators.als import fit_factors
from tests.disk import track_checkpoints, track_shuffle_bytes
from tests.rows import values

OBJECTIVE = Objective(0.1)


def make_one_to_one_ratings(spark, size: int):
    """Create ratings where each user rates one distinct movie, so every vector is needed by exactly one block."""
    return spark.range(size).selectExpr(
        "id AS user_id", "-id AS movie_id", "1D + pmod(hash(id), 9) / 2 AS rating"
    )


def test_shuffles_fitted_vectors_once_per_block_and_never_initial_vectors(cluster_like):
    def measure_shuffle_bytes(rank: int) -> int:
        get_shuffle_bytes = track_shuffle_bytes(cluster_like)
        fit_factors(
            make_one_to_one_ratings(cluster_like, 2000),
            rank,
            OBJECTIVE,
            iterations=2,
            sizes=TaskMemoryLimits(block=1000),
        )
        return get_shuffle_bytes()

    # Two iterations make four half-steps, three of which read fitted vectors.
    factor_table_shuffles = (measure_shuffle_bytes(51) - measure_shuffle_bytes(1)) / (
        2000 * 50 * 8
    )
    assert factor_table_shuffles == pytest.approx(3, abs=0.2)


def test_removes_factor_checkpoints_from_earlier_iterations(spark):
    count_checkpoints = track_checkpoints(spark)
    user_factors_df, movie_factors_df = fit_factors(
        make_one_to_one_ratings(spark, 20), 3, OBJECTIVE, iterations=5
    )
    assert user_factors_df.count() == movie_factors_df.count() == 20
    # One checkpoint for the ratings, plus the routing table, blocks and final factors for both users and movies.
    assert count_checkpoints() <= 7


@pytest.mark.parametrize(
    ("shape", "block", "id_type"),
    [
        ((30, 20), 10, np.int32),
        ((700, 130), 250_000, np.int64),
        ((2, 40_000), 250_000, np.int64),
    ],
    ids=[
        "rows spread over blocks",
        "blocks of several pieces",
        "a piece without users",
    ],
)
def test_fitted_factors_match_numpy_reference(
    spark, monkeypatch, shape, block, id_type
):
    monkeypatch.setattr("marquee.operators.factorization._SMALLEST_BLOCK", block)
    rng, rank = np.random.default_rng(5), 3
    observed = rng.random(shape) < np.linspace(1, 0.2, shape[0])[:, None]
    observed[:2] = observed[:, 0] = True
    ratings = rng.integers(1, 6, shape) * observed
    user_ids, movie_ids = np.array(observed.nonzero(), id_type)
    ratings_df = spark.createDataFrame(
        pa.table(
            {
                "user_id": user_ids,
                "movie_id": movie_ids,
                "rating": ratings[observed] / 1,
            }
        )
    )

    def collect_matrix(factors_df) -> np.ndarray:
        return np.array(
            [vector for _, vector in values(factors_df, *factors_df.columns)]
        )

    def solve_factors(
        rating_matrix: np.ndarray, fixed_factors: np.ndarray
    ) -> np.ndarray:
        penalty = (
            OBJECTIVE.regularization
            * np.count_nonzero(rating_matrix, axis=1)[:, None, None]
            * np.eye(rank)
        )
        normal_matrices = (
            np.einsum("ij,jk,jl->ikl", rating_matrix > 0, fixed_factors, fixed_factors)
            + penalty
        )
        return np.linalg.solve(
            normal_matrices, (rating_matrix @ fixed_factors)[:, :, None]
        )[:, :, 0]

    hashes = array(*(F.hash("movie_id", lit(factor)) for factor in range(rank))).alias(
        "vector"
    )
    expected_movie_factors = (
        collect_matrix(ratings_df.select("movie_id", hashes).distinct())
        / 2**31
        / rank**0.5
    )
    for _ in range(2):
        expected_user_factors = solve_factors(ratings, expected_movie_factors)
        expected_movie_factors = solve_factors(ratings.T, expected_user_factors)
    user_factors_df, movie_factors_df = fit_factors(
        ratings_df, rank, OBJECTIVE, iterations=2, sizes=TaskMemoryLimits(block=block)
    )
    np.testing.assert_allclose(
        collect_matrix(user_factors_df), expected_user_factors, rtol=1e-9, atol=1e-9
    )
    np.testing.assert_allclose(
        collect_matrix(movie_factors_df), expected_movie_factors, rtol=1e-9, atol=1e-9
    )
