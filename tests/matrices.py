"""Helpers for generating clustered rating matrices and computing their exact nearest neighbours with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.runtime import checkpoint


def make_clustered_ratings(
    users: int, tastes: int, movies: int = 50, rated: int = 12, blockbusters: int = 3
) -> np.ndarray:
    """Generate a user-movie rating matrix with ``tastes`` user clusters.

    Each user rates ``rated`` of their cluster's ``movies``, skewed towards the first ones,
    plus ``blockbusters`` of ten globally popular movies.
    """
    rng = np.random.default_rng(users)
    cluster_movies = (
        rng.random((users, movies)) * np.arange(1, movies + 1) ** 0.5
    ).argsort(axis=1)[:, :rated]
    popular_movies = rng.random((users, 10)).argsort(axis=1)[:, :blockbusters]
    movie_ids = np.hstack(
        [
            10 + rng.integers(tastes, size=(users, 1)) * movies + cluster_movies,
            popular_movies,
        ]
    )
    matrix = np.zeros((users, 10 + tastes * movies), np.int8)
    np.put_along_axis(matrix, movie_ids, rng.integers(1, 6, movie_ids.shape), axis=1)
    return matrix


def create_cells_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    rows, columns = np.nonzero(matrix)
    cells = pa.table(
        {
            "user_id": rows,
            "movie_id": columns,
            "rating": matrix[rows, columns].astype(float),
        }
    )
    return checkpoint(spark.createDataFrame(cells))


def find_exact_neighbours(matrix: np.ndarray, depth: int, num_queries: int) -> pa.Table:
    """Return the exact top ``depth`` neighbours by cosine similarity for the first ``num_queries`` rows."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=float))
    neighbours = []
    for row in range(num_queries):
        submatrix = matrix[:, np.flatnonzero(matrix[row])].astype(float)
        overlap_counts = np.count_nonzero(submatrix, axis=1)
        candidates = np.flatnonzero(
            (overlap_counts > 0) & (np.arange(len(matrix)) != row)
        )
        scores = submatrix[candidates] @ submatrix[row] / norms[candidates] / norms[row]
        for rank, index in enumerate(
            np.argsort(-np.floor(scores * 1e9 + 0.5), kind="stable")[:depth], 1
        ):
            neighbours.append(
                (
                    row,
                    np.int32(rank),
                    candidates[index],
                    scores[index],
                    overlap_counts[candidates[index]],
                )
            )
    return pa.table(
        [*map(pa.array, zip(*neighbours))], ["id", "rank", "target", "score", "shared"]
    )
