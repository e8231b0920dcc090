"""NumPy reference implementation of the exact SVD of a small rating matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


class DenseModel:
    """Dense ``matrix`` built from (user, movie, rating) rows, with its singular ``values`` and movie ``loadings``."""

    def __init__(self, cells: DataFrame, n_factors: int = 50) -> None:
        table = cells.toArrow()
        self.users, row_indices = np.unique(table["user_id"], return_inverse=True)
        self.movies, col_indices = np.unique(table["movie_id"], return_inverse=True)
        self.matrix = np.zeros((len(self.users), len(self.movies)))
        self.matrix[row_indices, col_indices] = table["rating"]
        _, singular_values, vt = np.linalg.svd(self.matrix, full_matrices=False)
        rank = min(n_factors, np.linalg.matrix_rank(self.matrix))
        self.values = singular_values[:rank]
        self.loadings = vt[:rank].T

    def picks(self, user_id: int, catalog: list[int]) -> list[int]:
        """Return all catalog movies the user has not rated, ordered by predicted rating descending."""
        ratings = self.matrix[np.searchsorted(self.users, user_id)]
        predicted = dict(
            zip(self.movies, (self.loadings @ (ratings @ self.loadings)).round(9))
        )
        unrated = set(catalog) - set(self.movies[ratings > 0])
        return sorted(
            unrated, key=lambda movie_id: (-predicted.get(movie_id, 0.0), movie_id)
        )
