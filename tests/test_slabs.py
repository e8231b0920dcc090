"""Tests for block matrix multiplication using a few large blocks and slices of the vectors."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.config import TaskMemoryLimits
from marquee.operators import factorization
from marquee.operators.ratings import with_rating_counts
from marquee.runtime import checkpoint
from tests.matrices import create_cells_df, make_clustered_ratings
from tests.rows import values

MATRIX = make_clustered_ratings(300, tastes=8)
TASK_SIZES = TaskMemoryLimits(block=150)


@pytest.fixture(scope="module")
def cells(spark):
    return checkpoint(with_rating_counts(create_cells_df(spark, MATRIX)))


def test_svd_iteration_limits_vector_replication_without_changing_factors(
    cells, monkeypatch
):
    def fit_factors(**kwargs: TaskMemoryLimits) -> np.ndarray:
        rows = values(
            factorization.fit_svd(cells, 4, **kwargs),
            "movie_id",
            "loadings",
            "singular_values",
        )
        return np.abs([row[1:] for row in rows])

    expected = fit_factors()
    original_refine = factorization.BlockMatrix.refine
    replica_counts = []

    def refine_spy(blocks, sketch, *args):
        replica_counts.append(sketch.selectExpr("max(size(blocks))").first()[0])
        return original_refine(blocks, sketch, *args)

    monkeypatch.setattr(factorization.BlockMatrix, "refine", refine_spy)
    assert fit_factors(sizes=TASK_SIZES) == pytest.approx(expected, abs=1e-9)
    assert set(replica_counts) == {2}


def test_compute_user_vectors_limits_replication_of_loadings(spark, cells, monkeypatch):
    loadings = np.random.default_rng(1).normal(size=(MATRIX.shape[1], 40))
    factors = spark.createDataFrame(
        [*enumerate(loadings.tolist())][5:], "movie_id bigint, loadings array<double>"
    )
    original_run_tiles = factorization.run_tiles
    tile_counts = []
    monkeypatch.setattr(
        factorization,
        "run_tiles",
        lambda *args: tile_counts.append(args[-1]) or original_run_tiles(*args),
    )
    actual = values(
        factorization.compute_user_vectors(cells, factors, TASK_SIZES),
        "user_id",
        "vector",
    )
    assert np.array([vector for _, vector in actual]) == pytest.approx(
        MATRIX[:, 5:] @ loadings[5:]
    )
    assert tile_counts == [2 * 3]
