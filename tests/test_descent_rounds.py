"""Test that neighbour descent limits the size and number of its rounds."""

from __future__ import annotations

import numpy as np

from marquee.config import APPROXIMATE, TaskMemoryLimits
from marquee.operators import neighbour_descent
from marquee.operators.factorization import FACTORS_SCHEMA
from marquee.operators.rating_similarity import nearest_rows
from marquee.operators.vector_search import latent_similarity
from tests.matrices import create_cells_df, make_clustered_ratings
from tests.rows import values
from tests.test_search_effort import compute_recall


def test_batched_round_matches_unbatched_round(spark, monkeypatch):
    run_round = neighbour_descent._improved
    run_tiles = neighbour_descent.run_tiles
    tile_counts = []

    def run_tiles_spy(*args):
        tile_counts.append(args[-1])
        return run_tiles(*args)

    def compare_batched_and_unbatched(*args):
        unbatched_df = run_round(*args)
        with monkeypatch.context() as patch:
            patch.setattr(neighbour_descent, "_WAVE_TILES", 2)
            patch.setattr(neighbour_descent, "part_count", lambda *_: 1)
            patch.setattr(neighbour_descent, "run_tiles", run_tiles_spy)
            batched_df = run_round(*args)
        columns = ("id", "targets", "followed", "hops")
        assert values(batched_df, *columns) == values(unbatched_df, *columns)
        return batched_df

    monkeypatch.setattr(neighbour_descent, "_improved", compare_batched_and_unbatched)
    nearest_rows(
        create_cells_df(spark, make_clustered_ratings(300, tastes=3)),
        APPROXIMATE,
        TaskMemoryLimits(),
    )
    assert len(tile_counts) > 1 and np.max(tile_counts) == 2


def test_skips_descent_for_rows_sharing_only_rare_columns(spark, monkeypatch):
    matrix = make_clustered_ratings(
        1500, tastes=1, movies=3000, rated=20, blockbusters=0
    )
    matrix[:, 0] = 1
    monkeypatch.delattr(neighbour_descent, "_improved")
    neighbours_df = nearest_rows(
        create_cells_df(spark, matrix), APPROXIMATE, TaskMemoryLimits(ratings=20_000)
    )
    assert compute_recall(neighbours_df, matrix) >= APPROXIMATE.recall


def test_skips_descent_for_dense_rows_spanning_multiple_tiles(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 20)) + rng.normal(size=(10, 20)).repeat(
        300, axis=0
    )
    factors_df = spark.createDataFrame(
        [(*row, [1.0] * 20) for row in enumerate(vectors.tolist())], FACTORS_SCHEMA
    )
    monkeypatch.delattr(neighbour_descent, "_improved")
    neighbours_df = latent_similarity(factors_df, sizes=TaskMemoryLimits(vectors=1000))
    movie_ids, neighbour_ids, scores = map(
        np.array, zip(*values(neighbours_df, "movie_id", "neighbour_id", "similarity"))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    assert len({*zip(movie_ids, neighbour_ids)}) == len(movie_ids) == 10 * len(
        unit_vectors
    ) and np.allclose(scores, cosines[movie_ids, neighbour_ids])
    assert np.mean(scores >= np.sort(cosines, axis=1)[movie_ids, -10] - 1e-8) >= 0.9
