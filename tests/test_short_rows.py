"""Tests for exact neighbour search on sparse rows with far more neighbours than non-zero entries."""

from __future__ import annotations

from marquee.config import DEFAULTS, TaskMemoryLimits
from marquee.kernels.effort import SearchMetrics
from marquee.operators.rating_similarity import nearest_rows
from tests.compare import assert_same_tables
from tests.matrices import (
    create_cells_df,
    find_exact_neighbours,
    make_clustered_ratings,
)


def test_batch_size_accounts_for_match_count(spark):
    matrix = make_clustered_ratings(600, tastes=12, movies=4, rated=2, blockbusters=0)
    metrics = SearchMetrics(spark)
    actual = nearest_rows(
        create_cells_df(spark, matrix),
        DEFAULTS,
        TaskMemoryLimits(ratings=4000),
        effort=metrics,
    )
    assert_same_tables(actual.toArrow(), find_exact_neighbours(matrix, 50, 600))
    assert metrics.tiles == 3
