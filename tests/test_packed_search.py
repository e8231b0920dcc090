"""Tests for neighbour search over packed shards and early stopping once the target recall is reached."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from marquee.config import APPROXIMATE, Settings, TaskMemoryLimits
from marquee.kernels import prefixes
from marquee.operators import neighbour_descent, prefix_search
from marquee.operators.rating_similarity import nearest_rows
from tests.compare import assert_same_tables
from tests.disk import track_shuffle_bytes
from tests.matrices import (
    create_cells_df,
    find_exact_neighbours,
    make_clustered_ratings,
)
from tests.test_search_effort import compute_recall


def test_pack_cells_is_lossless():
    rng = np.random.default_rng(0)
    ids = rng.choice([-(2**63), -1, 0, 2**40, 2**63 - 1], 5000)
    fields = [
        ids,
        rng.integers(-(2**63), 2**63, 5000),
        rng.choice(rng.random(9), 5000),
        ids % 7 / 7,
    ]
    fields.append(fields[1] % 3 == 0)
    cells = pa.table(
        [*fields, np.zeros(5000, np.int32)],
        ["id", "column", "weight", "floor", "crowded", "part"],
    )
    chunks = prefixes.pack_cells(cells)
    assert len(chunks) > 1
    assert sorted(
        zip(*prefixes._extract_cells(chunks.take(rng.permutation(len(chunks)))))
    ) == sorted(zip(*fields))


def test_packed_shards_halve_shuffle_bytes_with_same_results(spark, monkeypatch):
    matrix = make_clustered_ratings(3000, tastes=5, movies=400, rated=20)
    cells = create_cells_df(spark, matrix)
    expected = find_exact_neighbours(matrix, 3, 300)

    def measure_shuffle_bytes() -> int:
        get_shuffle_bytes = track_shuffle_bytes(spark)
        actual = nearest_rows(
            cells, Settings(neighbours=3), TaskMemoryLimits(ratings=6000)
        ).toArrow()
        assert_same_tables(actual.filter(actual["id"].to_numpy() < 300), expected)
        return get_shuffle_bytes()

    packed_bytes = measure_shuffle_bytes()
    monkeypatch.setattr(prefix_search, "_PACKING_GAIN", 0, raising=False)
    assert packed_bytes < measure_shuffle_bytes() / 2


def test_skips_descent_when_neighbours_share_only_popular_movies(spark, monkeypatch):
    matrix = make_clustered_ratings(
        2000, tastes=1, movies=3000, rated=4, blockbusters=3
    )
    monkeypatch.delattr(neighbour_descent, "_improved")
    actual = nearest_rows(
        create_cells_df(spark, matrix),
        APPROXIMATE,
        TaskMemoryLimits(ratings=8000, vectors=256),
    )
    assert compute_recall(actual, matrix) >= APPROXIMATE.recall


def test_rare_columns_over_budget_are_treated_as_frequent(spark, monkeypatch):
    matrix = make_clustered_ratings(
        1000, tastes=1, movies=300, rated=10, blockbusters=0
    )
    monkeypatch.delattr(neighbour_descent, "_improved")
    actual = nearest_rows(
        create_cells_df(spark, matrix),
        Settings(neighbours=2, approximate=True),
        TaskMemoryLimits(ratings=5000),
    )
    assert compute_recall(actual, matrix, depth=2) >= APPROXIMATE.recall
