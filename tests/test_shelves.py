"""Tests that latent vector search stops early for each user once their top-k results are final."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marquee.config import TaskMemoryLimits
from marquee.kernels.effort import SearchMetrics
from marquee.operators import vector_search
from marquee.operators.ratings import KEY_COLUMNS
from tests.rows import values


def test_only_unfinished_users_are_reshuffled(spark, monkeypatch):
    # The high-norm vectors all match the first user cluster, so only the three users in the second keep searching.
    users = np.array([[1.0, 0.0]] * 97 + [[0.0, 1.0]] * 3)
    movies = np.array(
        [[100.0 - i, 0.0] for i in range(8)] + [[0.0, 1 / i] for i in range(1, 41)]
    )
    original_search_cells = vector_search.search_cells
    pending_counts = []
    monkeypatch.setattr(
        vector_search,
        "search_cells",
        lambda *args: pending_counts.append(args[2].count())
        or original_search_cells(*args),
    )
    users_df, movies_df = (
        spark.createDataFrame(
            pa.table({key: range(len(vectors)), "vector": list(vectors)})
        )
        for key, vectors in zip(KEY_COLUMNS, (users, movies))
    )
    seen = spark.range(0).selectExpr("id AS user_id", "id AS movie_id")
    actual = vector_search.find_top_unseen(
        users_df.selectExpr("*", "3 AS depth"),
        movies_df,
        seen,
        TaskMemoryLimits(vectors=8),
    )
    assert [row[-1] for row in values(actual, "user_id", "rank", "movie_id")] == [
        0,
        1,
        2,
    ] * 97 + [8, 9, 10] * 3
    assert pending_counts == [3]


def test_tied_scores_do_not_cause_full_catalog_scan(spark):
    rng = np.random.default_rng(5)
    metrics = SearchMetrics(spark)
    users = (
        rng.normal(size=(120, 4))
        * np.repeat([0, 1e-12, 1e-10, 1e-9, 1e-8, 1e-7], 20)[:, None]
    )
    movies = (
        rng.normal(size=(8000, 4)) / rng.permutation(np.arange(1, 8001))[:, None] ** 0.5
    )
    seen_mask = np.eye(120, 8000, dtype=bool)
    # This user has seen all the low ids in the first shard, so the next ones must come from other shards.
    seen_mask[0, :100] = True
    users_df, movies_df = (
        spark.createDataFrame(
            pa.table({key: range(len(vectors)), "vector": list(vectors)})
        )
        for key, vectors in zip(KEY_COLUMNS, (users, movies))
    )
    seen = spark.createDataFrame(
        pa.table(dict(zip(KEY_COLUMNS, np.nonzero(seen_mask))))
    )
    limits = TaskMemoryLimits(vectors=512)
    actual = vector_search.find_top_unseen(
        users_df.selectExpr("*", "10 AS depth"), movies_df, seen, limits, metrics
    )
    quantized_scores = np.where(
        seen_mask, -np.inf, np.floor(users @ movies.T * 1e9 + 0.5)
    )
    expected = np.argsort(-quantized_scores, kind="stable")[:, :10]
    assert [row[-1] for row in values(actual, "user_id", "rank", "movie_id")] == [
        *expected.ravel()
    ]
    assert metrics.pairs < 0.15 * quantized_scores.size
