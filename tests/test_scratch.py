"""Tests that jobs clean up their intermediate checkpoints and leave all others intact."""

from __future__ import annotations

import pytest

from marquee.config import TASK_SIZES, Settings
from marquee.operators.rating_similarity import nearest_rows, update_nearest_rows
from marquee.operators.requests import get_valid_requests
from marquee.queries.common import build_unfitted_model
from marquee.queries.index import all_queries
from marquee.recommenders.router import Router
from marquee.recommenders.strategies import recommend_diverse
from marquee.runtime import (
    CheckpointScope,
    RollingCheckpoint,
    checkpoint,
    run_concurrently,
)
from marquee.sources.inputs import read_input
from tests.compare import assert_same_tables
from tests.disk import track_checkpoints
from tests.matrices import (
    create_cells_df,
    find_exact_neighbours,
    make_clustered_ratings,
)


def test_scope_removes_only_its_own_checkpoints_on_error(spark):
    count_checkpoints = track_checkpoints(spark)
    caller_df = checkpoint(spark.range(5))
    with pytest.raises(KeyError), CheckpointScope():
        run_concurrently(
            spark,
            [lambda: checkpoint(caller_df), lambda: checkpoint(caller_df.limit(0))],
        )
        raise KeyError
    assert count_checkpoints() == 1 and caller_df.count() == 5


def test_model_keeps_tables_and_removes_intermediate_checkpoints(spark, awkward_dir):
    count_checkpoints = track_checkpoints(spark)
    model = build_unfitted_model(spark, awkward_dir)
    with CheckpointScope():
        model.prepare("factors")
    assert count_checkpoints() == 2 and model.factors.count() and model.ratings.count()


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    count_checkpoints, rolling_checkpoint, df = (
        track_checkpoints(spark),
        RollingCheckpoint(),
        spark.range(3),
    )
    for _ in range(3):
        df = rolling_checkpoint.advance(df.selectExpr("id + 1 AS id"))
    assert count_checkpoints() == 1 and sorted(row.id for row in df.collect()) == [
        3,
        4,
        5,
    ]


def count_remaining_checkpoints(query_name: str, spark, data_dir: str) -> int:
    count_checkpoints = track_checkpoints(spark)
    assert all_queries()[query_name](spark, data_dir).toArrow().num_rows
    return count_checkpoints()


def test_update_svd_leaves_no_checkpoints(spark, awkward_dir):
    assert count_remaining_checkpoints("update_svd", spark, awkward_dir) == 0


def test_strategy_keeps_results_and_removes_search_checkpoints(
    spark, awkward_dir, model
):
    audience = Router(model).audience(
        get_valid_requests(read_input(spark, awkward_dir, "rec_requests"))
    )
    count_checkpoints = track_checkpoints(spark)
    assert (
        recommend_diverse(audience, model).toArrow().num_rows
        and count_checkpoints() <= 3
    )


def test_publish_serving_model_leaves_no_checkpoints(spark, awkward_dir):
    assert count_remaining_checkpoints("publish_serving_model", spark, awkward_dir) == 0


def test_train_model_leaves_no_checkpoints(spark, awkward_dir):
    assert count_remaining_checkpoints("train_model", spark, awkward_dir) == 0


def test_incremental_update_keeps_results_and_removes_search_checkpoints(spark):
    matrix = make_clustered_ratings(200, tastes=5)
    settings = Settings(neighbours=5)
    stored = checkpoint(
        nearest_rows(create_cells_df(spark, matrix), settings, TASK_SIZES)
    )
    matrix[0] = matrix[1] + matrix[2]
    cells = create_cells_df(spark, matrix)
    count_checkpoints = track_checkpoints(spark)
    updated = update_nearest_rows(stored, cells, spark.range(1), settings)
    assert_same_tables(updated.toArrow(), find_exact_neighbours(matrix, 5, 200))
    assert count_checkpoints() <= 7


def test_add_new_movies_leaves_no_checkpoints(spark, awkward_dir):
    assert count_remaining_checkpoints("add_new_movies", spark, awkward_dir) == 0
