"""Tests for running user-based collaborative filtering in batches of users."""

from __future__ import annotations

from marquee.recommenders import collaborative
from marquee.recommenders.model import Model
from marquee.runtime import checkpoint
from tests.compare import assert_same_rows
from tests.matrices import create_cells_df, make_clustered_ratings


def test_batching_users_does_not_change_recommendations(spark, monkeypatch):
    history = create_cells_df(spark, make_clustered_ratings(100, tastes=3)).selectExpr(
        "*", "timestamp_seconds(0) AS ts"
    )
    model = Model(None, history, tables={"catalog": spark.range(150).toDF("movie_id")})
    unbatched_df = checkpoint(collaborative.recommend_user_cf(model.ratings, model))
    batches = []
    monkeypatch.setattr(collaborative, "_OPINIONS_PER_WAVE", 40_000)
    monkeypatch.setattr(
        collaborative, "checkpoint", lambda df: batches.append(df) or checkpoint(df)
    )
    assert_same_rows(
        collaborative.recommend_user_cf(model.ratings, model), unbatched_df
    )
    assert len(batches) == 2 and unbatched_df.count() == 1000
