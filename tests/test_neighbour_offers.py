"""Test recommendations based on the neighbours of a user's rated movies against a NumPy reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from marquee.operators.ratings import KEY_COLUMNS, with_rating_counts
from marquee.operators.requests import Audience
from marquee.recommenders.collaborative import recommend_item_cf
from marquee.recommenders.content import recommend_content
from marquee.recommenders.model import Model
from marquee.runtime import checkpoint
from tests.matrices import create_cells_df
from tests.rows import values

USERS, MOVIES = 200, 1500


@pytest.fixture(scope="module")
def case(spark):
    """Return ratings, similarities with many ties, and their model. The first user's history exceeds one tile."""
    rng = np.random.default_rng(4)
    densities = np.where(np.arange(USERS) == 0, 0.9, 0.02)[:, None]
    ratings = rng.integers(1, 6, (USERS, MOVIES)) * (
        rng.random((USERS, MOVIES)) < densities
    )
    similarities = (
        rng.integers(1, 9, (MOVIES, MOVIES)) / 8 * (rng.random((MOVIES, MOVIES)) < 0.02)
    )
    similarities[::7] = 0
    movie_ids, neighbour_ids = np.nonzero(similarities)
    pairs = pa.table(
        {
            "movie_id": movie_ids,
            "neighbour_id": neighbour_ids,
            "similarity": similarities[movie_ids, neighbour_ids],
        }
    )
    rank_expr = "row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id) AS rank"
    neighbours_df = checkpoint(spark.createDataFrame(pairs).selectExpr("*", rank_expr))
    ratings_df = checkpoint(with_rating_counts(create_cells_df(spark, ratings)))
    catalog_df = spark.range(MOVIES).toDF("movie_id")
    tables = {
        "ratings": ratings_df,
        "catalog": catalog_df,
        "item_similarity": neighbours_df,
        "content_similarity": neighbours_df,
    }
    return ratings, similarities, Model(None, None, tables=tables)


@pytest.fixture
def offers(spark, monkeypatch):
    """Capture the candidate DataFrames that are grouped by user and movie."""
    dataframe_cls = type(spark.range(0))
    captured_dfs = []
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *keys):
        if [str(key) for key in keys] == list(KEY_COLUMNS):
            captured_dfs.append(df)
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    return captured_dfs


def rank_unrated_movies(ratings: np.ndarray, scores: np.ndarray) -> enumerate:
    return enumerate(
        np.argsort(-np.where(ratings > 0, 0, scores), kind="stable")[:10], start=1
    )


def test_item_cf_candidates_are_pruned_before_shuffle(case, offers):
    ratings, similarities, model = case
    recommendations_df = recommend_item_cf(model.ratings, model)
    scores = ratings @ similarities
    assert values(recommendations_df, "user_id", "rank", "movie_id", "score") == [
        (user, rank, movie, scores[user, movie])
        for user in range(USERS)
        for rank, movie in rank_unrated_movies(ratings[user], scores[user])
    ]
    assert offers[0].count() <= 10 * USERS + 2 * MOVIES


def test_content_candidates_from_favourites_are_pruned_before_shuffle(case, offers):
    ratings, similarities, model = case
    profiles_df = model.ratings.selectExpr(
        "user_id AS request_id",
        "user_id",
        "10 AS k",
        "array()::array<long> AS liked",
        "rating_count AS seen_count",
    )
    recommendations_df = recommend_content(
        Audience(profiles_df.distinct(), model.ratings, model.ratings.drop("rating")),
        model,
        10,
    )
    favourites = [np.flatnonzero(row >= 4) for row in ratings]
    assert values(
        recommendations_df,
        "user_id",
        "rank",
        "movie_id",
        "similarity_score",
        "seed_movie_id",
    ) == [
        (
            user,
            rank,
            movie,
            similarities[seeds, movie].max(),
            seeds[similarities[seeds, movie].argmax()],
        )
        for user, seeds in enumerate(favourites)
        for rank, movie in rank_unrated_movies(
            ratings[user], similarities[seeds].max(axis=0)
        )
    ]
    assert offers[0].count() <= 10 * USERS + 2 * MOVIES
