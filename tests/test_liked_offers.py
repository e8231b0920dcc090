"""Test content-based recommendations for requests that specify liked movies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marquee.operators.requests import Audience
from marquee.recommenders.content import recommend_content
from marquee.recommenders.model import Model
from tests.disk import track_shuffle_bytes
from tests.rows import values


def test_prunes_candidates_before_shuffle_and_excludes_seen_movies_for_any_history_length(
    spark,
):
    rng = np.random.default_rng(5)
    neighbours_by_seed = {
        seed: [
            *zip(
                rng.choice(300, 50, replace=False).tolist(),
                np.linspace(0.9, 0.4, 50).tolist(),
            )
        ]
        for seed in range(40)
    }
    seen_by_user = {0: set(), 1: set(range(0, 300, 60)), 2: set(range(20, 300))}
    requests = [
        (
            request,
            2 if request < 5 else request % 2,
            1 + request % 3,
            rng.choice(40, 8, replace=False).tolist(),
        )
        for request in range(1000)
    ]
    profiles_df = spark.createDataFrame(
        [(*request, len(seen_by_user[request[1]])) for request in requests],
        "request_id bigint, user_id bigint, k int, liked array<bigint>, seen_count bigint",
    )
    rating_rows = [
        (user, movie, 1.0) for user, movies in seen_by_user.items() for movie in movies
    ]
    ratings_df = spark.createDataFrame(
        rating_rows, "user_id bigint, movie_id bigint, rating double"
    )
    pairs = [
        (seed, rank, *entry)
        for seed, entries in neighbours_by_seed.items()
        for rank, entry in enumerate(entries, 1)
    ]
    similarity_table = pa.table(
        [*zip(*pairs)], ["movie_id", "rank", "neighbour_id", "similarity"]
    )
    model = Model(
        None,
        None,
        tables={"content_similarity": spark.createDataFrame(similarity_table)},
    )

    get_shuffle_bytes = track_shuffle_bytes(spark)
    recommendations_df = recommend_content(
        Audience(profiles_df, ratings_df, ratings_df.drop("rating")), model
    )
    actual = values(
        recommendations_df,
        "request_id",
        "rank",
        "movie_id",
        "similarity_score",
        "seed_movie_id",
    )
    assert 0 < get_shuffle_bytes() < 1000 * len(requests)

    expected = []
    for request, user, k, liked in requests:
        best_by_movie, excluded = {}, seen_by_user[user].union(liked)
        for score, movie, seed in sorted(
            (-score, movie, seed)
            for seed in liked
            for movie, score in neighbours_by_seed[seed]
        ):
            if movie not in excluded:
                best_by_movie.setdefault(movie, (movie, -score, seed))
        expected += [
            (request, rank, *candidate)
            for rank, candidate in enumerate([*best_by_movie.values()][:k], 1)
        ]
    assert actual == expected
