"""Test content similarity search on catalogs that span multiple tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from marquee.config import Settings, TaskMemoryLimits
from marquee.operators import content_similarity as content
from marquee.operators import neighbour_descent
from marquee.operators.content_similarity import content_similarity
from marquee.runtime import checkpoint
from tests.compare import assert_same_tables
from tests.disk import track_shuffle_bytes
from tests.matrices import find_exact_neighbours
from tests.test_search_effort import compute_recall


def catalog(spark, size: int, genre_shares: list[float]):
    """Return random unit vectors with their feature and movie DataFrames.

    Some vectors have no text or genre features, and some are duplicates.
    """
    rng = np.random.default_rng(4)
    term_probabilities = 0.9 / np.arange(1, 201) ** 0.7
    text_weights = (
        (rng.random((size, 200)) < term_probabilities)
        * (1 - np.log(term_probabilities))
        * (rng.random((size, 1)) > 0.03)
    )
    text_weights /= np.maximum(np.linalg.norm(text_weights, axis=1, keepdims=True), 1)
    genre_weights = 2.0 * (rng.random((size, len(genre_shares))) < genre_shares)
    vectors = np.hstack([text_weights, rng.uniform(0.2, 0.9, (size, 1)), genre_weights])
    vectors[::40] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    feature_names = [
        *(f"text:{term}" for term in range(200)),
        "num:quality",
        *(f"genre:{share}" for share in genre_shares),
    ]
    movie_ids, feature_ids = np.nonzero(vectors)
    cells = pa.table(
        {
            "movie_id": movie_ids,
            "feature": np.array(feature_names)[feature_ids],
            "weight": vectors[movie_ids, feature_ids],
        }
    )
    movies_df = spark.range(size).selectExpr("id AS movie_id", "7D AS vote_average")
    return vectors, checkpoint(spark.createDataFrame(cells)), movies_df


def test_vectors_are_not_shuffled_once_per_term(spark):
    vectors, features_df, movies_df = catalog(spark, 3000, [1.0])
    get_shuffle_bytes = track_shuffle_bytes(spark)
    actual = content_similarity(
        features_df, movies_df, Settings(neighbours=10), TaskMemoryLimits(vectors=512)
    ).toArrow()
    assert 0 < get_shuffle_bytes() < 2500 * len(vectors)
    expected = find_exact_neighbours(vectors, 10, len(vectors)).drop_columns("shared")
    assert_same_tables(actual.rename_columns(expected.column_names), expected)


@pytest.mark.parametrize("at_once", [12, 100])
def test_neighbours_are_exact_across_genres_blocks_and_shards(spark, at_once):
    vectors, features_df, movies_df = catalog(spark, 900, [0.7, 0.3, 0.1, 0.01])
    neighbours_df = content_similarity(
        features_df,
        movies_df,
        Settings(neighbours=4, min_similarity=1e-6),
        TaskMemoryLimits(at_once),
    )
    expected = find_exact_neighbours(vectors, 4, len(vectors)).drop_columns("shared")
    assert_same_tables(neighbours_df.toDF(*expected.column_names).toArrow(), expected)


def test_approximate_search_skips_descent_when_initial_candidates_meet_recall(
    spark, monkeypatch
):
    vectors, features_df, movies_df = catalog(spark, 2000, [0.7, 0.3, 0.1, 0.01])
    monkeypatch.setattr(
        neighbour_descent,
        "deal_pools",
        lambda *_: pytest.fail("a round of descent was run"),
    )
    neighbours_df = content_similarity(
        features_df,
        movies_df,
        Settings(neighbours=10, approximate=True),
        TaskMemoryLimits(vectors=256),
    )
    assert (
        compute_recall(
            neighbours_df.withColumnRenamed("movie_id", "id"),
            vectors,
            depth=10,
            rows=2000,
        )
        >= 0.9
    )


def test_incremental_update_prunes_candidates_that_cannot_enter_top_k(
    spark, monkeypatch
):
    (vectors, features_df, movies_df), settings = catalog(spark, 500, [1.0]), Settings(
        neighbours=5
    )
    existing_df = checkpoint(
        content_similarity(features_df.where("movie_id < 490"), movies_df, settings)
    )
    original_update = content.mend_lists
    candidate_counts = []
    monkeypatch.setattr(
        content,
        "mend_lists",
        lambda *args: candidate_counts.append(args[2].count())
        or original_update(*args),
    )
    updated_df = content.update_content_similarity(
        existing_df, features_df, movies_df, spark.range(490, 500), settings
    )
    expected = find_exact_neighbours(vectors, 5, len(vectors)).drop_columns("shared")
    assert_same_tables(updated_df.toDF(*expected.column_names).toArrow(), expected)
    assert candidate_counts[0] < 200
