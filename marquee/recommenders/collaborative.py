"""Collaborative filtering: per-user recommendations based on all users' ratings.

Each recommender takes ``rated``, all effective ratings of the target users, and ranks the remaining catalog movies.
To exclude more than the rated movies, pass the full exclusion set as ``seen``.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from marquee.functions.scores import ranking_order
from marquee.operators.factorization import compute_user_vectors
from marquee.operators.joins import look_up, skew_join, fanout_join, union_by_name
from marquee.operators.neighbour_offers import generate_neighbour_candidates
from marquee.operators.ordering import top_n
from marquee.operators.ratings import KEY_COLUMNS
from marquee.operators.tiles import hash_bucket
from marquee.operators.vector_search import find_top_unseen, with_zero_vectors
from marquee.recommenders.model import Model
from marquee.runtime import checkpoint

# Users are processed in batches of about this many neighbour ratings. Each batch rescans the model.
_OPINIONS_PER_WAVE, _MOST_WAVES = 100_000_000, 32


def _filter_to_catalog(rows: DataFrame, model: Model) -> DataFrame:
    return skew_join(rows, model.catalog.select("movie_id"), ["movie_id"], "left_semi")


def _top_unrated(
    scored: DataFrame, rated: DataFrame, k: int, *scores: str
) -> DataFrame:
    # The scores are already partitioned by user and movie, so the anti join does not reshuffle them.
    top_k = top_n(
        scored.join(rated, KEY_COLUMNS, "left_anti"),
        ["user_id"],
        ranking_order(*scores, then="movie_id"),
        k,
    )
    return top_k.select("user_id", "rank", "movie_id", *scores)


def recommend_user_cf(
    rated: DataFrame, model: Model, k: int = 10, seen: DataFrame | None = None
) -> DataFrame:
    """Recommend the movies rated highest by each user's neighbours.

    ``collab_score`` is the neighbours' similarity-weighted mean rating, and ``support`` is the sum of the weights.
    Large user sets are processed in batches to limit how many candidates are on disk at a time.
    """
    seen = rated if seen is None else seen
    num_batches = min(
        ceil(rated.count() * model.settings.neighbours / _OPINIONS_PER_WAVE),
        _MOST_WAVES,
    )
    if num_batches <= 1:
        return _recommend_from_neighbours(rated, model, k, seen)
    batch_filters = [
        hash_bucket("user_id", num_batches) == batch_id
        for batch_id in range(num_batches)
    ]
    return union_by_name(
        checkpoint(
            _recommend_from_neighbours(
                rated.where(in_batch), model, k, seen.where(in_batch)
            )
        )
        for in_batch in batch_filters
    )


def _recommend_from_neighbours(
    rated: DataFrame, model: Model, k: int, seen: DataFrame
) -> DataFrame:
    neighbours = look_up(model.user_similarity, rated, "user_id").select(
        "user_id", "neighbour_id", "similarity"
    )
    neighbour_ratings = model.ratings.select(
        col("user_id").alias("neighbour_id"), "movie_id", "rating"
    )
    neighbour_ratings = _filter_to_catalog(
        look_up(neighbour_ratings, neighbours, "neighbour_id"), model
    )
    support = F.sum("similarity")
    scored = (
        fanout_join(neighbour_ratings, neighbours, "neighbour_id", salt_by="movie_id")
        .groupBy(*KEY_COLUMNS)
        .agg(
            (F.sum(col("similarity") * col("rating")) / support).alias("collab_score"),
            support.alias("support"),
        )
    )
    return _top_unrated(scored, seen, k, "collab_score", "support")


def recommend_item_cf(rated: DataFrame, model: Model, k: int = 10) -> DataFrame:
    """Recommend neighbours of each user's rated movies by ``score``, the sum of similarity times the user's rating."""
    history = rated.select(
        *KEY_COLUMNS, col("rating").alias("weight"), col("rating_count").alias("size")
    )
    neighbours = model.item_similarity.select("movie_id", "neighbour_id", "similarity")
    neighbours = _filter_to_catalog(
        neighbours.toDF("seed_id", "movie_id", "similarity"), model
    )
    scored = (
        generate_neighbour_candidates(history, neighbours, k, summed=True)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("score").alias("score"))
    )
    return _top_unrated(scored, rated, k, "score")


def recommend_svd(
    rated: DataFrame,
    model: Model,
    k: int | DataFrame = 10,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Recommend the movies with the highest ``predicted_rating``, reconstructed from the latent factors.

    The prediction is a ranking score, not a star rating. ``k`` may be a DataFrame with a ``depth`` for each user.
    """
    user_limits = (
        k
        if isinstance(k, DataFrame)
        else rated.select("user_id", lit(k).alias("depth")).distinct()
    )
    num_factors = model.factors.agg(F.max(size("loadings"))).first()[0] or 1
    loadings = model.factors.select("movie_id", col("loadings").alias("vector"))
    return find_top_unseen(
        with_zero_vectors(
            user_limits,
            compute_user_vectors(rated, model.factors),
            "user_id",
            num_factors,
        ),
        with_zero_vectors(
            model.catalog.select("movie_id"), loadings, "movie_id", num_factors
        ),
        (rated if seen is None else seen).select(*KEY_COLUMNS),
    ).withColumnRenamed("score", "predicted_rating")
