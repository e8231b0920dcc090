"""Content-based filtering: recommend movies similar to those a user liked."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, max_by, size, when

from marquee.functions.scores import SCALE, ranking_order
from marquee.operators.joins import skew_join, union_by_name
from marquee.operators.lists import exclude_liked, exclude_seen, assign_user_lists
from marquee.operators.neighbour_offers import generate_neighbour_candidates
from marquee.operators.ordering import top_n
from marquee.operators.ratings import KEY_COLUMNS
from marquee.operators.requests import MAX_COUNT, Audience
from marquee.recommenders.model import Model

# A user history of up to this many movies is replicated to each of that user's requests.
_MAX_SHORT_HISTORY = 128


def recommend_content(
    audience: Audience, model: Model, limit: int | None = None
) -> DataFrame:
    """Recommend each request's top ``k`` (or ``limit``) unseen movies by content similarity to any of its seeds.

    The seeds are the request's liked movies, falling back to its user's highly rated movies. A request may get
    fewer results or none. ``seed_movie_id`` is the seed that produced the ``similarity_score``.
    """
    max_results = lit(limit) if limit else col("k")
    order = ranking_order("similarity_score", then="movie_id")
    with_likes = audience.profiles.where(size("liked") > 0)
    without_likes = audience.profiles.where(size("liked") == 0)
    neighbours = model.content_similarity.select(
        "movie_id", "neighbour_id", "similarity"
    )
    neighbours = neighbours.toDF("seed_id", "movie_id", "similarity")

    unseen = _get_candidates_from_likes(
        with_likes, audience.seen, neighbours, max_results
    )
    # A request's candidates are bounded by the neighbours of its liked movies, so they fit in one task.
    deduplicated = _keep_most_similar_seed(
        unseen.repartition("request_id"), "request_id", "user_id", "k"
    )
    from_likes = top_n(
        exclude_liked(deduplicated, with_likes), ["request_id"], order, max_results
    )

    users = without_likes.groupBy("user_id").agg(F.max("seen_count").alias("size"))
    seeds = _get_liked_ratings(audience, model).select(
        *KEY_COLUMNS, lit(1.0).alias("weight")
    )
    history = skew_join(
        union_by_name([seeds, audience.seen.select(*KEY_COLUMNS)]),
        users,
        ["user_id"],
        salt_by="movie_id",
    )
    candidates = generate_neighbour_candidates(
        history, neighbours, limit or MAX_COUNT, False
    )
    candidates = candidates.toDF(*KEY_COLUMNS, "similarity_score", "seed_movie_id")
    unrated = _keep_most_similar_seed(candidates, "user_id").join(
        audience.seen, KEY_COLUMNS, "left_anti"
    )
    from_ratings = assign_user_lists(
        without_likes,
        top_n(unrated, ["user_id"], order, limit or MAX_COUNT),
        max_results,
    )
    return from_likes.unionByName(from_ratings)


def get_content_seeds(audience: Audience, model: Model) -> DataFrame:
    """Return the ids of all seed movies whose neighbours ``recommend_content`` looks up."""
    users_without_likes = (
        audience.profiles.where(size("liked") == 0).select("user_id").distinct()
    )
    liked_ratings = skew_join(
        _get_liked_ratings(audience, model),
        users_without_likes,
        ["user_id"],
        "left_semi",
        salt_by="movie_id",
    )
    return liked_ratings.select("movie_id").union(
        audience.profiles.select(explode("liked"))
    )


def _get_liked_ratings(audience: Audience, model: Model) -> DataFrame:
    return audience.ratings.where(col("rating") >= model.settings.liked_rating)


def _get_candidates_from_likes(
    profiles: DataFrame, seen: DataFrame, neighbours: DataFrame, max_results: Column
) -> DataFrame:
    """Return unseen neighbours of each request's liked movies, as a superset of its top ``max_results``.

    A short history is sent to the same tile as the liked movies and excluded there. A long history is filtered
    out afterwards, so candidates are over-fetched by its length.
    """
    has_short_history = col("seen_count") <= _MAX_SHORT_HISTORY
    replicated_count = when(has_short_history, col("seen_count")).otherwise(0)
    requests = profiles.withColumns(
        {
            "size": size("liked") + replicated_count,
            "depth": max_results + col("seen_count") - replicated_count,
        }
    )
    likes = requests.withColumns({"movie_id": explode("liked"), "weight": lit(1.0)})
    history = union_by_name(
        [
            likes,
            skew_join(
                requests.where(has_short_history),
                seen.select(*KEY_COLUMNS),
                ["user_id"],
            ),
        ]
    )
    history = history.select(
        col("request_id").alias("user_id"), "movie_id", "weight", "size", "depth"
    )
    candidates = generate_neighbour_candidates(history, neighbours, col("depth"), False)
    candidates = candidates.toDF(
        "request_id", "movie_id", "similarity_score", "seed_movie_id"
    ).repartition("request_id")

    def select_candidates(condition: Column) -> DataFrame:
        return candidates.join(
            profiles.where(condition).select("request_id", "user_id", "k"), "request_id"
        )

    return select_candidates(has_short_history).union(
        exclude_seen(select_candidates(~has_short_history), seen)
    )


def _keep_most_similar_seed(candidates: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate candidates, keeping the most similar seed and breaking ties by lowest seed id."""
    # Packing both criteria into one number allows a hash aggregation, whereas a struct would need two sorts.
    similarity = floor(col("similarity_score") * SCALE + 0.5).cast("decimal(10,0)")
    ordering_key = similarity * Decimal(2**64) - col("seed_movie_id")
    aggregations = [
        max_by(name, ordering_key).alias(name)
        for name in ("similarity_score", "seed_movie_id")
    ]
    return candidates.groupBy(*keys, "movie_id").agg(*aggregations)
