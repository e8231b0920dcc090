"""Recommendation requests: validation, audience construction and strategy routing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from marquee.config import DEFAULTS, Settings
from marquee.functions.text import failed_checks, coalesce_to_empty_array
from marquee.operators.catalog import resolve_titles
from marquee.operators.joins import look_up, semi_join, skew_join
from marquee.operators.ratings import KEY_COLUMNS, has_min_ratings, rating_counts
from marquee.runtime import checkpoint

# Default and maximum number of recommendations per request.
DEFAULT_COUNT = 10
MAX_COUNT = 50

POPULARITY = "popularity"
HYBRID = "hybrid"
COLLABORATIVE = "collaborative_primary"

# Requests from the same user that match on these columns get the same recommendations.
PREFERENCE_COLUMNS = ("liked_movies", "preferred_genres", "num_recommendations")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults, then add a list of ``invalid_fields`` and a ``valid`` flag."""
    with_defaults = requests.withColumns(
        {
            "liked_movies": coalesce_to_empty_array("liked_movies"),
            "preferred_genres": coalesce_to_empty_array("preferred_genres"),
            "num_recommendations": coalesce("num_recommendations", lit(DEFAULT_COUNT)),
        }
    )
    failure_conditions = {
        "user_id": col("user_id").isNull(),
        "liked_movies": exists("liked_movies", lambda title: title.isNull()),
        "preferred_genres": exists("preferred_genres", lambda genre: genre.isNull()),
        "num_recommendations": ~col("num_recommendations").between(1, MAX_COUNT),
    }
    return with_defaults.withColumn(
        "invalid_fields", failed_checks(failure_conditions)
    ).withColumn("valid", size("invalid_fields") == 0)


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests with defaults applied."""
    return validate_requests(requests).where("valid").select(*requests.columns)


def get_latest_requests(valid_requests: DataFrame) -> DataFrame:
    """Return each user's latest request, breaking timestamp ties by highest request id."""
    latest = max_by(
        struct("request_id", "ts", *PREFERENCE_COLUMNS), struct("ts", "request_id")
    )
    return (
        valid_requests.groupBy("user_id")
        .agg(latest.alias("latest"))
        .select("user_id", "latest.*")
    )


def build_default_requests(users: DataFrame, num_recommendations: int) -> DataFrame:
    """Build one request per user with no liked movies or genres, using the user id as the request id."""
    empty_array = array().cast("array<string>")
    return users.select(
        col("user_id").alias("request_id"),
        "user_id",
        empty_array.alias("liked_movies"),
        empty_array.alias("preferred_genres"),
        lit(num_recommendations).alias("num_recommendations"),
    )


def resolve_liked_movies(valid_requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per request and liked ``title``, with its 1-based ``position`` and ``movie_id`` (null if unmatched)."""
    likes = valid_requests.select(
        "request_id", "user_id", posexplode("liked_movies").alias("offset", "title")
    )
    numbered = likes.select(
        "request_id", (col("offset") + 1).alias("position"), "user_id", "title"
    )
    return resolve_titles(numbered, movies, "title", "request_id")


def with_user_activity(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each user's ``rating_count`` from the current ``ratings``, defaulting to 0."""
    return skew_join(df, rating_counts(ratings), ["user_id"], "left").fillna(
        {"rating_count": 0}
    )


def strategy(settings: Settings) -> Column:
    """Select the recommendation strategy based on the row's ``rating_count``."""
    collaborative_case = when(
        has_min_ratings(settings.collaborative_from), COLLABORATIVE
    )
    return collaborative_case.when(
        has_min_ratings(settings.hybrid_from), HYBRID
    ).otherwise(POPULARITY)


def route_users(
    df: DataFrame, ratings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each user's ``rating_count`` and ``strategy`` based on the current ``ratings``."""
    return with_user_activity(df, ratings).withColumn("strategy", strategy(settings))


@dataclass(frozen=True)
class Audience:
    """Recommender inputs for a batch of requests. Used instead of the full ratings table to keep small batches cheap.

    ``profiles`` has one row per request: ``request_id``, ``user_id``, the list length ``k``, the ``liked`` movie ids,
    ``preferred_genres``, ``rating_count`` and ``seen_count``. ``ratings`` holds those users' ratings with their
    ``rating_count``. ``seen`` holds the distinct rated or dismissed movies to exclude from each user's recommendations.
    """

    profiles: DataFrame
    ratings: DataFrame
    seen: DataFrame

    def where(self, condition: Column) -> Audience:
        """Filter the audience by a condition on ``user_id`` or ``rating_count``."""
        return Audience(
            self.profiles.where(condition),
            self.ratings.where(condition),
            self.seen.where(condition),
        )


def build_audience(
    valid_requests: DataFrame,
    movies: DataFrame,
    ratings_with_counts: DataFrame,
    dismissed: DataFrame | None = None,
) -> Audience:
    """Build an audience by looking up the requests' liked titles, ratings and any ``dismissed`` user-movie pairs."""
    ratings = checkpoint(
        look_up(ratings_with_counts.drop("ts"), valid_requests, "user_id")
    )
    seen = ratings.drop("rating")
    if dismissed is not None:
        unrated = (
            semi_join(dismissed.select(*KEY_COLUMNS), valid_requests, ["user_id"])
            .distinct()
            .join(ratings, KEY_COLUMNS, "left_anti")
        )
        seen = seen.unionByName(checkpoint(with_user_activity(unrated, ratings)))
    counts = seen.groupBy("user_id", "rating_count").agg(count("*").alias("seen_count"))
    likes = (
        resolve_liked_movies(valid_requests, movies)
        .groupBy("request_id")
        .agg(collect_set("movie_id").alias("liked"))
    )
    requests_with_counts = skew_join(
        valid_requests.drop("liked_movies"), counts, ["user_id"], "left"
    )
    profiles = requests_with_counts.join(likes, "request_id", "left").select(
        "request_id",
        "user_id",
        col("num_recommendations").alias("k"),
        coalesce("liked", array().cast("array<bigint>")).alias("liked"),
        array_distinct("preferred_genres").alias("preferred_genres"),
        *(zeroifnull(name).alias(name) for name in ("rating_count", "seen_count")),
    )
    return Audience(checkpoint(profiles), ratings, seen)


def lead_section_quota(settings: Settings) -> Column:
    """Return the number of slots allocated to a profile's lead section: a percentage of ``k``, rounded up."""
    return ceil(col("k") * settings.lead_percent / 100).cast("int")
