"""Star ratings: deduplication, incremental merges, the training matrix and the holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    regexp_replace,
    size,
    split,
    struct,
    timestamp_seconds,
    trim,
    when,
)

from marquee.config import DEFAULTS
from marquee.operators.joins import skew_join
from marquee.operators.ordering import dense_index, number_rows
from marquee.runtime import checkpoint, run_concurrently

MIN_RATING, MAX_RATING = 1.0, 5.0
KEY_COLUMNS = ["user_id", "movie_id"]
COLUMNS = [*KEY_COLUMNS, "rating", "ts"]


def is_valid_rating(value: Column) -> Column:
    """Check whether a value is within the allowed rating range."""
    return value.between(MIN_RATING, MAX_RATING)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, breaking timestamp ties by highest rating."""
    latest = F.max(struct("ts", "rating")).alias("latest")
    deduplicated = (
        ratings.where(is_valid_rating(col("rating"))).groupBy(*KEY_COLUMNS).agg(latest)
    )
    return deduplicated.select(*KEY_COLUMNS, "latest.rating", "latest.ts")


def filter_newer_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep incoming ratings that are new, more recent, or higher at the same timestamp.

    Both inputs must already be deduplicated to current ratings.
    """
    existing_versions = existing.select(
        *KEY_COLUMNS, struct("ts", "rating").alias("before")
    )
    previous = col("before")
    return (
        incoming.join(existing_versions, KEY_COLUMNS, "left")
        .where(previous.isNull() | (struct("ts", "rating") > previous))
        .select(*COLUMNS)
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user,movie,rating,seconds`` lines into typed columns, with a rejection ``reason`` that is null if valid."""
    fields = col("fields")

    def parse_field(position: int, pattern: str, data_type: str) -> Column:
        text = trim(get(fields, position))
        return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))

    parsed = lines.select(
        "line", split(regexp_replace("line", r"\r\z", ""), ",").alias("fields")
    ).select(
        "line",
        size(fields).alias("field_count"),
        parse_field(0, r"\d+", "bigint").alias("user_id"),
        parse_field(1, r"\d+", "bigint").alias("movie_id"),
        parse_field(2, r"\d+(\.\d+)?", "double").alias("rating"),
        timestamp_seconds(parse_field(3, r"\d{1,10}", "bigint")).alias("ts"),
    )
    reason = (
        when(col("field_count") != 4, "not four fields")
        .when(col("user_id").isNull() | col("movie_id").isNull(), "bad id")
        .when(col("rating").isNull() | ~is_valid_rating(col("rating")), "bad rating")
        .when(col("ts").isNull(), "bad time")
    )
    return parsed.select("line", *COLUMNS, reason.alias("reason"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return the ``rating_count`` of each user in a table of current ratings."""
    return ratings.groupBy("user_id").agg(count("*").alias("rating_count"))


def with_rating_counts(ratings: DataFrame) -> DataFrame:
    """Add the user's ``rating_count`` to each current rating, so selecting users by activity is a simple filter."""
    ratings = checkpoint(ratings)
    return skew_join(ratings, rating_counts(ratings), ["user_id"], salt_by="movie_id")


def has_min_ratings(min_count: int) -> Column:
    """Check whether the row's user has at least ``min_count`` current ratings."""
    return col("rating_count") >= min_count


def interaction_matrix(
    ratings_with_counts: DataFrame, min_interactions: int = DEFAULTS.min_interactions
) -> DataFrame:
    """Return the cells of the user-by-movie training matrix for users with at least ``min_interactions`` ratings."""
    return ratings_with_counts.where(has_min_ratings(min_interactions)).select(
        *KEY_COLUMNS, "rating", "rating_count"
    )


def index_matrix(cells: DataFrame) -> DataFrame:
    """Add contiguous, zero-based ``user_index`` and ``movie_index`` columns to the matrix cells."""
    cells = checkpoint(cells.select(*KEY_COLUMNS, "rating"))
    users, movies = run_concurrently(
        cells.sparkSession,
        [
            lambda: dense_index(cells, "user_id", "user_index"),
            lambda: dense_index(cells, "movie_id", "movie_index"),
        ],
    )
    with_users = skew_join(cells, users, ["user_id"], salt_by="movie_id")
    indexed = skew_join(with_users, movies, ["movie_id"], salt_by="user_id")
    return indexed.select(*cells.columns, "user_index", "movie_index")


def holdout_split(
    ratings: DataFrame, percent: int = DEFAULTS.holdout_percent
) -> DataFrame:
    """Set ``split`` to 'test' for the latest ``percent`` (rounded down) of each user's current ratings, else 'train'."""
    ranked = number_rows(
        ratings, ["user_id"], [col("ts").desc(), "movie_id"], "recency", size="history"
    )
    is_test = col("recency") * 100 <= col("history") * percent
    return ranked.select(
        *COLUMNS, when(is_test, "test").otherwise("train").alias("split")
    )
