"""User feedback: validation, event logging, and resolving the ratings and movies it refers to."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from marquee.functions.json import event_line
from marquee.functions.text import failed_checks
from marquee.operators import ratings
from marquee.operators.catalog import resolve_titles

# Actions with special handling. Any other string is also a valid action.
CLICKED = "clicked"
WATCHED = "watched"
RATED = "rated"
DISMISSED = "dismissed"


def _invalid_field_conditions() -> dict[str, Column]:
    rating = col("rating")
    null_checks = {
        name: col(name).isNull() for name in ("user_id", "movie_title", "action")
    }
    return {
        **null_checks,
        "rating": rating.isNotNull() & ~ratings.is_valid_rating(rating),
    }


def is_valid() -> Column:
    """Check that an event has a user, title and action, and that its rating, if present, is a valid star rating."""
    return ~reduce(or_, _invalid_field_conditions().values())


def validate_feedback(feedback: DataFrame) -> DataFrame:
    """Deduplicate events and add the names of their ``invalid_fields`` and a ``valid`` flag."""
    events = feedback.dropDuplicates(["event_id"])
    return events.withColumns(
        {
            "invalid_fields": failed_checks(_invalid_field_conditions()),
            "valid": is_valid(),
        }
    )


def get_valid_feedback(feedback: DataFrame) -> DataFrame:
    """Return valid events, deduplicated by ``event_id`` to drop repeat deliveries."""
    return feedback.where(is_valid()).dropDuplicates(["event_id"])


def feedback_event_log(validated: DataFrame) -> DataFrame:
    """Add an ``event`` column with the JSON log line for valid events and null for invalid ones."""
    log_line = event_line(
        "ts", "feedback", "user_id", "movie_title", "action", "rating"
    )
    return validated.withColumn("event", when(col("valid"), log_line))


def resolve_feedback_movies(feedback: DataFrame, movies: DataFrame) -> DataFrame:
    """Return valid events with their title resolved to a ``movie_id``, which is null for unknown titles."""
    return resolve_titles(
        get_valid_feedback(feedback), movies, "movie_title", "event_id"
    )


def filter_movie_feedback(
    feedback: DataFrame, movies: DataFrame, condition: Column
) -> DataFrame:
    """Return valid events that match ``condition`` and refer to a movie in the catalog."""
    return resolve_feedback_movies(feedback.where(condition), movies).where(
        col("movie_id").isNotNull()
    )


def get_dismissals(feedback: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the (user, movie) pair of every dismissal, regardless of age. Dismissals are permanent."""
    return filter_movie_feedback(feedback, movies, col("action") == DISMISSED).select(
        *ratings.KEY_COLUMNS
    )
