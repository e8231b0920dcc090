"""Movie popularity scores and rankings, overall and by genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marquee.config import DEFAULTS
from marquee.functions.scores import ranking_order
from marquee.operators.catalog import explode_genres
from marquee.operators.features import scale_numeric
from marquee.operators.ordering import number_rows, top_n

_SIGNALS = ("popularity", "vote_average", "vote_count")


def popularity_score(
    movies: DataFrame,
    weights: tuple[float, float, float] = DEFAULTS.popularity_weights,
    reference_movies: DataFrame | None = None,
) -> DataFrame:
    """Add ``popularity_score``: the weighted sum of ``popularity``, ``vote_average`` and ``vote_count``.

    The signals are first scaled to [0, 1] so that vote counts do not dominate the other two. If ``reference_movies``
    is given, the scaling is fitted on it instead.
    """
    scaled_names = {signal: f"_scaled_{signal}" for signal in _SIGNALS}
    score = sum(
        col(name) * weight for name, weight in zip(scaled_names.values(), weights)
    )
    return scale_numeric(movies, scaled_names, reference_movies).select(
        *movies.columns, score.alias("popularity_score")
    )


def trending_order() -> list[Column]:
    """Return the sort order for descending popularity, with ties broken by ``movie_id``."""
    return ranking_order("popularity_score", then="movie_id")


def trending(scored_movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular movies. Each task emits only its local top ``k``."""
    top_movies = top_n(
        scored_movies.orderBy(*trending_order()).limit(k), [], trending_order(), k
    )
    return top_movies.select("rank", "movie_id", "title", "popularity_score")


def trending_by_genre(scored_movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular movies in each genre."""
    top_movies = top_n(
        explode_genres(scored_movies, "title", "popularity_score"),
        ["genre"],
        trending_order(),
        k,
    )
    return top_movies.select("genre", "rank", "movie_id", "title", "popularity_score")


def trending_chart(scored_movies: DataFrame) -> DataFrame:
    """Return each movie's 1-based popularity rank (``place``) across the whole catalog."""
    return number_rows(
        scored_movies.select("movie_id", "popularity_score"),
        [],
        trending_order(),
        "place",
    )


def genre_charts(scored_movies: DataFrame) -> DataFrame:
    """Return each movie's 1-based popularity rank (``place``) within each of its genres."""
    return number_rows(
        explode_genres(scored_movies, "popularity_score"),
        ["genre"],
        trending_order(),
        "place",
    )
