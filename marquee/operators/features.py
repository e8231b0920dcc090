"""Movie content features, stored in long format as (movie, feature, weight)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    ln,
    map_from_arrays,
    sqrt,
    struct,
)

from marquee.config import DEFAULTS, Settings
from marquee.functions.text import terms
from marquee.operators.catalog import explode_genres
from marquee.operators.joins import skew_join
from marquee.operators.ordering import dense_index
from marquee.runtime import task_count

TEXT_PREFIX, GENRE_PREFIX = "text:", "genre:"
NUMERIC_FEATURES = {
    "num:vote_average": "vote_average_scaled",
    "num:quality": "quality_scaled",
    "num:popularity": "popularity_scaled",
}

# A vocabulary of up to this many terms is broadcast; a larger one uses a shuffle join.
_MAX_BROADCAST_TERMS = 200_000


def _repartition_by_movie(movies: DataFrame) -> DataFrame:
    """Repartition overviews by movie up front, so later steps avoid shuffling the larger exploded terms."""
    return movies.select("movie_id", "overview").repartition(
        task_count(movies.sparkSession), "movie_id"
    )


def term_counts(movies: DataFrame) -> DataFrame:
    """Compute the frequency ``tf`` of each ``term`` in each movie's overview."""
    occurrences = _repartition_by_movie(movies).select(
        "movie_id", explode(terms("overview")).alias("term")
    )
    return occurrences.groupBy("movie_id", "term").agg(count("*").alias("tf"))


def fit_vocabulary(movies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the most frequent terms with their document frequency and smoothed ``idf``."""
    term_stats = (
        term_counts(movies)
        .groupBy("term")
        .agg(F.sum("tf").alias("occurrences"), count("*").alias("df"))
    )
    ranked = term_stats.where(~col("term").isin(*settings.stop_words)).orderBy(
        desc("occurrences"), "term"
    )
    n_documents = movies.select(count("*")).scalar()
    idf = ln((1 + col("documents")) / (1 + col("df"))) + 1
    return (
        ranked.limit(settings.max_terms)
        .select("term", "df", n_documents.alias("documents"))
        .withColumn("idf", idf)
    )


def _l2_normalize(weights: DataFrame) -> DataFrame:
    """Scale each movie's weights to unit L2 norm. A movie has at most one row per term and genre."""
    squared_norm = F.sum(col("weight") * col("weight")).over(
        Window.partitionBy("movie_id")
    )
    return weights.withColumn("weight", col("weight") / sqrt(squared_norm))


def tfidf(
    movies: DataFrame, vocabulary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute L2-normalized TF-IDF vectors of the overviews, using a vocabulary fitted with the same settings."""
    counts = term_counts(movies)
    idf = vocabulary.select("term", "idf")
    if settings.max_terms <= _MAX_BROADCAST_TERMS:
        with_idf = counts.join(broadcast(idf), "term")
    else:
        with_idf = skew_join(counts, idf, ["term"], salt_by="movie_id")
    return _l2_normalize(
        with_idf.select("movie_id", "term", (col("tf") * col("idf")).alias("weight"))
    )


def genre_features(
    movies: DataFrame, weight: float = DEFAULTS.genre_weight
) -> DataFrame:
    """Build multi-hot genre vectors, with one row per movie and distinct ``genre``."""
    return explode_genres(movies).withColumn("weight", lit(float(weight)))


def index_genres(genres: DataFrame) -> DataFrame:
    """Add ``genre_index``, which numbers the genres from 0 in code point order."""
    indexed = skew_join(
        genres,
        dense_index(genres, "genre", "genre_index"),
        ["genre"],
        salt_by="movie_id",
    )
    return indexed.select("movie_id", "genre", col("genre_index").cast("int"), "weight")


def quality_score() -> Column:
    """Return the vote average times the log of the vote count, or 0 if either is null."""
    return coalesce(col("vote_average") * ln("vote_count"), lit(0.0))


def scale_numeric(
    df: DataFrame, output_names: Mapping[str, str], reference: DataFrame | None = None
) -> DataFrame:
    """Add columns min-max scaled to [0, 1]. ``output_names`` maps each input column to its output column.

    Nulls and constant columns scale to 0. If ``reference`` is given, its minimum and maximum are used, and values
    outside that range are clipped.
    """
    values = {column: col(column).cast("double") for column in output_names}
    ranges = (
        (df if reference is None else reference)
        .agg(*[struct(F.min(x), F.max(x)) for x in values.values()])
        .first()
    )

    def min_max_scale(value: Column, low: float, high: float) -> Column:
        return (
            lit(0.0)
            if low == high
            else least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
        )

    return df.withColumns(
        {
            output_names[name]: min_max_scale(value, *bounds)
            for (name, value), bounds in zip(values.items(), ranges)
        }
    )


def numeric_features(
    movies: DataFrame, reference: DataFrame | None = None
) -> DataFrame:
    """Return each movie's quality score and four min-max scaled features, using ranges from ``reference`` if given."""
    output_names = {
        "vote_average": "vote_average_scaled",
        "vote_count": "vote_count_scaled",
        "popularity": "popularity_scaled",
        "quality_score": "quality_scaled",
    }
    reference = (movies if reference is None else reference).withColumn(
        "quality_score", quality_score()
    )
    scaled = scale_numeric(
        movies.withColumn("quality_score", quality_score()), output_names, reference
    )
    return scaled.select("movie_id", "quality_score", *output_names.values())


def item_features(
    movies: DataFrame,
    text_features: DataFrame,
    genre_weight: float = DEFAULTS.genre_weight,
    reference: DataFrame | None = None,
) -> DataFrame:
    """Combine TF-IDF ``text_features``, genres and numeric features into one L2-normalized vector per movie."""

    def prefix_features(df: DataFrame, prefix: str, column: str) -> DataFrame:
        return df.select(
            "movie_id", concat(lit(prefix), column).alias("feature"), "weight"
        )

    numeric_map = map_from_arrays(
        lit(list(NUMERIC_FEATURES)), array(*NUMERIC_FEATURES.values())
    )
    numeric = numeric_features(movies, reference).select(
        "movie_id", explode(numeric_map).alias("feature", "weight")
    )
    genres = prefix_features(
        genre_features(movies, genre_weight), GENRE_PREFIX, "genre"
    )
    combined = (
        prefix_features(text_features, TEXT_PREFIX, "term")
        .unionByName(genres)
        .unionByName(numeric)
    )
    return _l2_normalize(combined.where(col("weight") != 0))
