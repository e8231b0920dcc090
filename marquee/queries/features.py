"""Queries that build movie feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import features
from marquee.operators.catalog import get_latest_entries, parse_pages
from marquee.plans.training import featurize_movies, model_store, train_text_model
from marquee.queries.common import create_warehouse
from marquee.sources.inputs import read_input, read_inputs


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the terms in each movie overview."""
    movies = read_input(spark, data_dir, "movies")
    return features.tfidf(movies, features.fit_vocabulary(movies))


def genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each movie's genres as a weighted multi-hot vector."""
    return features.index_genres(
        features.genre_features(read_input(spark, data_dir, "movies"))
    )


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's quality score and scaled numeric features."""
    return features.numeric_features(read_input(spark, data_dir, "movies"))


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's combined content vector, normalized to unit length."""
    return features.item_features(
        read_input(spark, data_dir, "movies"), tfidf(spark, data_dir)
    )


def featurize_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for fetched movies not yet in the catalog, using the catalog's saved text model."""
    movies, pages = read_inputs(spark, data_dir, "movies", "catalog_pages")
    store = model_store(create_warehouse(spark))
    train_text_model(movies, store)
    return featurize_movies(
        get_latest_entries(parse_pages(pages)).join(movies, "movie_id", "left_anti"),
        store,
    )
