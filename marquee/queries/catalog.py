"""Movie catalog queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog, popularity
from marquee.plans.catalog import upsert_catalog
from marquee.queries.common import create_warehouse
from marquee.sources.inputs import read_input, read_inputs


def normalize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's genres as an array."""
    return catalog.normalize_genres(read_input(spark, data_dir, "movies")).select(
        "movie_id", "genres"
    )


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored catalog with parsed genres and release dates."""
    return catalog.clean_catalog(read_input(spark, data_dir, "movies"))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the supplier's newer pages and return the updated catalog with change information."""
    return upsert_catalog(
        *read_inputs(spark, data_dir, "movies", "catalog_pages"),
        create_warehouse(spark),
    )


def browse_catalog(
    spark: SparkSession,
    data_dir: str,
    genre: str | None = None,
    limit: int = catalog.PAGE_SIZE,
) -> DataFrame:
    """Return the browse pages: top-rated movies overall and per genre, or only for ``genre`` if given."""
    return catalog.browse_catalog(read_input(spark, data_dir, "movies"), genre, limit)


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's popularity score, from 0 to 1."""
    return popularity.popularity_score(read_input(spark, data_dir, "movies")).select(
        "movie_id", "popularity_score"
    )


def trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies for the home page."""
    return popularity.trending(
        popularity.popularity_score(read_input(spark, data_dir, "movies"))
    )


def trending_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies per genre."""
    return popularity.trending_by_genre(
        popularity.popularity_score(read_input(spark, data_dir, "movies"))
    )
