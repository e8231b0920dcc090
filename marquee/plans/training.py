"""Jobs that train and publish models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from marquee.config import DEFAULTS, Settings
from marquee.operators.factorization import explode_factors
from marquee.operators.features import tfidf
from marquee.operators.joins import semi_join, skew_join, union_by_name
from marquee.operators.ratings import current_ratings
from marquee.operators.requests import route_users, get_valid_requests
from marquee.plans.ratings import merge_feedback, seed_ratings
from marquee.recommenders.model import Model, ModelStore
from marquee.recommenders.router import Router
from marquee.runtime import CheckpointScope, checkpoint
from marquee.sources.warehouse import Warehouse

_TEXT_MODEL = ("vocabulary",)


def model_store(out: Warehouse) -> ModelStore:
    """Return the model store for an output warehouse."""
    return ModelStore(out.spark, out.path("model"))


def row_counts(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return each table's ``row_count``, with the table's label in the column given by ``name``."""
    return union_by_name(
        df.agg(lit(label).alias(name), count("*").alias("row_count"))
        for label, df in tables.items()
    )


def describe_model(model: Model) -> DataFrame:
    """Return the row count of each fitted ``component``."""
    components = {
        "popularity_score": model.chart,
        "tfidf": model.tfidf,
        "item_features": model.item_features,
        "content_similarity": model.content_similarity,
        "user_similarity": model.user_similarity,
        "item_similarity": model.item_similarity,
        "fit_svd": explode_factors(model.factors),
    }
    return row_counts(components, "component")


def train_model(
    movies: DataFrame,
    history: DataFrame,
    store: ModelStore,
    settings: Settings = DEFAULTS,
) -> Model:
    """Fit all components, publish them as a new version, and return the reloaded, validated model."""
    with CheckpointScope():
        version = store.save(Model(movies, history, settings))
    return store.load(version)


def publish_for_lookup(model: Model, store: ModelStore) -> Model:
    """Publish and reload a model with its ratings, laid out so that small request batches read only their own rows."""
    return store.load(store.save(model, for_lookup=True))


def train_text_model(
    movies: DataFrame, store: ModelStore, settings: Settings = DEFAULTS
) -> int:
    """Publish only the vocabulary, which is all that ``featurize_movies`` needs, and return its version."""
    return store.save(Model(movies, None, settings), _TEXT_MODEL)


def featurize_movies(movies: DataFrame, store: ModelStore) -> DataFrame:
    """Compute TF-IDF vectors for ``movies`` using the latest saved vocabulary, without refitting."""
    model = store.load(tables=_TEXT_MODEL)
    return tfidf(movies, model.vocabulary, model.settings)


def retrain_on_feedback(
    feedback: DataFrame,
    history: DataFrame,
    movies: DataFrame,
    requests: DataFrame,
    out: Warehouse,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge feedback into the ratings, publish a new model, and refresh recommendations for users who submitted ratings.

    Publishes and returns ``renewed_lists``, where ``previous_strategy`` is the strategy based on ``history`` alone.
    """
    seed_ratings(history, out)
    merge_feedback(feedback, movies, out)
    ratings = out["ratings"].read()
    router = Router(train_model(movies, ratings, model_store(out), settings))

    affected_users = (
        ratings.where(col("source") == "feedback").select("user_id").distinct()
    )
    previous_strategies = route_users(
        affected_users, current_ratings(history), settings
    )
    previous_strategies = checkpoint(
        previous_strategies.select(
            "user_id", col("strategy").alias("previous_strategy")
        )
    )
    recommendations = router.rank(
        router.audience(
            semi_join(get_valid_requests(requests), previous_strategies, ["user_id"])
        )
    )
    refreshed = skew_join(
        recommendations, previous_strategies, ["user_id"], salt_by="request_id"
    )
    columns = (
        "request_id",
        "rank",
        "user_id",
        "previous_strategy",
        "strategy",
        "movie_id",
    )
    return out["renewed_lists"].replace(refreshed.select(*columns))
