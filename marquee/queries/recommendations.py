"""Queries that recommend movies."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marquee.config import APPROXIMATE, DEFAULTS, Settings
from marquee.examples.most_fans import MostLikedRecommender
from marquee.operators import als
from marquee.operators.joins import union_by_name
from marquee.operators.ratings import has_min_ratings
from marquee.operators.requests import (
    COLLABORATIVE,
    HYBRID,
    POPULARITY,
    Audience,
    get_valid_requests,
)
from marquee.plans import serving, training
from marquee.plans.full_run import FullRun
from marquee.queries.common import create_warehouse, build_unfitted_model
from marquee.recommenders import collaborative, content
from marquee.recommenders.model import ALL_TABLES
from marquee.recommenders.router import Router, route
from marquee.recommenders.shared import StepCache
from marquee.runtime import CheckpointScope, run_concurrently
from marquee.sources.inputs import read_input, read_inputs

# Defaults for the cache refresh time and the implicit feedback model's training cutoff.
REFRESH_TIME = datetime(2025, 7, 1, tzinfo=UTC)
LEARNING_END = datetime(2025, 6, 28, tzinfo=UTC)

# Components that are dropped to simulate degraded serving, mapped to their model tables.
OPTIONAL_COMPONENTS = {
    "item_similarity": "item_similarity",
    "user_similarity": "user_similarity",
    "content_similarity": "content_similarity",
    "fit_svd": "factors",
}

_RECOMMENDATION_COLUMNS = ("request_id", "rank", "user_id", "movie_id")


def _route_requests(
    spark: SparkSession, data_dir: str, only: str | None = None
) -> tuple[Router, Audience]:
    valid_requests = get_valid_requests(read_input(spark, data_dir, "rec_requests"))
    return route(valid_requests, build_unfitted_model(spark, data_dir), only=only)


def _rank_for_strategy(
    strategy: str, router: Router, audience: Audience, *extra_cols: str
) -> DataFrame:
    return router.rank(audience, strategy).select(*_RECOMMENDATION_COLUMNS, *extra_cols)


def recommend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ranked recommendations with movie details for each valid request, using its user's routed strategy."""
    requests = read_input(spark, data_dir, "rec_requests")
    return serving.answer_requests(
        requests,
        build_unfitted_model(spark, data_dir, settings),
        create_warehouse(spark),
    )


def recommend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``recommend`` with approximate neighbour tables, for datasets too large for exact ones."""
    return recommend(spark, data_dir, APPROXIMATE)


def recommend_without_dismissed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routed recommendations, replacing movies the user dismissed with the next best candidates."""
    requests, feedback = read_inputs(spark, data_dir, "rec_requests", "feedback")
    recommendations = serving.answer_requests(
        requests,
        build_unfitted_model(spark, data_dir),
        create_warehouse(spark),
        feedback,
    )
    return recommendations.select(
        "request_id", "rank", "user_id", "strategy", "movie_id"
    )


def serve_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response document and analytics event for each valid request, using a saved model."""
    warehouse = create_warehouse(spark)
    model = training.train_model(
        *read_inputs(spark, data_dir, "movies", "ratings"),
        training.model_store(warehouse),
    )
    return serving.serve_responses(
        read_input(spark, data_dir, "rec_requests"), model, warehouse
    )


def serve_degraded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every request once per optional component, with that component ``missing`` from the saved model."""
    store = training.model_store(create_warehouse(spark))
    requests = read_input(spark, data_dir, "rec_requests")
    full_model = training.train_model(
        *read_inputs(spark, data_dir, "movies", "ratings"), store
    )
    versions = {
        component: store.save(
            full_model, tuple(name for name in ALL_TABLES if name != table)
        )
        for component, table in OPTIONAL_COMPONENTS.items()
    }

    def serve_without(component: str, step_cache: StepCache) -> DataFrame:
        model = store.load(versions[component], fallback=True)
        recommendations = serving.answer_requests(
            requests, model, create_warehouse(spark), shared=step_cache
        )
        columns = (
            "request_id",
            "rank",
            "user_id",
            "routed_strategy",
            "strategy",
            "degraded",
            "movie_id",
        )
        return recommendations.select(lit(component).alias("missing"), *columns)

    with CheckpointScope():
        step_cache = StepCache(requests)
        return union_by_name(
            run_concurrently(
                spark,
                [
                    partial(serve_without, component, step_cache)
                    for component in versions
                ],
            )
        )


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend trending movies to new users, first from their genres and then overall."""
    return _rank_for_strategy(
        POPULARITY, *_route_requests(spark, data_dir), "source", "popularity_score"
    )


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to users with some history by blending collaborative, content and popularity scores."""
    return _rank_for_strategy(
        HYBRID, *_route_requests(spark, data_dir, HYBRID), "source", "score"
    )


def recommend_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend mainly collaborative results to users with many ratings, adding content-based ones for diversity."""
    return _rank_for_strategy(
        COLLABORATIVE, *_route_requests(spark, data_dir, COLLABORATIVE), "source"
    )


def custom_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to new users, overriding their route with a custom recommender that ranks by fan count."""
    router, audience = _route_requests(spark, data_dir)
    return _rank_for_strategy(
        POPULARITY,
        router.register(POPULARITY, MostLikedRecommender()),
        audience,
        "fans",
    )


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid request, recommend the movies most similar in content to those its user liked."""
    model = build_unfitted_model(spark, data_dir)
    audience = Router(model).audience(
        get_valid_requests(read_input(spark, data_dir, "rec_requests"))
    )
    model = model.focused_on(
        audience.profiles.select("user_id"), content.get_content_seeds(audience, model)
    )
    return content.recommend_content(audience, model).select(
        *_RECOMMENDATION_COLUMNS, "similarity_score", "seed_movie_id"
    )


def recommend_user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies to each user with enough ratings, using user-based collaborative filtering."""
    model = build_unfitted_model(spark, data_dir)
    rated = model.ratings.where(has_min_ratings(model.settings.min_neighbour_ratings))
    return collaborative.recommend_user_cf(rated, model)


def recommend_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies to each user with enough ratings, using item-based collaborative filtering."""
    model = build_unfitted_model(spark, data_dir)
    rated = model.ratings.where(has_min_ratings(model.settings.min_neighbour_ratings))
    return collaborative.recommend_item_cf(rated, model)


def recommend_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated movies by latent factor score to each user with many ratings."""
    model = build_unfitted_model(spark, data_dir)
    rated = model.ratings.where(has_min_ratings(model.settings.collaborative_from))
    return collaborative.recommend_svd(rated, model)


def recommend_implicit(
    spark: SparkSession, data_dir: str, until: datetime = LEARNING_END
) -> DataFrame:
    """Recommend ten movies per user from a model trained on click and watch events before ``until``."""
    feedback, movies = read_inputs(spark, data_dir, "feedback", "movies")
    return als.recommend_implicit(feedback.where(col("ts") < until), movies)


def refresh_recommendations(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Recompute missing, changed or expired entries and return the refreshed recommendation cache."""
    cached, requests = read_inputs(spark, data_dir, "cached_lists", "rec_requests")
    refreshed = serving.refresh_recommendations(
        cached,
        requests,
        build_unfitted_model(spark, data_dir),
        create_warehouse(spark),
        now,
    )
    return refreshed.select("user_id", "outcome", "cached_at", "titles")


def retrain_on_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model and return new recommendations for users whose feedback changed their ratings."""
    inputs = read_inputs(
        spark, data_dir, "feedback", "ratings", "movies", "rec_requests"
    )
    return training.retrain_on_feedback(*inputs, create_warehouse(spark))


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw inputs and return the size of each stage's table."""
    return FullRun(data_dir, create_warehouse(spark)).run()
