"""Route each request to a recommendation algorithm based on its user's history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from marquee.operators.catalog import attach_metadata
from marquee.operators.joins import look_up, skew_join, union_by_name
from marquee.operators.ratings import has_min_ratings
from marquee.operators.requests import (
    COLLABORATIVE,
    HYBRID,
    POPULARITY,
    Audience,
    build_audience,
    strategy,
)
from marquee.operators.responses import SCORE_COLUMNS, project_recommendations
from marquee.recommenders.content import get_content_seeds
from marquee.recommenders.model import Model, ModelUnavailable
from marquee.recommenders.shared import StepCache
from marquee.recommenders.strategies import (
    recommend_cold_start,
    recommend_diverse,
    recommend_hybrid,
)
from marquee.runtime import checkpoint, run_concurrently, result_of

# Returns request_id, rank, user_id and movie_id, plus any additional columns.
Ranker = Callable[[Audience], DataFrame]

# User-facing heading and explanation for each recommendation source.
SECTION_LABELS = {
    "genre": ("Trending in your genres", "Popular in a genre that you prefer"),
    "trending": ("Trending now", "Popular with everyone right now"),
    "blend": ("Picked for you", "Rated highly by users with your taste"),
    "collaborative": ("Top picks for you", "Fits the pattern of your ratings"),
    "content": ("More like your favourites", "Similar to a movie that you liked"),
}
DEFAULT_SECTION_LABELS = ("Recommended for you", "Chosen for you")

# Model tables required by every strategy, and the additional tables required by specific strategies.
REQUIRED_TABLES = frozenset(
    {"catalog", "overviews", "ratings", "chart", "genre_charts"}
)
STRATEGY_TABLES = {
    HYBRID: {"user_similarity", "content_similarity"},
    COLLABORATIVE: {"factors", "content_similarity"},
}


class Algorithm(Protocol):
    """Interface for recommendation algorithms, used by both routing and evaluation."""

    def train(self, model: Model) -> Ranker:
        """Train on the model's tables and return a ranking function."""


@dataclass(frozen=True)
class BuiltInRecommender:
    """An algorithm that uses the model's tables without additional training."""

    rank: Callable[[Audience, Model], DataFrame]

    def train(self, model: Model) -> Ranker:
        """Bind the ranking function to the model."""
        return lambda audience: self.rank(audience, model)


class Router:
    """Serves requests from one model, with one algorithm per strategy.

    Strategies that depend on a missing table fall back to the cold-start strategy. A router with a ``shared`` cache
    reuses its cached steps, so it must only serve the requests that the cache was created for.
    """

    def __init__(self, model: Model, shared: StepCache | None = None) -> None:
        if missing_tables := sorted(model.missing & REQUIRED_TABLES):
            raise ModelUnavailable(
                f"model version {model.version} cannot serve anyone without {', '.join(missing_tables)}"
            )
        self.model, self._shared = model, shared
        built_in = {
            POPULARITY: recommend_cold_start,
            HYBRID: recommend_hybrid,
            COLLABORATIVE: recommend_diverse,
        }
        self._rankers = {
            name: BuiltInRecommender(rank_fn).train(model)
            for name, rank_fn in built_in.items()
        }
        self._degraded = {
            name for name, tables in STRATEGY_TABLES.items() if tables & model.missing
        }

    def register(self, name: str, algorithm: Algorithm) -> Router:
        """Train an algorithm and register it as the ranker for the named strategy."""
        if name not in self._rankers:
            raise ValueError(
                f"unknown strategy {name!r}; choose from {', '.join(self._rankers)}"
            )
        self._rankers[name] = algorithm.train(self.model)
        self._degraded.discard(name)
        self._shared = None
        return self

    def audience(
        self, valid: DataFrame, dismissed: DataFrame | None = None
    ) -> Audience:
        """Build the audience for valid requests, excluding ``dismissed`` user-movie pairs from its recommendations."""
        build_fn = partial(self._audience, valid, dismissed)
        return (
            self._shared.once("audience", self.model, REQUIRED_TABLES, build_fn)
            if self._shared
            else build_fn()
        )

    def _audience(self, valid: DataFrame, dismissed: DataFrame | None) -> Audience:
        catalog, ratings = self.model.prepare("catalog", "ratings").values()
        if self.model.is_for_lookup:
            catalog = look_up(
                catalog, valid.select(explode("liked_movies").alias("title")), "title"
            )
        return build_audience(valid, catalog, ratings, dismissed)

    def serving_strategy(self) -> Column:
        """Return a column with the strategy that serves each row's user, after any fallback."""
        routed_strategy = strategy(self.model.settings)
        return when(routed_strategy.isin(*self._degraded), POPULARITY).otherwise(
            routed_strategy
        )

    def rank(self, audience: Audience, *strategies: str) -> DataFrame:
        """Rank movies for the requests routed to the given strategies, or for all requests by default.

        Each row includes its ``routed_strategy``, the ``strategy`` that served it, and a ``degraded`` flag.
        """
        routed_strategy = strategy(self.model.settings)

        def run_strategy(name: str) -> DataFrame:
            effective_strategy = POPULARITY if name in self._degraded else name
            labels = {
                "routed_strategy": lit(name),
                "strategy": lit(effective_strategy),
                "degraded": lit(effective_strategy != name),
            }
            rank_fn = partial(
                self._rankers[effective_strategy],
                audience.where(routed_strategy == name),
            )
            if self._shared is None:
                return rank_fn().withColumns(labels)
            tables = REQUIRED_TABLES.union(STRATEGY_TABLES.get(effective_strategy, ()))
            return self._shared.once(
                (name, effective_strategy),
                self.model,
                tables,
                partial(result_of, rank_fn),
            ).withColumns(labels)

        names = strategies or sorted(
            name
            for (name,) in audience.profiles.select(routed_strategy)
            .distinct()
            .collect()
        )
        return union_by_name(
            run_concurrently(
                self.model.spark,
                [partial(run_strategy, name) for name in names or [POPULARITY]],
            )
        )

    def recommend(self, audience: Audience) -> DataFrame:
        """Return user-facing recommendations with movie metadata, a section heading and a reason.

        If the model is incomplete, the output also includes ``routed_strategy`` and ``degraded``.
        """
        ranked, catalog, overviews = (
            self.rank(audience),
            self.model.catalog,
            self.model.overviews,
        )
        if self.model.is_for_lookup:
            ranked = checkpoint(ranked)
            movie_ids = explode(
                array(
                    *(
                        name
                        for name in ("movie_id", "seed_movie_id")
                        if name in ranked.columns
                    )
                )
            )
            catalog = look_up(
                catalog, ranked.select(movie_ids.alias("movie_id")), "movie_id"
            )
            overviews = look_up(overviews, ranked, "movie_id")
        optional_cols = {
            "source": "string",
            "seed_movie_id": "bigint",
            **dict.fromkeys(SCORE_COLUMNS, "double"),
        }
        missing_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in optional_cols.items()
            if name not in ranked.columns
        }
        labelled = ranked.withColumns(missing_cols).withColumns(
            {"section": _section_label(0), "recommendation_reason": _section_label(1)}
        )
        if "seed_movie_id" not in missing_cols:
            # The few rows with a seed are already materialized, so only those are re-read and joined to the seed title.
            seeds = catalog.select(
                col("movie_id").alias("seed_movie_id"), col("title").alias("seed_title")
            )
            with_seed_title = skew_join(
                labelled.dropna(subset="seed_movie_id"), seeds, ["seed_movie_id"]
            )
            with_reason = with_seed_title.withColumn(
                "recommendation_reason", concat(lit("Because you liked "), "seed_title")
            )
            labelled = union_by_name(
                [labelled.where(col("seed_movie_id").isNull()), with_reason]
            )
        enriched = attach_metadata(labelled, catalog.join(overviews, "movie_id"))
        fallback_cols = ("routed_strategy", "degraded") if self.model.missing else ()
        return project_recommendations(
            enriched,
            "request_id",
            "rank",
            "user_id",
            "strategy",
            *fallback_cols,
            "movie_id",
        )


def _section_label(part: int) -> Column:
    cases = [
        when(col("source") == source, labels[part])
        for source, labels in SECTION_LABELS.items()
    ]
    return coalesce(*cases, lit(DEFAULT_SECTION_LABELS[part]))


def route(
    valid: DataFrame,
    model: Model,
    dismissed: DataFrame | None = None,
    shared: StepCache | None = None,
    only: str | None = None,
) -> tuple[Router, Audience]:
    """Build the audience for valid requests and a router with the built-in strategies, scoped to that audience.

    A model without neighbour tables then computes neighbours only for the users and seeds these requests need. If
    ``only`` names a strategy, the audience is filtered to the requests routed to it.
    """
    audience = Router(model, shared).audience(valid, dismissed)
    routed_strategy = strategy(model.settings)
    if only is not None:
        audience = audience.where(routed_strategy == only)
    hybrid_profiles = audience.profiles.where(
        (routed_strategy == HYBRID)
        & has_min_ratings(model.settings.min_neighbour_ratings)
    )
    seeds = get_content_seeds(audience.where(routed_strategy != POPULARITY), model)
    return (
        Router(model.focused_on(hybrid_profiles.select("user_id"), seeds), shared),
        audience,
    )


def recommend(
    valid: DataFrame,
    model: Model,
    dismissed: DataFrame | None = None,
    shared: StepCache | None = None,
) -> DataFrame:
    """Serve valid requests with the built-in strategies, excluding any ``dismissed`` user-movie pairs."""

    def serve_requests() -> DataFrame:
        router, audience = route(valid, model, dismissed, shared)
        return router.recommend(audience)

    if model.version is not None:
        return serve_requests()
    # These tables are on the critical path and independent of the requests, so an unsaved model fits them eagerly.
    return run_concurrently(
        model.spark,
        [serve_requests, lambda: model.prepare("item_features", "factors", "chart")],
    )[0]
