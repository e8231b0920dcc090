"""The three serving strategies, for users with little, moderate and extensive history.

Each returns ranked recommendations for an audience: ``request_id``, ``rank``, ``user_id``, ``movie_id``, ``source``
and the underlying scores. All of them backfill with trending movies, so a list is short only when its user has seen
the rest of the catalog.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from marquee.functions.scores import ranking_order, round_score
from marquee.operators.joins import skew_join, union_by_name
from marquee.operators.lists import (
    get_chart_candidates,
    concat_sections,
    assign_user_lists,
    limit_recommendations,
    compute_user_depths,
    scan_chart,
)
from marquee.operators.ordering import top_n
from marquee.operators.popularity import trending_order
from marquee.operators.ratings import has_min_ratings
from marquee.operators.requests import Audience, lead_section_quota
from marquee.recommenders.collaborative import recommend_svd, recommend_user_cf
from marquee.recommenders.content import recommend_content
from marquee.recommenders.model import Model
from marquee.runtime import checkpoint, run_concurrently, result_of

Section = Callable[[Audience, Model], DataFrame]


def recommend_trending(audience: Audience, model: Model) -> DataFrame:
    """Return the ``k`` most popular unseen movies for each request."""
    return scan_chart(audience, model.chart)


def recommend_cold_start(audience: Audience, model: Model) -> DataFrame:
    """Recommend trending movies to new users, first from their preferred genres and then from the overall chart."""
    # Treat the overall chart as a genre chart with a null genre, so that all charts are scanned together.
    chart_key = struct("genre").alias("chart")
    is_overall = col("chart.genre").isNull()
    charts = (
        union_by_name(model.prepare("genre_charts", "chart").values())
        .select("*", chart_key)
        .drop("genre")
    )
    request_genres = audience.profiles.withColumn(
        "genre", explode(array_append("preferred_genres", lit(None)))
    )
    quota = when(is_overall, col("k")).otherwise(lead_section_quota(model.settings))
    chart_candidates = get_chart_candidates(
        replace(audience, profiles=request_genres.select("*", chart_key)),
        charts,
        quota,
        "chart",
    )

    section_cols = [
        when(is_overall, "trending").otherwise("genre").alias("source"),
        is_overall.cast("int").alias("section_pos"),
    ]
    candidates = chart_candidates.select(
        "request_id",
        "user_id",
        "k",
        "movie_id",
        "popularity_score",
        *section_cols,
        quota.alias("quota"),
    )
    deduplicated = candidates.repartition("request_id").distinct()
    sections = top_n(
        deduplicated, ["request_id", "source"], trending_order(), col("quota")
    )
    return limit_recommendations(sections.drop("quota"))


def recommend_hybrid(audience: Audience, model: Model) -> DataFrame:
    """Rank by a blended collaborative, content and popularity ``score``, for users with moderate history."""
    return _compose_with_backfill(audience, model, blend=_get_blended_candidates)


def recommend_diverse(audience: Audience, model: Model) -> DataFrame:
    """Recommend mainly by latent factors, then by content for diversity, for users with extensive history."""
    return _compose_with_backfill(
        audience, model, collaborative=_get_svd_candidates, content=recommend_content
    )


def recommend_content_first(audience: Audience, model: Model) -> DataFrame:
    """Recommend by content and backfill with trending movies, without using collaborative filtering."""
    return _compose_with_backfill(audience, model, content=recommend_content)


def _compose_with_backfill(
    audience: Audience, model: Model, **sections: Section
) -> DataFrame:
    """Concatenate sections into recommendation lists and backfill any short lists with trending movies."""

    def combine_sections() -> DataFrame:
        ranked = run_concurrently(
            model.spark,
            [partial(section, audience, model) for section in sections.values()],
        )
        return limit_recommendations(concat_sections(dict(zip(sections, ranked))))

    recommendations = result_of(combine_sections)

    # Backfill only short lists. Already selected movies are appended to the liked movies to exclude them.
    selected_ids = recommendations.groupBy("request_id").agg(
        collect_list("movie_id").alias("held")
    )
    selected_count = zeroifnull(array_size("held"))
    profile_updates = {
        "listed": selected_count,
        "k": col("k") - selected_count,
        "liked": concat("liked", coalesce("held", array())),
    }
    profiles = audience.profiles.join(selected_ids, "request_id", "left").withColumns(
        profile_updates
    )
    underfilled = checkpoint(profiles.where("k > 0").drop("held"))
    if underfilled.isEmpty():
        return recommendations
    trending = recommend_trending(replace(audience, profiles=underfilled), model)
    backfill = trending.join(underfilled.select("request_id", "listed"), "request_id")
    backfill_cols = {name: col(name) + col("listed") for name in ("rank", "k")} | {
        "source": lit("trending")
    }
    return union_by_name(
        [recommendations, backfill.withColumns(backfill_cols).drop("listed")]
    )


def _get_blended_candidates(audience: Audience, model: Model) -> DataFrame:
    settings = model.settings
    depth = model.settings.blend_depth
    eligible_ratings = audience.ratings.where(
        has_min_ratings(settings.min_neighbour_ratings)
    )
    cf_candidates, content_candidates = run_concurrently(
        model.spark,
        [
            lambda: assign_user_lists(
                audience.profiles,
                recommend_user_cf(eligible_ratings, model, depth, audience.seen),
                lit(depth),
            ),
            lambda: recommend_content(audience, model, depth),
        ],
    )
    all_candidates = cf_candidates.unionByName(
        content_candidates, allowMissingColumns=True
    )
    candidates = (
        skew_join(
            all_candidates,
            model.chart.select("movie_id", "popularity_score"),
            ["movie_id"],
        )
        .repartition("request_id")
        .groupBy("request_id", "user_id", "k", "movie_id", "popularity_score")
        .agg(
            F.max("collab_score").alias("collab_score"),
            F.max("similarity_score").alias("similarity_score"),
        )
    )

    def normalize_by_max(score_col: str) -> Column:
        return zeroifnull(
            col(score_col) / F.max(score_col).over(Window.partitionBy("request_id"))
        )

    scores = (
        normalize_by_max("collab_score"),
        normalize_by_max("similarity_score"),
        col("popularity_score"),
    )
    blended = candidates.withColumn(
        "score",
        sum(score * weight for score, weight in zip(scores, settings.blend_weights)),
    )
    top_candidates = top_n(
        blended, ["request_id"], ranking_order("score", then="movie_id"), col("k")
    )
    # Floating-point sums depend on row order, so round to give a request the same result in any batch.
    return top_candidates.withColumn("collab_score", round_score("collab_score"))


def _get_svd_candidates(audience: Audience, model: Model) -> DataFrame:
    quota = lead_section_quota(model.settings)
    user_lists = recommend_svd(
        audience.ratings,
        model,
        compute_user_depths(audience.profiles, quota),
        audience.seen,
    )
    return top_n(
        assign_user_lists(audience.profiles, user_lists, quota + size("liked")),
        ["request_id"],
        ["rank"],
        quota,
    )
