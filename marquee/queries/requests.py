"""Queries that process requests and format responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marquee.operators import lists, requests, responses
from marquee.operators.ratings import KEY_COLUMNS, current_ratings, is_valid_rating
from marquee.plans.logs import log_responses
from marquee.queries.common import create_warehouse
from marquee.sources.inputs import read_input, read_inputs


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with defaults applied and any validation errors."""
    return requests.validate_requests(read_input(spark, data_dir, "rec_requests")).drop(
        "ts"
    )


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the liked titles in each valid request to catalog movies."""
    rec_requests, movies = read_inputs(spark, data_dir, "rec_requests", "movies")
    return requests.resolve_liked_movies(
        requests.get_valid_requests(rec_requests), movies
    )


def route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's rating count and assigned recommendation strategy."""
    history, rec_requests = read_inputs(spark, data_dir, "ratings", "rec_requests")
    users = (
        history.select("user_id")
        .union(rec_requests.select("user_id"))
        .dropna()
        .distinct()
    )
    return requests.route_users(users, current_ratings(history))


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove movies the user has rated or liked from each impression list and rerank the rest."""
    impressions, history = read_inputs(spark, data_dir, "impressions", "ratings")
    rated = history.where(is_valid_rating(col("rating"))).select(*KEY_COLUMNS)
    seen = rated.union(
        resolve_titles(spark, data_dir).select(*KEY_COLUMNS).dropna()
    ).distinct()
    return lists.rerank_slots(
        lists.exclude_seen(impressions.select("list_id", "slot", *KEY_COLUMNS), seen)
    )


def flatten_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten an external scorer's sectioned output into ranked items."""
    return responses.flatten_sections(read_input(spark, data_dir, "sectioned_lists"))


def build_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build client response documents from an external scorer's sectioned output."""
    results = read_input(spark, data_dir, "sectioned_lists")
    return responses.build_responses(
        responses.summarize_results(results),
        responses.flatten_sections(results),
        "result_id",
    )


def recommendation_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return an analytics event for each response."""
    summaries = responses.summarize_results(
        read_input(spark, data_dir, "sectioned_lists")
    )
    return log_responses(summaries, "result_id", create_warehouse(spark))
