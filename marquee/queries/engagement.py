"""Queries on user engagement with recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import clicks
from marquee.operators import engagement as usage
from marquee.operators.logs import accepted, logged_events, parse_event_log
from marquee.operators.responses import strategy_label
from marquee.sources.inputs import read_input, read_inputs


def click_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate by strategy and list position."""
    impressions, feedback, movies = read_inputs(
        spark, data_dir, "impressions", "feedback", "movies"
    )
    return clicks.click_through_rate(
        impressions, clicks.movie_clicks(feedback, movies), strategy_label(), "slot"
    )


def movie_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions, users reached and clicks per movie."""
    impressions, feedback, movies = read_inputs(
        spark, data_dir, "impressions", "feedback", "movies"
    )
    return clicks.movie_click_report(
        impressions, clicks.movie_clicks(feedback, movies), movies
    )


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count, user count and mean rating per day and feedback type."""
    return usage.engagement(read_input(spark, data_dir, "feedback"))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from first click on a movie to watch to rating."""
    return usage.engagement_funnel(read_input(spark, data_dir, "feedback"))


def strategy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage per strategy, with list size and inference time."""
    return usage.strategy_usage(
        logged_events(read_input(spark, data_dir, "service_log"))
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and weekly active user counts from the service's event log."""
    return usage.active_users(
        accepted(parse_event_log(read_input(spark, data_dir, "service_log")))
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users shown recommendations per hour and over the trailing 24 hours."""
    return usage.active_users_approx(read_input(spark, data_dir, "impressions"))
