"""Engagement metrics: feedback activity, the click-to-rating funnel, strategy usage and active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from marquee.functions.times import HOUR, period_start, utc_day
from marquee.operators.feedback import (
    CLICKED,
    RATED,
    WATCHED,
    is_valid,
    get_valid_feedback,
)
from marquee.operators.joins import skew_join
from marquee.operators.responses import strategy_label

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def engagement(feedback: DataFrame) -> DataFrame:
    """Compute the valid event count, distinct users, rating count and mean rating per day and action."""
    return (
        get_valid_feedback(feedback)
        .groupBy(utc_day("ts").alias("day"), "action")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            count("rating").alias("ratings"),
            avg("rating").alias("mean_rating"),
        )
    )


def engagement_funnel(feedback: DataFrame) -> DataFrame:
    """Compute the click-watch-rating conversion funnel for user-title pairs, grouped by day of first click."""
    funnel_keys = ["user_id", "movie_title"]

    def get_action_ts(action: str) -> Column:
        return when(col("action") == action, col("ts"))

    events = feedback.where(is_valid()).select(*funnel_keys, "action", "ts")
    first_clicks = (
        events.where(col("action") == CLICKED)
        .groupBy(*funnel_keys)
        .agg(F.min("ts").alias("start"))
    )
    journeys = (
        skew_join(
            events.where(col("action").isin(CLICKED, WATCHED, RATED)),
            first_clicks,
            funnel_keys,
        )
        .where(col("ts") >= col("start"))
        .groupBy(*funnel_keys, "start")
        .agg(
            F.min(get_action_ts(WATCHED)).alias("first_watch"),
            F.max(get_action_ts(RATED)).alias("last_rating"),
        )
    )
    daily_counts = journeys.groupBy(utc_day("start").alias("day")).agg(
        count("*").alias("clicked"),
        count("first_watch").alias("watched"),
        count_if(col("last_rating") >= col("first_watch")).alias("rated"),
    )
    return daily_counts.withColumns(
        {
            "watch_rate": col("watched") / col("clicked"),
            "rating_rate": try_divide("rated", "watched"),
        }
    )


def strategy_usage(events: DataFrame) -> DataFrame:
    """Compute the response count, daily share, mean list length and mean inference time per day and strategy."""
    usage = (
        events.where(col("event_type") == "recommendation")
        .groupBy(utc_day("ts").alias("day"), strategy_label())
        .agg(
            count("*").alias("responses"),
            avg("num_recommendations").alias("mean_recommendations"),
            avg("inference_time_ms").alias("mean_inference_ms"),
        )
    )
    share = (
        col("responses") / F.sum("responses").over(Window.partitionBy("day"))
    ).alias("share")
    return usage.select(
        "day",
        "strategy",
        "responses",
        share,
        "mean_recommendations",
        "mean_inference_ms",
    )


def active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """For each day with events, compute exact active user counts for that day and the trailing ``window_days``."""
    visits = events.select(utc_day("ts").alias("visit"), "user_id").distinct()
    user_counts = (
        visits.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("visit", "age").alias("day"), "user_id")
        .agg((F.min("age") == 0).alias("today"))
        .groupBy("day")
        .agg(count_if("today").alias("daily_users"), count("*").alias("weekly_users"))
    )
    return user_counts.where(col("daily_users") > 0)


def active_users_approx(events: DataFrame, window_hours: int = 24) -> DataFrame:
    """For each hour with events, estimate active user counts for that hour and the trailing ``window_hours``.

    A single scan builds a small HyperLogLog sketch per hour, and the sketches are merged over the sliding window.
    """
    sketches = events.groupBy(period_start("ts", HOUR).alias("hour")).agg(
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users")
    )
    user_counts = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_hours - 1))))
        .groupBy(
            timestamp_seconds(unix_seconds("hour") + col("age") * HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("users"))).alias(
                "hourly_users"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias(f"users_{window_hours}h"),
        )
    )
    return user_counts.where(col("hourly_users").isNotNull())
