"""Output formats for recommendations: items, response documents and log events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    zeroifnull,
)

from marquee.functions.json import event_line, json_line
from marquee.functions.text import coalesce_to_empty_array
from marquee.functions.times import to_utc_timestamp_ntz

SCORE_COLUMNS = (
    "similarity_score",
    "predicted_rating",
    "collab_score",
    "popularity_score",
)
ITEM_FIELDS = (
    "title",
    "vote_average",
    "genres",
    "overview",
    "recommendation_reason",
    "section",
    *SCORE_COLUMNS,
)

# Metadata included in every response, and the fallback label for a missing strategy.
MODEL_VERSION = "1.0.0"
ALGORITHMS_USED = ["collaborative_filtering", "content_based", "popularity_based"]
UNKNOWN_STRATEGY = "unknown"


def strategy_label() -> Column:
    """Return the row's ``strategy``, or ``UNKNOWN_STRATEGY`` if it is null."""
    return coalesce("strategy", lit(UNKNOWN_STRATEGY)).alias("strategy")


def project_recommendations(items: DataFrame, *keys: str) -> DataFrame:
    """Select ``keys`` and the ten item fields, filling nulls in every item field except the scores."""
    defaults = {
        "title": "",
        "vote_average": 0.0,
        "overview": "",
        "recommendation_reason": "",
        "section": "",
    }
    return (
        items.select(*keys, *ITEM_FIELDS)
        .fillna(defaults)
        .withColumn("genres", coalesce_to_empty_array("genres"))
    )


def limit_sections() -> Column:
    """Return a result's first ``num_recommendations`` movies in section order, with their section title and reason."""

    def label_movies(section: Column) -> Column:
        return transform(
            F.slice(section["movies"], 1, col("num_recommendations")),
            lambda movie: struct(
                movie.alias("movie"),
                section["title"].alias("section"),
                section["reason"].alias("why"),
            ),
        )

    return F.slice(
        flatten(array_compact(transform("sections", label_movies))),
        1,
        col("num_recommendations"),
    )


def flatten_sections(results: DataFrame) -> DataFrame:
    """Flatten sectioned scorer output to one row per ``result_id`` and ``rank``, without a shuffle."""
    items = results.select(
        "result_id", posexplode(limit_sections()).alias("offset", "item")
    )
    flattened = items.select(
        "result_id",
        (col("offset") + 1).alias("rank"),
        "item.movie.*",
        "item.section",
        "item.why",
    )
    with_reasons = flattened.withColumn(
        "recommendation_reason", coalesce("recommendation_reason", "why")
    )
    return project_recommendations(with_reasons, "result_id", "rank")


def summarize_results(results: DataFrame) -> DataFrame:
    """Summarize each sectioned result: user, strategy, number of movies returned and inference time."""
    movie_count = aggregate(
        "sections",
        lit(0),
        lambda acc, section: acc + zeroifnull(array_size(section["movies"])),
    )
    return results.select(
        "result_id",
        "ts",
        "user_id",
        strategy_label(),
        least(zeroifnull(movie_count), "num_recommendations").alias(
            "num_recommendations"
        ),
        F.round(col("inference_seconds") * 1000, 2).alias("inference_time_ms"),
    )


def recommendation_event_log(responses: DataFrame) -> DataFrame:
    """Add an ``event`` column containing each response's JSON log line."""
    fields = ("user_id", "strategy", "num_recommendations", "inference_time_ms")
    return responses.withColumn("event", event_line("ts", "recommendation", *fields))


def build_responses(
    summaries: DataFrame, items: DataFrame, key: str, model_version: str = MODEL_VERSION
) -> DataFrame:
    """Build one response document per row of ``summaries``, nesting any matching ``items`` in rank order."""
    sorted_items = array_sort(
        collect_list(struct("rank", struct(*ITEM_FIELDS).alias("item")))
    )["item"]
    with_items = summaries.join(
        items.groupBy(key).agg(sorted_items.alias("items")), key, "left"
    )
    recommendations = coalesce("items", array())
    metadata = struct(
        size(recommendations).alias("total_recommendations"),
        "inference_time_ms",
        lit(model_version).alias("model_version"),
        lit(ALGORITHMS_USED).alias("algorithms_used"),
    )
    return with_items.select(
        key,
        "user_id",
        "strategy",
        recommendations.alias("recommendations"),
        metadata.alias("metadata"),
        col("ts").alias("timestamp"),
    )


def serialize_responses(responses: DataFrame, key: str) -> DataFrame:
    """Serialize each ``build_responses`` document to a JSON ``response``, with summary columns and its log ``event``."""
    utc_timestamp = to_utc_timestamp_ntz("timestamp").alias("timestamp")
    ts = col("timestamp").alias("ts")
    document = json_line(
        "user_id", "strategy", "recommendations", "metadata", utc_timestamp
    )
    flattened = responses.select(
        key, "user_id", "strategy", "metadata.*", document.alias("response"), ts
    )
    with_events = recommendation_event_log(
        flattened.withColumn("num_recommendations", col("total_recommendations"))
    )
    summary_columns = (
        "ts",
        "user_id",
        "strategy",
        "total_recommendations",
        "model_version",
    )
    return with_events.select(key, *summary_columns, "response", "event")
