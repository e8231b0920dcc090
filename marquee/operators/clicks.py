"""Click attribution and click-through rate (CTR) metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    try_divide,
    unix_micros,
    zeroifnull,
)

from marquee.functions.times import DAY, MICROS
from marquee.operators.feedback import CLICKED, filter_movie_feedback
from marquee.operators.joins import semi_join, union_by_name
from marquee.operators.ordering import with_running_aggregates
from marquee.operators.ratings import KEY_COLUMNS
from marquee.runtime import checkpoint, run_concurrently


def movie_clicks(feedback: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the user, movie and timestamp of every valid click on a catalog movie."""
    return filter_movie_feedback(feedback, movies, col("action") == CLICKED).select(
        *KEY_COLUMNS, "ts"
    )


def clicked_impressions(
    impressions: DataFrame, clicks: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Return the distinct impressions with at least one attributed click.

    A click is attributed to the latest impression for its user and movie less than ``window_seconds`` before it.
    Timestamp ties are broken by highest list id, then lowest slot. Both event types are unioned into one timeline
    and the latest impression is forward-filled, which avoids a range join between clicks and impressions.
    """
    clicks = checkpoint(clicks.select(*KEY_COLUMNS, "ts"))
    candidates = semi_join(impressions, clicks, KEY_COLUMNS)
    impression = struct(
        "ts", "list_id", (-col("slot")).alias("minus_slot"), "slot", "strategy"
    ).alias("mark")
    timeline = (
        union_by_name([candidates.select(*KEY_COLUMNS, "ts", impression), clicks])
        .groupBy(*KEY_COLUMNS, "ts")
        .agg(F.max("mark").alias("mark"), bool_or(isnull("mark")).alias("click"))
    )
    return (
        with_running_aggregates(timeline, KEY_COLUMNS, ["ts"], ["mark"], F.max)
        .where(
            col("click")
            & (
                unix_micros("ts") - unix_micros("running_mark.ts")
                < window_seconds * MICROS
            )
        )
        .select(*KEY_COLUMNS, "running_mark.*")
        .drop("minus_slot")
        .distinct()
    )


def count_impressions(
    impressions: DataFrame, output_col: str, *group_by: Column | str
) -> DataFrame:
    """Count impressions per group into ``output_col``, deduplicating redelivered rows."""
    deduped = impressions.select(
        *group_by, col("list_id").alias("_list"), col("slot").alias("_slot")
    ).distinct()
    return deduped.groupBy(*deduped.columns[: len(group_by)]).agg(
        count("*").alias(output_col)
    )


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add ``ctr``, the ratio of ``clicked`` to ``impressions``."""
    return counts.withColumn("ctr", try_divide("clicked", "impressions"))


def click_through_rate(
    impressions: DataFrame, clicks: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Compute the impression count, clicked impression count and CTR per group."""
    impression_counts, clicked_counts = run_concurrently(
        impressions.sparkSession,
        [
            lambda: checkpoint(
                count_impressions(impressions, "impressions", *group_by)
            ),
            lambda: count_impressions(
                clicked_impressions(impressions, clicks), "clicked", *group_by
            ),
        ],
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in ("impressions", "clicked")
    ]
    return with_ctr(
        union_by_name([impression_counts, clicked_counts])
        .groupBy(*impression_counts.columns[: len(group_by)])
        .agg(*totals)
    )


def movie_click_report(
    impressions: DataFrame, clicks: DataFrame, movies: DataFrame
) -> DataFrame:
    """Report impressions, users reached, clicks and exposure share per movie, including movies never shown."""
    user_movie_counts = click_through_rate(impressions, clicks, *KEY_COLUMNS)
    counts = checkpoint(
        user_movie_counts.groupBy("movie_id").agg(
            F.sum("impressions").alias("impressions"),
            count("*").alias("users"),
            F.sum("clicked").alias("clicked"),
        )
    )
    report = with_ctr(
        movies.select("movie_id", "title").join(counts, "movie_id", "full").fillna(0)
    )
    exposure_share = try_divide(
        "impressions", counts.agg(F.sum("impressions")).scalar()
    )
    return report.withColumn("exposure_share", coalesce(exposure_share, lit(0.0)))
