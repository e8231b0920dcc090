"""Ranked list assembly: excluding seen movies, scanning charts, and concatenating sections.

A single user can account for a large share of all requests and ratings. So anything that depends on a user's
history is computed once per user, and each request then reads only the few ranks it needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    floor,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from marquee.operators.joins import skew_join, union_by_name
from marquee.operators.ordering import top_n
from marquee.operators.ratings import KEY_COLUMNS
from marquee.operators.requests import Audience
from marquee.runtime import checkpoint

_PAGE_SIZE = 1024


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove candidate movies that the user has already seen."""
    return skew_join(
        candidates, seen.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti"
    ).select(*candidates.columns)


def rerank_slots(slots: DataFrame, page_size: int = _PAGE_SIZE) -> DataFrame:
    """Deduplicate the remaining rows of each shown list and assign a consecutive ``rank`` in slot order.

    Ranks are computed per page, so even a very long list is distributed across tasks.
    """
    page_keys = ["list_id", "page"]
    paged = slots.withColumn("page", floor(col("slot") / page_size))
    # Duplicate rows are identical, so each page's set is bounded and is deduplicated before the shuffle.
    pages = paged.groupBy(*page_keys).agg(
        sort_array(collect_set(struct("slot", *KEY_COLUMNS))).alias("rows")
    )
    pages = checkpoint(pages.withColumn("size", size("rows")))
    page_offset = F.sum("size").over(
        Window.partitionBy("list_id").orderBy("page")
    ) - col("size")
    offsets = pages.select(*page_keys, page_offset.alias("earlier")).where(
        col("earlier") > 0
    )
    rows = pages.join(offsets, page_keys, "left").select(
        "list_id", "earlier", posexplode("rows").alias("at", "row")
    )
    return rows.select(
        "list_id",
        "row.*",
        (zeroifnull("earlier") + col("at") + 1).cast("int").alias("rank"),
    )


def exclude_liked(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Remove candidate movies that the request lists as liked. The result is partitioned by request for ranking."""
    liked = profiles.select(
        col("request_id").alias("_request"), col("liked").alias("_liked")
    )
    is_liked = (col("request_id") == col("_request")) & array_contains(
        "_liked", col("movie_id")
    )
    return candidates.join(liked, is_liked, "left_anti")


def compute_user_depths(profiles: DataFrame, min_count: Column, *by: str) -> DataFrame:
    """Compute the list ``depth`` per user that leaves each request ``min_count`` movies after excluding its likes."""
    return profiles.groupBy("user_id", "seen_count", *by).agg(
        F.max(min_count + size("liked")).alias("depth")
    )


def assign_user_lists(
    profiles: DataFrame, user_lists: DataFrame, max_rank: Column, *by: str
) -> DataFrame:
    """For each request, return the first ``max_rank`` rows of its user's list, excluding the request's liked movies.

    Joining on user and rank spreads a high-volume user's requests across tasks. Ranks are not renumbered after
    filtering. If a user has several lists, ``by`` gives the additional join keys that identify each one.
    """
    slots = profiles.select(
        "request_id",
        "user_id",
        "k",
        *by,
        explode(sequence(lit(1), max_rank)).alias("rank"),
    )
    return exclude_liked(slots.join(user_lists, ["user_id", *by, "rank"]), profiles)


def scan_chart(
    audience: Audience, chart: DataFrame, page_size: int = _PAGE_SIZE
) -> DataFrame:
    """Return the top ``k`` chart movies per request, excluding the user's seen movies and the request's likes.

    ``chart`` holds each movie's 1-based position in ``place``; its other columns are passed through.
    """
    candidates = get_chart_candidates(audience, chart, col("k"), page_size=page_size)
    return top_n(candidates, ["request_id"], ["place"], col("k")).drop("place")


def get_chart_candidates(
    audience: Audience,
    chart: DataFrame,
    min_count: Column,
    *by: str,
    page_size: int = _PAGE_SIZE,
) -> DataFrame:
    """Return at least the top ``min_count`` unseen and unliked movies per profile, from the chart keyed on ``by``.

    Each chart is scanned once per user, regardless of their request count. It is split into pages, and the count of
    seen movies per page determines which positions to check, even if the user has seen nearly everything.
    """
    profiles = audience.profiles
    position = col("place")
    depth = col("depth")
    scan_keys = ["user_id", *by]
    scan_depths = compute_user_depths(profiles, min_count, *by).drop("seen_count")
    history = skew_join(
        audience.seen,
        compute_user_depths(profiles, min_count),
        ["user_id"],
        salt_by="movie_id",
    )
    seen = (
        skew_join(
            history,
            chart.select("movie_id", *by, "place"),
            ["movie_id"],
            salt_by="user_id",
        )
        .where(position <= depth + col("seen_count"))
        .select(*scan_keys, "depth", "place")
    )
    seen_positions = checkpoint(
        union_by_name(
            [
                (
                    skew_join(
                        seen.drop("depth"), scan_depths, scan_keys, salt_by="place"
                    )
                    if by
                    else seen
                ),
                scan_depths,
            ]
        )
    )
    page_start = zeroifnull(floor((position - 1) / page_size) * page_size).alias(
        "start"
    )
    pages = seen_positions.groupBy(*scan_keys, "depth", page_start).agg(
        count("place").alias("seen")
    )

    # Each range ends at the user's next page with ratings, or once it is guaranteed to fill the list.
    page_window = Window.partitionBy(*scan_keys).orderBy("start")
    range_end = least(
        lead("start").over(page_window), depth + F.sum("seen").over(page_window)
    )
    ranges = pages.withColumn("end", range_end).where(
        col("end") - col("start") > col("seen")
    )
    candidates = ranges.select(
        *scan_keys, "depth", explode(sequence(col("start") + 1, "end")).alias("place")
    )
    unseen = top_n(
        candidates.join(seen_positions, [*scan_keys, "place"], "left_anti"),
        scan_keys,
        ["place"],
        depth,
    )

    user_lists = skew_join(unseen, chart, [*by, "place"], salt_by="user_id").drop(
        "depth"
    )
    return assign_user_lists(profiles, user_lists, min_count + size("liked"), *by)


def concat_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ranked sections, tagging each row with its section's name (``source``) and index (``section_pos``)."""
    return union_by_name(
        df.withColumns({"source": lit(source), "section_pos": lit(position)})
        for position, (source, df) in enumerate(sections.items())
    )


def limit_recommendations(candidates: DataFrame) -> DataFrame:
    """Return each request's first ``k`` distinct movies, ordered by section and then rank, not by score."""
    order_by = ["section_pos", "item_pos"]
    partitioned = candidates.withColumnRenamed("rank", "item_pos").repartition(
        "request_id"
    )
    deduplicated = top_n(
        partitioned, ["request_id", "movie_id"], order_by, 1, name="occurrence"
    )
    return top_n(deduplicated, ["request_id"], order_by, col("k")).drop(
        "occurrence", *order_by
    )
