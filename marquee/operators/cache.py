"""Cache invalidation for precomputed recommendation lists."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from marquee.operators.requests import PREFERENCE_COLUMNS

# How long a precomputed list may be served.
TIME_TO_LIVE = timedelta(seconds=300)

FRESH = "fresh"


def check_cache_status(
    cached: DataFrame,
    latest_requests: DataFrame,
    now: datetime,
    ttl: timedelta = TIME_TO_LIVE,
) -> DataFrame:
    """Compare the cache with each user's latest request.

    Return one row per user who should have a cache entry, with the preferences it must match, the cached values and
    an ``outcome`` of 'missing', 'changed', 'expired' or 'fresh'. Expired entries with no request are dropped.
    """
    if now.tzinfo is None:
        raise ValueError("now must carry a time zone")
    requested_prefs = col("asked")
    cached_prefs = col("answered")
    entries = cached.select(
        "user_id", struct(*PREFERENCE_COLUMNS).alias("answered"), "cached_at", "titles"
    )
    requests = latest_requests.select(
        "user_id", "request_id", struct(*PREFERENCE_COLUMNS).alias("asked")
    )
    outcome = (
        when(cached_prefs.isNull(), "missing")
        .when(requested_prefs != cached_prefs, "changed")
        .when(col("cached_at") <= now - ttl, "expired")
        .otherwise(FRESH)
    )
    return (
        entries.join(requests, "user_id", "full")
        .withColumns(
            {"outcome": outcome, "wishes": coalesce(requested_prefs, cached_prefs)}
        )
        .where(requested_prefs.isNotNull() | (col("outcome") == FRESH))
        .select("user_id", "request_id", "wishes.*", "cached_at", "titles", "outcome")
    )
