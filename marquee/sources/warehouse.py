"""Layout of an output folder: its tables, their keys and their partition columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.times import utc_day
from marquee.sources.table import Table

DAY_COLUMN = "day"

# Key and partition columns of the incrementally written tables. All other tables are fully overwritten.
_INCREMENTAL_TABLES = {
    "catalog": (["movie_id"], None),
    "ratings": (["user_id", "movie_id"], None),
    "cached_lists": (["user_id"], None),
    "requests": (["line_id"], DAY_COLUMN),
    "recommendation_events": (["line_id"], DAY_COLUMN),
    "feedback_events": (["line_id"], DAY_COLUMN),
    "windowed_metrics": (["window_start", "path"], DAY_COLUMN),
    "dashboard": (["window_start", "route"], DAY_COLUMN),
    "active_users": (["hour_start"], None),
    "click_through": (["hour_start", "strategy"], None),
    "rate_alerts": (["client", "zone"], None),
    "rejects/unknown_titles": (["event_id"], None),
    "rejects/access_log": (["line_id"], None),
    "rejects/service_log": (["line_id"], None),
}


class Warehouse:
    """Provides access by name to the tables under an output folder, e.g. ``warehouse["ratings"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.path(name), *_INCREMENTAL_TABLES.get(name, ()))

    def path(self, name: str) -> str:
        """Return the path of the named table or folder."""
        return f"{self.folder}/{name}"


def with_day_partition(df: DataFrame, ts_column: str = "ts") -> DataFrame:
    """Add the UTC day column used to partition event tables."""
    return df.withColumn(DAY_COLUMN, utc_day(ts_column))
