"""Streaming latency percentiles per replica, published when each event-time window closes and corrected for late data.

Spark's state store counts the calls in open windows by replica and latency, which keeps state rows a fixed size and
spreads a busy replica across all partitions. Once the watermark closes a window and evicts its state, Spark would
silently drop that window's late calls. To catch them, a second stateful branch with the same watermark emits the windows
still open in each batch, and calls outside those windows are processed as corrections.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.times import MINUTE, period_start
from marquee.operators.joins import union_by_name, anti_join
from marquee.operators.ordering import exact_percentiles
from marquee.operators.traffic import PERCENTILES, WINDOW_SECONDS
from marquee.runtime import checkpoint, run_concurrently
from marquee.sources.event_store import EventStore
from marquee.sources.warehouse import Warehouse
from marquee.streaming.batches import for_each_batch, in_session
from marquee.streaming.windows import WINDOW_SCHEMA, with_window_id

_WINDOW_KEYS = ("window_id", "window_start", "replica")
_METRIC_COLUMNS = ("requests", *PERCENTILES, "late_requests")


@dataclass(frozen=True)
class StreamingPercentiles:
    """Computes percentiles over tumbling windows of length ``seconds``, with a watermark delay of ``delay`` seconds.

    ``latency_windows`` gets one row when a window closes and another for each correction. ``late_calls`` stores
    late-arriving calls, and ``state/latency_counts`` stores the on-time latency counts needed for corrections.
    """

    out: Warehouse
    seconds: int = WINDOW_SECONDS
    delay: int = 10 * MINUTE

    @property
    def published(self) -> EventStore:
        """The store of all published rows. Rows with zero ``late_requests`` were written when their window closed."""
        metrics_ddl = ", ".join(
            f"{name} {'double' if name in PERCENTILES else 'bigint'}"
            for name in _METRIC_COLUMNS
        )
        return self._store("latency_windows", metrics_ddl, "late_requests")

    @property
    def late_calls(self) -> EventStore:
        """The store of calls that arrived after their window closed."""
        return self._store(
            "late_calls", "call_id bigint, ts timestamp, latency_ms double", "call_id"
        )

    def read(self) -> DataFrame:
        """Return the latest row per closed window and replica, with exact percentiles that include late calls."""
        latest_metrics = max_by(struct(*_METRIC_COLUMNS), "late_requests").alias(
            "latest"
        )
        return (
            self.published.read()
            .groupBy(*_WINDOW_KEYS)
            .agg(latest_metrics)
            .select("window_start", "replica", "latest.*")
        )

    def start(
        self, calls_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over ``calls_df``."""
        calls_df = calls_df.select("call_id", "ts", "replica", "latency_ms")
        heartbeats_df = self.out.spark.readStream.schema("ts timestamp").parquet(
            self.out.path("state/ticks/*/*.parquet")
        )
        watermarked_df = union_by_name([calls_df, heartbeats_df]).withWatermark(
            "ts", f"{self.delay} seconds"
        )
        window = F.window("ts", f"{self.seconds} seconds")
        window_start = col("window.start").alias("window_start")
        closed_counts_df = watermarked_df.groupBy(window, "replica", "latency_ms").agg(
            count("call_id").alias("calls")
        )
        # current_timestamp() is fixed per batch, even on replay, so each open window with calls is emitted once per batch.
        open_windows_df = watermarked_df.select(
            window, current_timestamp()
        ).dropDuplicates()
        branches = {
            "closing": closed_counts_df.select(
                window_start, "replica", "latency_ms", "calls"
            ).where("calls > 0"),
            "open": open_windows_df.select(window_start),
            "call": calls_df.withColumn(
                "window_start", period_start("ts", self.seconds)
            ),
        }
        combined_df = union_by_name(
            branch_df.withColumn("kind", lit(kind))
            for kind, branch_df in branches.items()
        )
        return for_each_batch(
            combined_df,
            self.out,
            "track_percentiles",
            lambda batch_df, _: self._publish(batch_df),
            trigger_interval,
        )

    def close_until(self, timestamp: datetime) -> None:
        """Write a heartbeat that advances the watermark past the window containing ``timestamp``, for idle streams."""
        heartbeat_ts = lit(
            timestamp + timedelta(seconds=self.seconds + self.delay)
        ).alias("ts")
        folder = self.out.path(f"state/ticks/{uuid.uuid4().hex}")
        self.out.spark.range(1, numPartitions=1).select(heartbeat_ts).write.parquet(
            folder
        )

    def _store(self, name: str, columns_ddl: str, extra_key: str) -> EventStore:
        schema = f"{WINDOW_SCHEMA}, replica string, {columns_ddl}"
        return EventStore(
            self.out.spark,
            self.out.path(name),
            schema,
            (*_WINDOW_KEYS, extra_key),
            "window_start",
        )

    def _publish(self, batch_df: DataFrame) -> None:
        """Publish closed windows and corrections. Every write skips existing rows, so replays are idempotent."""
        kind = col("kind")
        counts_store = self._store(
            "state/latency_counts", "latency_ms double, calls bigint", "latency_ms"
        )
        batch_df = in_session(
            checkpoint(with_window_id(batch_df, self.seconds)), self.out.spark
        )
        closed_counts_df = batch_df.where(kind == "closing")
        calls_df = batch_df.where(kind == "call")

        def process_closed_windows() -> list[DataFrame]:
            if closed_counts_df.isEmpty():
                return []
            counts_store.append_new(closed_counts_df)
            return [closed_counts_df]

        def process_late_calls() -> list[DataFrame]:
            late_df = checkpoint(
                anti_join(calls_df, batch_df.where(kind == "open"), ["window_id"])
            )
            if late_df.isEmpty():
                return []
            self.late_calls.append_new(late_df)
            all_late_df = self.late_calls.matching(late_df, _WINDOW_KEYS).withColumn(
                "calls", lit(1)
            )
            return [counts_store.matching(late_df, _WINDOW_KEYS), all_late_df]

        if count_dfs := sum(
            run_concurrently(
                self.out.spark, [process_closed_windows, process_late_calls]
            ),
            [],
        ):
            self.published.append_new(_compute_percentiles(union_by_name(count_dfs)))


def _compute_percentiles(counts_df: DataFrame) -> DataFrame:
    """Compute exact percentiles from counts per latency. Late calls are individual rows with a non-null ``call_id``."""
    sample_count = (
        when(col("latency_ms").isNotNull(), col("calls")).otherwise(0).alias("count")
    )
    agg_exprs = F.sum("calls").alias("requests"), count("call_id").alias(
        "late_requests"
    )
    histogram_df = counts_df.select(
        *_WINDOW_KEYS, "latency_ms", "calls", "call_id", sample_count
    )
    return exact_percentiles(
        histogram_df, _WINDOW_KEYS, "latency_ms", PERCENTILES, *agg_exprs
    )
