"""Streaming service monitoring: counters, windowed metrics, the dashboard, rate limit alerts and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, explode, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.scores import percent
from marquee.functions.times import HOUR, MINUTE
from marquee.operators import traffic
from marquee.operators.logs import accepted, parse_access_log, parse_event_log, rejected
from marquee.runtime import checkpoint, run_concurrently
from marquee.sources.warehouse import Warehouse, with_day_partition
from marquee.streaming.batches import add_to, for_each_batch
from marquee.streaming.history import HistoryStore
from marquee.streaming.windows import WINDOW_SCHEMA, WindowedAggregator, with_window_id

# Watermark delays: long for windows with few groups, short for windows with nearly one group per event.
LONG_DELAY = 7 * 24 * HOUR
SHORT_DELAY = 10 * MINUTE


def track_counters(
    calls_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Publish each replica's metrics snapshot to ``counters``.

    Running totals are kept in Spark's state store, with one row per replica and strategy.
    """

    def publish_counters(totals_df: DataFrame, label: str) -> None:
        # A replayed batch must still be evaluated, or its state would not be committed.
        warehouse["counters"].replace(
            traffic.metrics_snapshot(checkpoint(totals_df), "replica"), label
        )

    return for_each_batch(
        traffic.strategy_tallies(calls_df, "replica"),
        warehouse,
        "track_counters",
        publish_counters,
        trigger_interval,
        "complete",
    )


def track_windows(
    calls_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    window_seconds: int = traffic.WINDOW_SECONDS,
    delay: int = LONG_DELAY,
) -> StreamingQuery:
    """Maintain request rate, failure rate and latency per window and path in ``windowed_metrics``.

    Aggregates are kept in Spark's state store. The table is read only for calls more than ``delay`` seconds late.
    """
    latency = col("latency_ms")
    count_conditions = {
        "requests": lit(True),
        "failed": traffic.has_failed(),
        "timed": latency.isNotNull(),
    }
    metric_columns = {
        name: condition.cast("bigint") for name, condition in count_conditions.items()
    }
    metric_columns |= {"total_ms": latency, "max_latency_ms": latency}
    aggregations = dict.fromkeys(metric_columns, F.sum) | {"max_latency_ms": F.max}
    derived_columns = {
        "requests_per_second": col("requests") / window_seconds,
        "failed_pct": percent(col("failed"), col("requests")),
        "mean_latency_ms": try_divide("total_ms", "timed"),
    }

    def publish_metrics(totals_df: DataFrame, label: str) -> None:
        totals_df = with_day_partition(totals_df.drop("added"), "window_start")
        late_df, complete_df = (
            totals_df.where(col("late") == is_late).drop("late")
            for is_late in (True, False)
        )
        add_to(
            warehouse["windowed_metrics"],
            late_df,
            label,
            aggregations,
            derived_columns,
            complete_df,
        )

    metrics_df = calls_df.withColumns(metric_columns).select(
        "ts", "path", *metric_columns
    )
    return WindowedAggregator(warehouse, "track_windows", window_seconds, delay).fold(
        metrics_df, aggregations, publish_metrics, trigger_interval
    )


def maintain_dashboard(
    lines_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``dashboard`` from access log lines. Invalid lines go to ``rejects/dashboard_lines``.

    Percentiles are not additive, so the windows affected by a batch are recomputed from stored latency counts. Files
    are pruned by name, so only those covering the affected windows are opened.
    """
    table = warehouse["dashboard"]
    key_columns = ["window_id", "window_start", "route"]
    columns_ddl = "route string, latency_ms double, count bigint, client_errors bigint, server_errors bigint"
    history = HistoryStore(
        warehouse,
        "state/latencies",
        f"{WINDOW_SCHEMA}, {columns_ddl}",
        key_columns,
        "window_start",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = checkpoint(
            parse_access_log(batch_df).select(
                "ts", "path", "status", "latency_ms", "reason", "line"
            )
        )
        counts_df = checkpoint(
            with_window_id(
                traffic.latency_tallies(accepted(parsed_df)), traffic.WINDOW_SECONDS
            )
        )
        previous_df = history.matching(counts_df, label)
        run_concurrently(
            warehouse.spark,
            [
                lambda: table.upsert(
                    with_day_partition(
                        traffic.dashboard(counts_df.unionByName(previous_df)),
                        "window_start",
                    ),
                    label,
                ),
                lambda: history.record(counts_df, label),
                lambda: warehouse["rejects/dashboard_lines"].append(
                    rejected(parsed_df, "line"), label
                ),
            ],
        )

    return for_each_batch(
        lines_df, warehouse, "maintain_dashboard", process_batch, trigger_interval
    )


def watch_rate_limits(
    lines_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    delay: int = SHORT_DELAY,
) -> StreamingQuery:
    """Maintain one row in ``rate_alerts`` for each client and zone that has exceeded its per-second rate limit.

    Spark's state store holds counts for the last ``delay`` seconds. Older ones are read from ``state/client_seconds``.
    """

    def publish_alerts(counts_df: DataFrame, label: str) -> None:
        violations_df = traffic.client_rate_report(
            counts_df.withColumnRenamed("count", "requests")
        )
        alerts_df = violations_df.groupBy("client", "zone").agg(
            # Count each one-second window only in the batch where it first exceeds the limit.
            count_if(col("excess") <= col("added")).alias("violations"),
            F.min("window_start").alias("first_ts"),
            F.max("window_start").alias("last_ts"),
            F.max("requests").alias("peak_requests"),
        )
        add_to(
            warehouse["rate_alerts"],
            alerts_df,
            label,
            {"first_ts": F.min, "last_ts": F.max, "peak_requests": F.max},
        )

    requests_df = traffic.limited_requests(accepted(parse_access_log(lines_df)))
    return WindowedAggregator(warehouse, "watch_rate_limits", 1, delay).count(
        requests_df, "state/client_seconds", publish_alerts, trigger_interval
    )


def track_active_users(
    lines_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    delay: int = SHORT_DELAY,
) -> StreamingQuery:
    """Maintain exact hourly counts of service log events and distinct users in ``active_users``.

    Each event is exploded into a line ID and a user ID, and each ID is counted in the batch where it first appears for
    that hour. An hour stays in Spark's state store until ``delay`` seconds after it ends, and is then read from
    ``state/hourly_sightings``.
    """

    def publish_active_users(counts_df: DataFrame, label: str) -> None:
        first_seen_by_hour = counts_df.where(col("count") == col("added")).groupBy(
            col("window_start").alias("hour_start")
        )
        increments_df = first_seen_by_hour.agg(
            count_if(~col("of_user")).alias("events"),
            count_if("of_user").alias("active_users"),
        )
        add_to(warehouse["active_users"], increments_df, label)

    exploded_ids = explode(
        create_map(lit(False), "line_id", lit(True), "user_id")
    ).alias("of_user", "id")
    ids_df = accepted(parse_event_log(lines_df)).select("ts", exploded_ids)
    return WindowedAggregator(warehouse, "track_active_users", HOUR, delay).count(
        ids_df, "state/hourly_sightings", publish_active_users, trigger_interval
    )
