"""Queries that monitor service health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.times import HOUR, period_start, utc_day
from marquee.operators import logs, traffic
from marquee.plans.logs import ingest_access_log, ingest_event_log
from marquee.queries.common import create_warehouse
from marquee.sources.inputs import read_input


def _load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = read_input(spark, data_dir, "api_calls")
    return calls.withColumns(
        {"day": utc_day("ts"), "hour_start": period_start("ts", HOUR)}
    )


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the proxy access log into a typed table of requests."""
    return ingest_access_log(
        read_input(spark, data_dir, "access_log"), create_warehouse(spark)
    )


def event_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recommendation and feedback events from the raw service log."""
    return ingest_event_log(
        read_input(spark, data_dir, "service_log"), create_warehouse(spark)
    )


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all API calls into one row of counts, mean latency and usage per strategy."""
    return traffic.metrics_snapshot(
        traffic.strategy_tallies(_load_calls(spark, data_dir))
    )


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call, success and failure counts and mean latency per day and path."""
    return traffic.request_counts(_load_calls(spark, data_dir), "day", "path")


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client error, server error and exception rates per hour and replica."""
    return traffic.error_rate(_load_calls(spark, data_dir), "hour_start", "replica")


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second over five-minute windows that slide every minute."""
    return traffic.request_rate(_load_calls(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact P50, P95 and P99 latency per day and path."""
    return traffic.latency_percentiles(_load_calls(spark, data_dir), "day", "path")


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate P50, P95 and P99 latency for each replica over its full history."""
    return traffic.latency_percentiles_approx(_load_calls(spark, data_dir), "replica")


def latency_histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly cumulative latency histograms and estimate P95 from them."""
    return traffic.histogram_quantile(_load_calls(spark, data_dir), "hour_start")


def running_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each replica's running request count and mean latency after every call."""
    return traffic.running_mean_latency(_load_calls(spark, data_dir), "replica")


def client_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seconds in which a client exceeded a proxy rate limit."""
    requests = logs.accepted(
        logs.parse_access_log(read_input(spark, data_dir, "access_log"))
    )
    return traffic.client_rate_report(traffic.client_seconds(requests))


def error_log_search(
    spark: SparkSession, data_dir: str, level: str = "ERROR"
) -> DataFrame:
    """Filter the logs of all replicas by ``level``, returning error lines by default."""
    return logs.filter_log_level(read_input(spark, data_dir, "service_log"), level)


def recommendation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed recommendation calls by error message, with the affected users and replicas."""
    return logs.recommendation_failures(read_input(spark, data_dir, "service_log"))
