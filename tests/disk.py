"""Helpers for tracking shuffle writes and leftover checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from marquee.runtime import CHECKPOINT_SETTING


def track_shuffle_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the shuffle bytes written since this call."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline = get_total_shuffle_bytes()
    return lambda: get_total_shuffle_bytes() - baseline


def track_checkpoints(spark: SparkSession) -> Callable[[], int]:
    """Return a function that counts the checkpoints created since this call that are still on disk."""
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    baseline = set(checkpoint_dir.glob("*/rdd-*"))
    return lambda: len(set(checkpoint_dir.glob("*/rdd-*")) - baseline)
