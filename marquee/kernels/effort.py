"""Accumulator-based metrics for similarity searches."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SearchMetrics:
    """Counts the ``tiles`` processed and ``pairs`` scored by all searches that share this instance.

    Re-executed tasks may be double-counted. Without a Spark session, recording is a no-op.
    """

    def __init__(self, spark: SparkSession | None) -> None:
        self._totals = (
            [spark.sparkContext.accumulator(0) for _ in range(2)] if spark else []
        )

    def add_tile(self, n_pairs: int) -> None:
        """Record a completed tile and its pair count. Called from the task that processed the tile."""
        for accumulator, increment in zip(self._totals, (1, int(n_pairs))):
            accumulator.add(increment)

    @property
    def tiles(self) -> int:
        """The number of processed tiles."""
        return self._totals[0].value

    @property
    def pairs(self) -> int:
        """The number of scored pairs."""
        return self._totals[1].value


NOOP_METRICS = SearchMetrics(None)
