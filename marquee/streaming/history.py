"""Streaming history that outlives Spark's state store, kept as plain Parquet rows tagged with their micro-batch label."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marquee.runtime import checkpoint
from marquee.sources.event_store import EventStore
from marquee.sources.warehouse import Warehouse


class HistoryStore:
    """An append-only store of micro-batch rows. See ``EventStore`` for ``schema``, ``key`` and ``ts``.

    Reads exclude rows with the current batch's label, so a replay sees the same data as the first attempt. A replay
    appends its rows again, and ``matching`` deduplicates them.
    """

    def __init__(
        self, out: Warehouse, name: str, schema: str, key: Sequence[str], ts: str = "ts"
    ) -> None:
        self._store = EventStore(
            out.spark, out.path(name), f"{schema}, batch string", key, ts
        )

    def record(self, df: DataFrame, label: str) -> None:
        """Append a batch's rows without reading stored data. ``df`` is evaluated several times."""
        self._store.append(df.withColumn("batch", lit(label)))

    def record_new(self, df: DataFrame, label: str) -> DataFrame:
        """Append one row for each key that no other batch has recorded, and return the appended rows."""
        key_columns = list(self._store.key)
        new_df = checkpoint(
            df.dropDuplicates(key_columns).join(
                self.matching(df, label).select(*key_columns), key_columns, "left_anti"
            )
        )
        self.record(new_df, label)
        return new_df

    def matching(
        self, df: DataFrame, label: str, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return other batches' rows that match ``df`` on ``join_keys``, or on the store's key by default."""
        return (
            _exclude_batch(self._store.matching(df, join_keys), label)
            .distinct()
            .drop("batch")
        )

    def on_days(self, days: Iterable[date], label: str) -> DataFrame:
        """Return other batches' rows for ``days``. This is a plain scan, so it includes duplicates from replays."""
        return _exclude_batch(self._store.on_days(days), label).drop("batch")


def _exclude_batch(stored_df: DataFrame, label: str) -> DataFrame:
    return stored_df.where(col("batch") != label)
