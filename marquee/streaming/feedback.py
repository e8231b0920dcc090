"""Streaming jobs that ingest feedback and upsert its ratings into the ratings table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.feedback import is_valid
from marquee.plans.feedback import feedback_store, quarantine_feedback
from marquee.plans.ratings import merge_feedback, seed_ratings
from marquee.runtime import run_concurrently
from marquee.sources.warehouse import Warehouse
from marquee.streaming.batches import for_each_batch


def collect_feedback(
    feedback_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate events, writing valid ones to ``feedback`` and invalid ones to ``rejects/feedback``.

    Duplicates are detected however late they arrive, and each batch reads only the files near its own event IDs.
    """

    def process_batch(batch_df: DataFrame, _: str) -> None:
        append_valid = partial(
            feedback_store(warehouse).append_new, batch_df.where(is_valid())
        )
        run_concurrently(
            warehouse.spark,
            [append_valid, partial(quarantine_feedback, batch_df, warehouse)],
        )

    return for_each_batch(
        feedback_df, warehouse, "collect_feedback", process_batch, trigger_interval
    )


def upsert_ratings(
    feedback_df: DataFrame,
    history_df: DataFrame,
    movies_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Seed ``ratings`` from ``history_df``, then upsert from feedback. A late event never overwrites a newer rating."""
    seed_ratings(history_df, warehouse)
    return for_each_batch(
        feedback_df,
        warehouse,
        "upsert_ratings",
        lambda batch_df, label: merge_feedback(batch_df, movies_df, warehouse, label),
        trigger_interval,
    )
