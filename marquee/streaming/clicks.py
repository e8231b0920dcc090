"""Streaming click-through rates computed from impressions and feedback."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.times import HOUR, period_start, utc_day
from marquee.operators.clicks import (
    clicked_impressions,
    count_impressions,
    movie_clicks,
)
from marquee.operators.joins import semi_join, union_by_name
from marquee.operators.ratings import KEY_COLUMNS
from marquee.operators.responses import strategy_label
from marquee.runtime import checkpoint, run_concurrently
from marquee.sources.schemas import INPUT_SCHEMAS
from marquee.sources.warehouse import Warehouse
from marquee.streaming.batches import add_to, for_each_batch
from marquee.streaming.history import HistoryStore


def track_click_through(
    impressions_df: DataFrame,
    feedback_df: DataFrame,
    movies_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain impression counts, clicked impression counts and CTR per hour and strategy in ``click_through``.

    A late impression can change the attribution of a click that was already counted, which a stream-stream join
    cannot retract. Each batch therefore attributes clicks twice, without and with its own rows, and applies the
    delta. Only the batch's user-movie pairs are considered, and only within a day of its rows, which covers the
    attribution window. Stored impressions are read only around those pairs' clicks, and redeliveries are detected by ID.
    """
    events_df = union_by_name(
        [
            impressions_df.select(struct("*").alias("shown")),
            feedback_df.select(struct("*").alias("reaction")),
        ]
    )
    impression_history = HistoryStore(
        warehouse,
        "state/impressions",
        INPUT_SCHEMAS["impressions"].toDDL(),
        ["list_id", "slot"],
    )
    click_history = HistoryStore(
        warehouse,
        "state/clicks",
        "user_id bigint, movie_id bigint, ts timestamp",
        [*KEY_COLUMNS, "ts"],
    )
    group_columns = (period_start("ts", HOUR).alias("hour_start"), strategy_label())

    def count_clicked_impressions(
        candidate_impressions_df: DataFrame, clicks_df: DataFrame
    ) -> DataFrame:
        return count_impressions(
            clicked_impressions(candidate_impressions_df, clicks_df),
            "clicked",
            *group_columns,
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_impressions_df, batch_feedback_df = (
            batch_df.dropna(subset=name).select(f"{name}.*")
            for name in ("shown", "reaction")
        )
        new_clicks_df = checkpoint(movie_clicks(batch_feedback_df, movies_df))
        new_impressions_df, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: impression_history.record_new(batch_impressions_df, label),
                lambda: click_history.record(new_clicks_df, label),
            ],
        )
        old_clicks_df = _read_adjacent_days(
            click_history, union_by_name([new_impressions_df, new_clicks_df]), label
        )
        old_impressions_df = _read_adjacent_days(
            impression_history, union_by_name([old_clicks_df, new_clicks_df]), label
        )
        retractions_df, additions_df = run_concurrently(
            warehouse.spark,
            [
                lambda: count_clicked_impressions(
                    old_impressions_df, old_clicks_df
                ).withColumn("clicked", -col("clicked")),
                lambda: count_clicked_impressions(
                    union_by_name([old_impressions_df, new_impressions_df]),
                    union_by_name([old_clicks_df, new_clicks_df]),
                ),
            ],
        )
        changes_df = union_by_name(
            [
                new_impressions_df.groupBy(*group_columns).agg(
                    count("*").alias("impressions")
                ),
                retractions_df,
                additions_df,
            ]
        ).fillna(0)
        add_to(
            warehouse["click_through"],
            changes_df,
            label,
            derived={"ctr": col("clicked") / col("impressions")},
        )

    return for_each_batch(
        events_df, warehouse, "track_click_through", process_batch, trigger_interval
    )


def _read_adjacent_days(history: HistoryStore, df: DataFrame, label: str) -> DataFrame:
    """Read other batches' rows for the user-movie pairs in ``df``, from the same and adjacent days."""
    days = df.select(utc_day("ts")).distinct().collect()
    history_df = history.on_days(
        {day + timedelta(days=offset) for (day,) in days for offset in (-1, 0, 1)},
        label,
    )
    return checkpoint(semi_join(history_df, df, KEY_COLUMNS))
