"""Event-time window aggregations that use bounded state and stay exact however late a row arrives.

Spark's state store holds the aggregates of open windows and emits each update immediately. Once the watermark evicts a
window, Spark would silently drop its rows, so every row is also sent through a passthrough branch. A group that has
rows in a batch but no update from the state store is flagged as ``late`` and processed as a correction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    lit,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from marquee.runtime import checkpoint, run_concurrently
from marquee.sources.warehouse import Warehouse
from marquee.streaming.batches import Handler, for_each_batch, in_session, is_first
from marquee.streaming.history import HistoryStore

WINDOW_SCHEMA = "window_id bigint, window_start timestamp"


def with_window_id(df: DataFrame, window_seconds: int) -> DataFrame:
    """Add a numeric ``window_id``, so a history store can name its files after the windows they contain."""
    return df.withColumn(
        "window_id", floor(unix_seconds("window_start") / window_seconds)
    )


@dataclass(frozen=True)
class WindowedAggregator:
    """Aggregates one ``job`` over tumbling windows of length ``seconds``, with a watermark delay of ``delay`` seconds.

    The delay does not affect results. It trades state size against how often a batch must read from storage.
    """

    out: Warehouse
    job: str
    seconds: int
    delay: int

    def fold(
        self,
        df: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        handler: Handler,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Aggregate columns with ``F.sum``, ``F.min`` or ``F.max``, grouped by the ``ts`` window and all other columns.

        ``handler`` receives each group affected by a batch, with its ``window_start`` and the number of rows ``added``.
        A ``late`` aggregate covers only the added rows, so ``handler`` must merge it with the previous result.
        """
        group_columns = df.drop("ts", *aggregations).columns
        window = F.window("ts", f"{self.seconds} seconds")
        columns = (
            col("window.start").alias("window_start"),
            *group_columns,
            *aggregations,
        )
        is_from_state = col("held")
        grouped = df.withWatermark("ts", f"{self.delay} seconds").groupBy(
            window, *group_columns
        )
        stateful_df = grouped.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )
        passthrough_df = df.select(window, *group_columns, *aggregations).select(
            *columns, lit(False).alias("held")
        )
        combined_df = passthrough_df.union(stateful_df.select(*columns, lit(True)))

        is_late = ~bool_or(is_from_state)
        agg_exprs = [
            when(is_late, agg_fn(name))
            .otherwise(F.max(when(is_from_state, col(name))))
            .alias(name)
            for name, agg_fn in aggregations.items()
        ]
        agg_exprs += [is_late.alias("late"), count_if(~is_from_state).alias("added")]

        def process_batch(batch_df: DataFrame, label: str) -> None:
            totals_df = checkpoint(
                batch_df.groupBy("window_start", *group_columns).agg(*agg_exprs)
            )
            # The first batch creates the job's tables even if it is empty. Later empty batches only evict state.
            if is_first(label) or not totals_df.isEmpty():
                handler(in_session(totals_df, self.out.spark), label)

        return for_each_batch(
            combined_df, self.out, self.job, process_batch, trigger_interval, "update"
        )

    def count(
        self,
        df: DataFrame,
        history_name: str,
        handler: Handler,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Count rows grouped by the ``ts`` window and all other columns, which must not be null.

        ``handler`` receives the cumulative ``count`` of each group affected by a batch, late or not, and the number of
        rows ``added``. Counts are also written to the ``history_name`` folder, which is read only for late rows.
        """
        group_schema = df.drop("ts").schema
        key_columns = ["window_id", "window_start", *group_schema.names]
        history = HistoryStore(
            self.out,
            history_name,
            f"{WINDOW_SCHEMA}, {group_schema.toDDL()}, count bigint",
            key_columns,
            "window_start",
        )

        def correct_late_counts(totals_df: DataFrame, label: str) -> None:
            totals_df = with_window_id(totals_df, self.seconds)
            late_df = totals_df.where("late")
            if not late_df.isEmpty():
                previous_df = (
                    history.matching(late_df, label)
                    .groupBy(*key_columns)
                    .agg(F.max("count").alias("earlier"))
                )
                corrected_df = late_df.join(
                    previous_df, key_columns, "left"
                ).withColumn("count", col("added") + zeroifnull("earlier"))
                totals_df = totals_df.where("NOT late").unionByName(
                    checkpoint(corrected_df.drop("earlier"))
                )
            run_concurrently(
                self.out.spark,
                [
                    partial(history.record, totals_df, label),
                    partial(handler, totals_df, label),
                ],
            )

        return self.fold(
            df.withColumn("count", lit(1).cast("bigint")),
            {"count": F.sum},
            correct_late_counts,
            trigger_interval,
        )
