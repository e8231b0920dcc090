"""Skew-resistant ranks, running aggregates and percentiles that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from marquee.runtime import checkpoint

Order = Sequence[Column | str]


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int | Column,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in the column ``name``.

    When ``n`` is an integer, Spark applies the group limit before the shuffle, so groups may be of any size. Pass a
    column only when groups are known to be small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).where(col(name) <= n)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    agg_fn: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Compute a running ``F.sum`` or ``F.max`` of ``columns`` within groups of any size.

    Adds ``running_NAME``, which covers the rows up to and including the current row, and ``total_NAME``, which covers
    the group. The rows are range-partitioned evenly, each partition is aggregated independently, and the result
    is combined with the group's aggregate over the preceding partitions.
    """
    merge_fn = {F.sum: lambda a, b: coalesce(a + b, a, b), F.max: greatest}[agg_fn]
    # Checkpoint to pin the partitions: range boundaries are sampled and could change on recomputation.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumns(
            {"_slice": spark_partition_id(), "_all": lit(True)}
        )
    )
    group_keys = [*keys] or ["_all"]
    partition_keys = [*group_keys, "_slice"]

    group_window = Window.partitionBy(*group_keys).orderBy("_slice")
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_aggs = (
        partitioned.groupBy(*partition_keys)
        .agg(*[agg_fn(name).alias(name) for name in columns])
        .select(
            *[col(name).alias(f"_of{name}") for name in partition_keys],
            *[
                agg_fn(name).over(preceding_partitions).alias(f"_earlier_{name}")
                for name in columns
            ],
            *[
                agg_fn(name).over(all_partitions).alias(f"_every_{name}")
                for name in columns
            ],
            count("*").over(all_partitions).alias("_slices"),
        )
        .where(col("_slices") > 1)
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_aggs = partitioned.select(
        "*",
        *[
            agg_fn(name).over(running_frame).alias(f"_so_far_{name}")
            for name in columns
        ],
        *[agg_fn(name).over(full_frame).alias(f"_whole_{name}") for name in columns],
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    joined = local_aggs.join(
        broadcast(group_aggs),
        [col(name).eqNullSafe(col(f"_of{name}")) for name in partition_keys],
        "left",
    )
    return joined.select(
        *df.columns,
        *[
            merge_fn(col(f"_so_far_{name}"), col(f"_earlier_{name}")).alias(
                f"running_{name}"
            )
            for name in columns
        ],
        *[
            coalesce(f"_every_{name}", f"_whole_{name}").alias(f"total_{name}")
            for name in columns
        ],
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, size: str | None = None
) -> DataFrame:
    """Add a 1-based row number per group as the column ``name``, and optionally the group's row count as ``size``."""
    running_counts = with_running_aggregates(
        df.withColumn("_one", lit(1)), keys, order, ["_one"]
    )
    size_cols = [col("total__one").alias(size)] if size else []
    return running_counts.select(
        *df.columns, col("running__one").alias(name), *size_cols
    )


def dense_index(df: DataFrame, column: str, name: str) -> DataFrame:
    """Return the distinct values of a column, indexed from 0 in ascending order."""
    return number_rows(df.select(column).distinct(), [], [column], name).withColumn(
        name, col(name) - 1
    )


def exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Return each group's ``count``, linearly interpolated ``quantiles`` and any ``extra_aggs``.

    ``value_counts`` holds each value's frequency in ``count``. This avoids the built-in exact percentile, which
    collects all values of a group in the memory of one task.
    """
    cumulative_counts = with_running_aggregates(
        value_counts, keys, [value_col], ["count"]
    )
    end_position = col("running_count")

    def value_at(position: Column) -> Column:
        return F.max(
            when(
                (position >= end_position - col("count")) & (position < end_position),
                col(value_col),
            )
        )

    def interpolate_percentile(quantile: float) -> Column:
        position = (col("total_count") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *[
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
        *extra_aggs,
    )
