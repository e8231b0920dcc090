"""Nearest-neighbour search partitioned into tiles of bounded size.

A search first selects the *cells* of targets that each query must probe. This module splits each cell's queries
into batches and its targets into shards. A task compares one batch with one shard and emits only the top matches
per query, so the full set of pairs is never materialized and a very large cell just produces more tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marquee.kernels.search import MATCHES_SCHEMA
from marquee.operators.joins import skew_join
from marquee.runtime import checkpoint, core_count, part_count, task_count

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Sentinel threshold that is lower than any score.
NO_MIN_SCORE = -1e300

# When more tiles than this need the same rows, the replication itself is parallelized across tasks.
MAX_REPLICATION = 128

# Minimum batch size when splitting a full shard's queries across idle cores.
_MIN_BATCH_SIZE = 512


def run_tiles(
    left: DataFrame,
    right: DataFrame,
    kernel: Kernel,
    schema: str,
    tile_count: int | None = None,
) -> DataFrame:
    """Cogroup both sides by ``tile`` and apply ``kernel`` to each tile present in both.

    Pass ``tile_count`` if tiles are numbered from 0, to distribute them evenly across tasks.
    """
    partition_count = task_count(left.sparkSession)

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Both sides often derive from the same table, so re-alias the columns to avoid ambiguity in the cogroup.
        df = df.toDF(*df.columns)
        if tile_count is None or tile_count >= 2**31:
            return df.repartition(partition_count, "tile").groupBy("tile")
        if dict(df.dtypes)["tile"] != "int":
            df = df.withColumn("tile", col("tile").cast("int"))
        return df.repartitionById(min(tile_count, partition_count), "tile").groupBy(
            "tile"
        )

    def apply_if_nonempty(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            kernel(left_rows, right_rows)
            if left_rows.num_rows and right_rows.num_rows
            else pa.table({})
        )

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(apply_if_nonempty, schema)
    )


def hash_bucket(key: str, bucket_count: Column | int) -> Column:
    """Assign each row to one of ``bucket_count`` buckets by hashing its key."""
    return pmod(xxhash64(key), lit(bucket_count)).cast("int")


def search_shard(
    queries: DataFrame,
    query_count: int,
    targets: DataFrame,
    kernel: Kernel,
    tile_size: int,
) -> DataFrame:
    """Return each query's top matches among at most ``tile_size`` targets, as ``id``, ``target`` and ``score``.

    Both sides need an ``id`` and the columns the kernel compares. Each query also specifies the number of matches
    (``depth``), the minimum score (``floor``) and the targets to skip (``excluded``).
    """
    batch_count = part_count(
        queries.sparkSession, query_count, _MIN_BATCH_SIZE, tile_size
    )
    if batch_count > MAX_REPLICATION:
        targets = targets.repartition(task_count(targets.sparkSession), "id")
    replicated = targets.withColumn("tile", _explode_indices(lit(batch_count)))
    return run_tiles(
        queries.withColumn("tile", hash_bucket("id", batch_count)),
        replicated,
        kernel,
        MATCHES_SCHEMA,
        batch_count,
    )


def search_cells(
    query_cells: DataFrame,
    members: DataFrame,
    queries: DataFrame,
    targets: DataFrame,
    kernel: Kernel,
    tile_size: int,
    schema: str = MATCHES_SCHEMA,
    batch_size: int | None = None,
) -> DataFrame:
    """Search every shard of the cells assigned to each query, as ``search_shard`` does for a single shard.

    ``query_cells`` and ``members`` map query ids and target ids to a ``cell``. Tiles are computed on these narrow
    rows and the vectors are joined last. Any extra columns are passed to the kernel along with the vectors.

    Each batch needs a copy of the cell's targets. If ``batch_size`` is set, batches are not split to use idle cores.
    """
    query_counts = query_cells.groupBy("cell").agg(F.count("*").alias("visitors"))
    cell_sizes = query_counts.join(
        members.groupBy("cell").agg(F.count("*").alias("members")), "cell"
    )
    work_units = (
        col("visitors") * least(col("members") / tile_size, lit(1)) / _MIN_BATCH_SIZE
    )
    batch_count = greatest(
        col("visitors") / tile_size,
        least(work_units, lit(core_count(query_cells.sparkSession))),
    )
    if batch_size is not None:
        batch_count = col("visitors") / batch_size
    grid = checkpoint(
        cell_sizes.select(
            "cell",
            ceil(batch_count).alias("batch_count"),
            ceil(col("members") / tile_size).alias("shard_count"),
        )
    )

    def assign_tiles(
        ids: DataFrame, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        replicated = skew_join(ids, grid, ["cell"], salt_by="id").select(
            *ids.columns,
            hash_bucket("id", col(f"{hash_axis}_count")).alias(hash_axis),
            _explode_indices(col(f"{replication_axis}_count")).alias(replication_axis),
        )
        return replicated.withColumn(
            "tile", concat_ws("/", "batch", "shard", "cell")
        ).drop("cell", "batch", "shard")

    left = assign_tiles(query_cells, "batch", "shard").join(queries, "id")
    right = assign_tiles(members, "shard", "batch").join(targets, "id")
    return run_tiles(left, right, kernel, schema)


def _explode_indices(count: Column) -> Column:
    return explode(sequence(lit(0), count.cast("int") - 1))
