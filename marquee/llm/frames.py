"""Helpers for adding computed columns to a DataFrame and running Arrow functions over size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.operators.joins import SALT_BUCKETS, skew_join
from marquee.runtime import checkpoint, enable_skew_join_optimization, task_count

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_SALT = 32


def sanitize_text(name: str = "text") -> Column:
    """Return the text column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return [prefix + name for name in base_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing any existing columns of the same name.

    Spark does not push filters below the generator used here, so the struct is evaluated once regardless of
    downstream operations.
    """
    unpacked = inline(array(struct_col))
    return df.select(*columns_except(df, df.select(unpacked).columns), unpacked)


def look_up(df: DataFrame, key: Column, lookup: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the ``value`` of the single ``lookup`` row matching ``key``, or null. Null keys match.

    The join has its own shuffles, so adaptive query execution can split a hot key across tasks.
    """
    enable_skew_join_optimization(df.sparkSession)
    (lookup_key,) = unused_column_names(df, f"{name}_key")
    entries = lookup.select(col("key").alias(lookup_key), col("value").alias(name))
    return df.join(entries, key.eqNullSafe(col(lookup_key)), "left").drop(lookup_key)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has one row per ``key`` and the key's approximate fact count in ``uses``.

    Fact rows of a hot key are salted by ``salt_by``, and only the lookup rows of hot keys are replicated. At most a few
    keys per task can be hot, so the broadcast is capped at that many. ``lookup`` is read twice.
    """
    num_tasks = task_count(facts.sparkSession)
    frequency = col("uses")
    hot_keys = (
        lookup.where(frequency > _ROWS_PER_SALT)
        .select(key, frequency)
        .orderBy(frequency.desc(), key)
        .limit(SALT_BUCKETS * num_tasks)
    )
    salts = broadcast(
        hot_keys.select(
            key, least(ceil(frequency / _ROWS_PER_SALT), lit(num_tasks)).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted = facts.join(salts, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated = lookup.join(salts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts", "uses"), [key, "_salt"], how)
        .drop("_salt")
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its shuffle files immediately, without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    # A query plan captures this setting when it is created.
    conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
    return checkpoint(with_cleanup)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless already configured. Text processing needs many times that memory."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], fields: str
) -> DataFrame:
    """Append the ``fields`` that ``compute`` derives from batches of ``source``. No other column leaves the JVM."""
    limit_arrow_batch_size(df.sparkSession)
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def compute_udf(values: pa.Array) -> pa.Array:
        return _to_record_batch(compute(values), schema).to_struct_array()

    return with_struct_fields(df, compute_udf(source))


def map_batches(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Iterable[Sequence]], fields: str
) -> DataFrame:
    """Apply ``compute`` to every Arrow batch. Each result it yields must contain one sequence per output field."""
    limit_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, schema)
            for batch in batches
            for columns in compute(batch)
        )

    return df.mapInArrow(map_partition, fields)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        values = np.stack([batch[key].to_numpy() for key in keys])
        starts = np.flatnonzero(
            np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
        )
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        pending = batch.slice(starts[-1])
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    fields: str,
    min_partitions: int = 0,
) -> DataFrame:
    """Like ``map_batches``, but each batch contains complete groups and is passed with their boundary offsets.

    This avoids a Python call for each of millions of small groups. Keys must be integers, and the caller must limit
    group sizes. The partition count is the larger of ``min_partitions`` and the session's task count.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _iter_complete_groups(batches, keys):
            yield from (
                _to_record_batch(columns, schema) for columns in compute(batch, bounds)
            )

    partitioned = df.repartition(
        max(min_partitions, task_count(df.sparkSession)), *keys
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(map_partition, fields)


def assign_tiles(
    entries: DataFrame, groups: DataFrame, key: str, salt_by: str, part_size: int
) -> DataFrame:
    """Split groups into parts of about ``part_size`` and replicate entries so that each pair of parts forms one tile.

    ``groups`` holds the ``key`` and ``total`` entry count of every group to include. Entries in the same cluster (equal
    non-null ``crowd``) need no comparison. A group's largest cluster therefore gets dedicated parts that pair only with
    the other parts, so its tile count is linear rather than quadratic in its size. Single-cluster groups get no tiles.

    Adds the entry's ``part`` and its tile's two parts, ``low`` and ``high``. Single-part groups are not replicated.
    """
    cluster_sizes = entries.dropna(subset="crowd").groupBy(key, "crowd").count()
    largest = cluster_sizes.groupBy(key).agg(
        F.max(F.struct("count", "crowd")).alias("largest")
    )
    mixed_groups = groups.join(largest, key, "left").where(
        col("total") > zeroifnull("largest.count")
    )
    isolated_cluster = when(col("total") > part_size, col("largest"))
    layout = mixed_groups.select(
        key,
        isolated_cluster["crowd"].alias("apart"),
        ceil(zeroifnull(isolated_cluster["count"]) / part_size).alias("crowd_parts"),
        ceil((col("total") - zeroifnull(isolated_cluster["count"])) / part_size).alias(
            "other_parts"
        ),
    )

    in_cluster = col("crowd") == col("apart")
    other_parts = col("other_parts")
    salt = xxhash64(salt_by)
    part = (
        when(in_cluster, other_parts + pmod(salt, "crowd_parts"))
        .otherwise(pmod(salt, other_parts))
        .cast("int")
    )
    num_tiles = (
        when(in_cluster, other_parts)
        .otherwise(other_parts + col("crowd_parts"))
        .cast("int")
    )
    replicated = skew_join(entries, layout, [key]).select(
        *entries.columns,
        part.alias("part"),
        explode(sequence(lit(0), num_tiles - 1)).alias("met"),
    )
    return replicated.withColumns(
        {"low": least("part", "met"), "high": greatest("part", "met")}
    ).drop("met")
