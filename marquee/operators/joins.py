"""Join helpers for skewed data, where one hot key, such as a guest account or a blockbuster, may dominate the input."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from marquee.runtime import checkpoint, enable_skew_join_optimization, task_count

SALT_BUCKETS = 8

# Keys are broadcast up to this size, estimated as their string length plus a fixed overhead per key.
_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_KEY = 64
_MAX_FILTER_KEYS = 512


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` table with few rows per key, without forcing a broadcast.

    Adaptive query execution (AQE) splits a skewed partition into as many tasks as needed, but not when the join
    reuses the shuffle of an aggregation on the same key, which is how most lookup tables are built. Adding a
    salt to the join key forces separate shuffles for the join.

    With ``salt_by``, a column that varies within a key, each key's facts are also spread over ``SALT_BUCKETS``
    partitions up front, at the cost of replicating ``lookup`` that many times. Omit it when both sides
    are of similar size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched lookup rows, so it cannot be {how!r}"
        )
    enable_skew_join_optimization(facts.sparkSession)
    n_salts = SALT_BUCKETS if salt_by else 1
    salted = facts.withColumn("_salt", pmod(F.hash(salt_by or on[0]), lit(n_salts)))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1))))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def fanout_join(
    facts: DataFrame, right: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Run a many-to-many inner join, salting each key in proportion to its share of the output rows.

    AQE only sees a join's input, so the output size is computed up front. Both sides are read several times.
    For a hot key, ``facts`` is salted on ``salt_by`` and ``right`` is replicated to each salt bucket.
    """
    enable_skew_join_optimization(facts.sparkSession)
    key_counts = (
        facts.groupBy(key)
        .agg(count("*").alias("facts"))
        .join(right.groupBy(key).count(), key)
    )
    output_sizes = key_counts.withColumn(
        "load", col("facts").cast("decimal(19, 0)") * col("count")
    )
    n_buckets = SALT_BUCKETS * task_count(facts.sparkSession)
    # Only the top ``n_buckets`` keys can exceed one bucket's share of the output, so only those are broadcast.
    top_keys = output_sizes.orderBy(desc("load"), key).limit(n_buckets)
    key_stats = top_keys.agg(
        collect_list(struct("*")).alias("keys"), F.sum("load").alias("total")
    )
    n_salts = least(
        ceil(col("load").cast("double") * n_buckets / col("total")), "facts"
    )
    hot_keys = broadcast(
        key_stats.select("total", inline("keys")).select(key, n_salts.alias("_salts"))
    )
    facts, right = (
        df.join(hot_keys, key, "left").fillna({"_salts": 1}) for df in (facts, right)
    )
    salted = facts.withColumn("_salt", pmod(xxhash64(salt_by), "_salts")).drop("_salts")
    replicated = right.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    ).drop("_salts")
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose join key occurs in ``keys``.

    The size of the distinct keys is estimated first. If small enough, they are broadcast and ``rows`` is only scanned.
    By default, Spark would start shuffling a large table before discovering that the other side is small.
    """
    return _filter_by_keys(rows, keys, on, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose join key does not occur in ``keys``, using the same strategy as ``semi_join``."""
    return _filter_by_keys(rows, keys, on, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = checkpoint(keys.select(*on).distinct())
    key_string = concat_ws("", *(col(name).cast("string") for name in on))
    estimated_bytes = distinct_keys.agg(
        zeroifnull(F.sum(octet_length(key_string) + _BYTES_PER_KEY))
    ).first()[0]
    if estimated_bytes <= _BROADCAST_BYTES:
        return rows.join(broadcast(distinct_keys), list(on), how)
    return skew_join(rows, distinct_keys, on, how)


def look_up(rows: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Like ``semi_join``, for a single numeric or string key. ``lookup_keys`` should be cheap to read twice.

    A small key set becomes an ``IN`` predicate that is pushed down to the table scan, which then skips the buckets,
    row groups and pages that cannot match.
    """
    key_values = collect_filter_keys(lookup_keys, key)
    if key_values is None:
        return semi_join(rows, lookup_keys, [key]).select(*rows.columns)
    return rows.where(col(key).isin(key_values))


def collect_filter_keys(rows: DataFrame, key: str) -> list | None:
    """Collect a column's distinct non-null values, or return ``None`` if there are too many for an ``IN`` filter."""
    key_values = (
        rows.select(key)
        .dropna()
        .distinct()
        .limit(_MAX_FILTER_KEYS + 1)
        .toArrow()[key]
        .to_pylist()
    )
    return key_values if len(key_values) <= _MAX_FILTER_KEYS else None


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
