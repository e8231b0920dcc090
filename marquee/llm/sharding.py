"""Stable sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

For each record, every shard gets an exponentially distributed score from the hash of the record key and shard ID. The
record is assigned to the shard with the lowest score. Scores are independent across shards, so adding a shard or
increasing its weight only moves records into it, and removing a shard or decreasing its weight only moves records out
of it. Records never move between two unchanged shards.

Every ``shards`` argument is either a count of equally weighted shards, numbered from 0, or a map of shard ID to weight.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from marquee.llm.frames import columns_except
from marquee.operators.ordering import number_rows
from marquee.runtime import checkpoint

Shards = int | Mapping[int, float]

_DRAW_BITS = 52


def _weights(shards: Shards) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not all(0 <= weight < inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and at least one shard must have some"
        )
    return {shard_id: float(weight) for shard_id, weight in weights.items() if weight}


def _canonical_key(key: Column | str) -> Column:
    """Cast the key to a string so that shard assignment is stable across column type changes."""
    return (col(key) if isinstance(key, str) else key).cast("string")


def rendezvous_shard(key: Column | str, shards: Shards) -> Column:
    """Return a key's shard, chosen with probability proportional to its weight. Costs one hash per shard per row."""
    weights = _weights(shards)

    def score_shard(shard_id: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(_canonical_key(key), shard_id), 64 - _DRAW_BITS)
            + 0.5
        ) / 2.0**_DRAW_BITS
        return struct((-ln(uniform) / weight).alias("wait"), shard_id.alias("shard"))

    return array_min(
        zip_with(lit(list(weights)), lit(list(weights.values())), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, shards: Shards, key: Column | str = "doc_id"
) -> DataFrame:
    """Add or replace the ``shard`` column based only on each row's key, without a shuffle.

    Rows with equal keys share a shard, as do all rows with null keys. Ties go to the lower shard ID. Shards with
    weight 0 receive no rows. All other columns pass through unchanged. Empty input returns no rows.
    """
    return df.select(
        *columns_except(df, ["shard"]), rendezvous_shard(key, shards).alias("shard")
    )


def shard_records(
    df: DataFrame, shards: Shards, key: Column | str = "doc_id"
) -> DataFrame:
    """Assign shards as in ``assign_shards`` and add or replace ``slot``, a contiguous zero-based index per shard.

    Slots are ordered by key hash. This gives a pseudorandom training order and preserves the relative order of records
    that remain in the same shard. Rows with equal keys get consecutive slots in input order. Numbering within a shard
    is split across multiple tasks, even when all of its rows have the same key.
    """
    packed_df = df.select(
        struct(*columns_except(df, ["shard", "slot"])).alias("row"),
        rendezvous_shard(key, shards).alias("shard"),
        _canonical_key(key).alias("key"),
        monotonically_increasing_id().alias("arrival"),
    )
    numbered_df = number_rows(
        checkpoint(packed_df), ["shard"], [xxhash64("key"), "key", "arrival"], "number"
    )
    return numbered_df.select("row.*", "shard", (col("number") - 1).alias("slot"))


def moved_records(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: Column | str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned by resharding, adding or replacing ``from_shard`` and ``to_shard``."""
    shard_cols = [
        rendezvous_shard(key, old_shards).alias("from_shard"),
        rendezvous_shard(key, new_shards).alias("to_shard"),
    ]
    return df.select(
        *columns_except(df, ["from_shard", "to_shard"]), *shard_cols
    ).where("from_shard <> to_shard")


def write_shards(
    df: DataFrame, path: str, shards: Shards, key: Column | str = "doc_id"
) -> None:
    """Write Parquet to a new directory with one ``shard=N`` partition per shard. Large shards span multiple files."""
    assign_shards(df, shards, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
