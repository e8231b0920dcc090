"""Candidate pair generation for each iteration of NN-descent.

Comparisons are grouped into *pools*: a set of queries (``visitors``) and one list of candidates (``members``). A vector
is shuffled at most once per pool rather than once per comparison, and a hub row's queries are split across many pools.

The seed pools are narrow windows over a few tables, each of which sorts all vectors by a locality-sensitive hash (LSH)
key (Carey et al., "Stars", 2022). A ``scale`` above 1 generates more seeds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from marquee.kernels.hashing import (
    Hasher,
    nearest_directions,
    sampled_features,
    sort_keys,
)
from marquee.operators.joins import skew_join
from marquee.operators.ordering import with_running_aggregates, top_n
from marquee.operators.tiles import hash_bucket
from marquee.runtime import checkpoint, part_count

_TABLES, _WINDOW = 4, 32
# Number of top-weighted features each sparse row uses to look up candidates.
_FEATURES = 8
_QUERIES_PER_POOL = 256
# Approximate extra memory a row needs for its pairs in a pool, measured in vector entries.
_ROW_OVERHEAD = 16
# Approximate minimum number of pool bundles per tile, so that hash partitioning balances the load.
_BUNDLES_PER_TILE = 16


def _compute_hash_positions(
    vectors: DataFrame, hasher: Hasher, tables: int
) -> DataFrame:
    """Return each vector's position (``place``) in each LSH ``table`` and the table's ``size``, counting only eligible vectors."""
    schema = "id bigint, table int, key binary, eligible boolean"
    keyed = checkpoint(
        vectors.mapInArrow(partial(sort_keys, hasher=hasher, tables=tables), schema)
    )
    running_counts = with_running_aggregates(
        keyed.withColumn("one", col("eligible").cast("int")),
        ["table"],
        ["key", "id"],
        ["one"],
    )
    position = greatest(col("running_one") - 1, lit(0)).alias("place")
    table_size = col("total_one").alias("size")
    return checkpoint(
        running_counts.select("id", "table", "eligible", position, table_size)
    )


def _build_pools(queries: DataFrame, member_lists: DataFrame) -> DataFrame:
    """Split each ``cell``'s query ids into groups of bounded size and join them to each of its ``members`` lists."""
    hot_cells = queries.groupBy("cell").count().where(col("count") > _QUERIES_PER_POOL)
    salt = hash_bucket("id", ceil(coalesce("count", lit(1)) / _QUERIES_PER_POOL)).alias(
        "part"
    )
    queries_with_counts = skew_join(queries, hot_cells, ["cell"], "left", salt_by="id")
    pools = skew_join(
        queries_with_counts.groupBy("cell", salt).agg(
            collect_list("id").alias("visitors")
        ),
        member_lists,
        ["cell"],
    )
    return checkpoint(
        pools.select(
            xxhash64("cell", "part", "members").alias("pool"), "visitors", "members"
        )
    )


def sparse_seeds(vectors: DataFrame, depth: int, scale: int) -> DataFrame:
    """Build seed pools from LSH windows and from the top rows for each row's highest-weighted features.

    With a large enough ``scale``, all rows that share a feature are compared.
    """
    window_id = xxhash64("table", floor(col("place") / _WINDOW)).alias("cell")
    windows = _compute_hash_positions(
        vectors, sampled_features, _TABLES * scale
    ).select(window_id, "id", "eligible")

    # Break weight ties with a per-row hash, otherwise all rows would pick the same few features.
    def to_sort_key(entry: Column) -> Column:
        return struct(
            entry["weight"].alias("weight"),
            xxhash64("id", entry),
            entry["key"].alias("key"),
        )

    ranked_features = posexplode(
        sort_array(transform("features", to_sort_key), asc=False)
    ).alias("place", "entry")
    postings = vectors.select("id", "eligible", ranked_features)
    postings = postings.select(
        xxhash64("entry.key").alias("cell"), "id", "eligible", "place", "entry.weight"
    )
    top_postings = top_n(
        postings.where("eligible"), ["cell"], [desc("weight"), "id"], depth * scale
    )

    queries = windows.select("cell", "id").union(
        postings.where(col("place") < _FEATURES * scale).select("cell", "id")
    )
    pages = top_postings.select(
        "cell", "id", floor((col("rank") - 1) / depth).alias("page")
    )
    members = pages.union(windows.where("eligible").select("cell", "id", lit(0)))
    return _build_pools(
        queries,
        members.groupBy("cell", "page").agg(
            sort_array(collect_list("id")).alias("members")
        ),
    )


def dense_seeds(vectors: DataFrame, depth: int, scale: int) -> DataFrame:
    """Build seed pools from LSH windows wide enough to give each row ``depth`` neighbours, if there are enough rows.

    With a large enough ``scale``, a single window contains all rows.
    """
    width = max(_WINDOW, depth + 1) * scale
    position = col("place")
    # Merge a trailing partial window into the previous one.
    last_window = greatest(floor(col("size") / width) - 1, lit(0))
    window_id = xxhash64("table", least(floor(position / width), last_window))
    windows = _compute_hash_positions(vectors, nearest_directions, _TABLES).withColumn(
        "cell", window_id
    )
    pages = windows.where("eligible").groupBy(
        "cell", floor(position / _WINDOW).alias("page")
    )
    return _build_pools(
        windows.select("cell", "id"),
        pages.agg(sort_array(collect_list("id")).alias("members")),
    )


def build_hop_pools(neighbour_lists: DataFrame) -> DataFrame:
    """Build pools that pair each row with the neighbour list of each of its ``hops``."""
    queries = neighbour_lists.select(explode("hops").alias("cell"), "id")
    return _build_pools(
        queries, neighbour_lists.select("id", "targets").toDF("cell", "members")
    )


def explode_pool_ids() -> Column:
    """Explode a pool's ``visitors`` and ``members`` into a single ``id`` column."""
    return explode(concat("visitors", "members")).alias("id")


def deal_pools(
    pools: DataFrame, vector_sizes: DataFrame, min_tile_size: int, max_tile_size: int
) -> tuple[DataFrame, int]:
    """Assign each pool a ``tile`` and return the pools and the tile count, which depends on the ``size`` of each ``id``.

    Pools are grouped by the MinHash of their members (``kin``). Such pools overlap, so co-locating them shuffles their
    vectors once and scores their common pairs once. Groups too large for one bundle, e.g. around a hub, are split.
    """
    pools = pools.withColumn(
        "kin", array_min(transform("members", lambda member: xxhash64(member)))
    )
    id_counts = pools.select("kin", explode_pool_ids()).groupBy("kin", "id").count()
    load = F.sum(col("count") * (col("size") + _ROW_OVERHEAD)).alias("load")
    group_loads = checkpoint(
        skew_join(id_counts, vector_sizes, ["id"]).groupBy("kin").agg(load)
    )
    total_load = group_loads.agg(F.sum("load")).first()[0] or 0
    num_tiles = part_count(pools.sparkSession, total_load, min_tile_size, max_tile_size)

    bundle_size = total_load // (num_tiles * _BUNDLES_PER_TILE) + 1
    skewed_groups = group_loads.where(col("load") > bundle_size).select(
        "kin", ceil(col("load") / bundle_size).alias("bundles")
    )
    joined = skew_join(pools, skewed_groups, ["kin"], "left", salt_by="pool")
    bundled = joined.withColumn(
        "bundle", xxhash64("kin", hash_bucket("pool", coalesce("bundles", lit(1))))
    )
    return (
        bundled.select(
            hash_bucket("bundle", num_tiles).alias("tile"), "visitors", "members"
        ),
        num_tiles,
    )
