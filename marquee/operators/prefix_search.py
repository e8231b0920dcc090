"""Exact nearest neighbour search for sparse rows, using prefix filtering to avoid all-pairs joins on hot columns.

Columns are ordered by ascending frequency. A column is *hot* (``crowded``) if it would generate more pairs than the
matrix has cells. A row's rare columns form its prefix and its hot columns its suffix (Anastasiu and Karypis,
"L2Knng", 2015).

1. Only prefixes are indexed. Each query batch fetches the posting lists of its columns and the suffixes of the rows in
   them, so shuffle volume depends on prefix overlap rather than matrix size. This finds every neighbour that shares a
   rare column and gives each query a score threshold (``floor``). If a batch would fetch much of the index, it is
   cheaper to pack each shard once and send whole shards.
2. Any remaining neighbour shares only hot columns. If the first of them is *c*, its score is bounded by the product of
   the two rows' suffix norms from *c* onwards (``tail``). Each hot column's posting list is therefore sorted by
   descending suffix norm, and a query scans it only while that bound meets its threshold. Most stop at the head.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.config import TaskMemoryLimits
from marquee.functions.scores import TIE_MARGIN, ranking_order
from marquee.kernels.effort import SearchMetrics
from marquee.kernels.prefixes import (
    PACKED_CELLS_SCHEMA,
    SHARED_MATCHES_SCHEMA,
    pack_cells,
    prefix_matches,
    suffix_matches,
)
from marquee.operators.joins import skew_join, union_by_name
from marquee.operators.ordering import number_rows, top_n
from marquee.operators.tiles import hash_bucket, search_cells
from marquee.runtime import RollingCheckpoint, checkpoint, run_concurrently, part_count

# Each task holds its query batch in memory and streams up to this many index shards, or the square of this number
# if the shards are packed.
SHARDS_PER_TASK = 8

_MIN_BATCH_SIZE = 10_000
_MAX_TASKS = 100_000
# Approximate cost of a cell in a fetched posting list, relative to a cell in a packed shard.
_PACKING_GAIN = 5
# Divisors that approximate search may apply to the hot column pair threshold to stay within its budget.
_HOT_COLUMN_DIVISORS = (1, 2, 4, 8, 16)
# Maximum number of matches a batch keeps, as a multiple of its rating limit.
_MATCHES_PER_RATING = 3
# Factor by which each wave expands the total range searched.
_WAVE_GROWTH = 4

# One search pass: queries with a score threshold, and the function that finds their matches.
Wave = tuple[DataFrame, Callable[[DataFrame], DataFrame]]


class _PartitionLayout(NamedTuple):
    """The number of query batches, the number of index shards per batch, and the hot columns, if any.

    If ``packed`` is set, every batch receives all targets.
    """

    batches: int
    shards: int
    crowds: DataFrame | None
    packed: bool


def find_exact_matches(
    queries: DataFrame,
    targets: DataFrame,
    depth: int,
    sizes: TaskMemoryLimits,
    effort: SearchMetrics,
) -> DataFrame:
    """Return distinct pairs (``id``, ``target``, ``score``, ``shared``) that include each query's top ``depth`` matches.

    Both inputs are matrix cells (``id``, ``column``, positive ``weight``) of rows with an L2 norm of at most 1, and are
    read several times. Query cells also have a ``floor``, the query's minimum score.
    """
    layout = _plan_layout(queries, targets, depth, sizes)
    waves = _generate_waves(queries, targets, layout, depth, sizes, effort)
    (wave_queries, search_fn), rolling_checkpoint = next(waves), RollingCheckpoint()
    # Tiles have already pruned their matches, which are cheaper to shuffle before the sort keys are added.
    matches = search_fn(wave_queries).repartition("id")
    for wave in waves:
        matches = _merge_wave(
            rolling_checkpoint.advance(_top_matches(matches, depth)), wave, depth
        )
    return matches


def find_matches_with_early_stopping(
    cells: DataFrame,
    depth: int,
    budget: int,
    should_stop: Callable[[DataFrame], bool],
    sizes: TaskMemoryLimits,
    effort: SearchMetrics,
) -> DataFrame | None:
    """Return each row's top ``depth`` matches with their ``rank``, running ``find_exact_matches`` waves until ``should_stop``.

    Returns ``None`` if the matrix fits in one task, or if rare columns need more than ``budget`` products per cell.
    """
    num_cells = cells.count()
    pair_count = col("count") ** 2
    if num_cells <= sizes.ratings:
        return None
    rare_pair_sums = [
        F.sum(
            when(pair_count <= max(num_cells, 2 * sizes.ratings) / factor, pair_count)
        )
        for factor in _HOT_COLUMN_DIVISORS
    ]
    product_counts = (
        cells.groupBy("column").count().agg(*map(zeroifnull, rare_pair_sums)).first()
    )
    divisor = next(
        (
            factor
            for factor, count in zip(_HOT_COLUMN_DIVISORS, product_counts)
            if 0 < count <= budget * num_cells
        ),
        None,
    )
    if divisor is None:
        return None
    layout = _plan_layout(cells, cells, depth, sizes, divisor)
    waves = _generate_waves(
        cells.withColumn("floor", lit(0.0)), cells, layout, depth, sizes, effort
    )
    (wave_queries, search_fn), rolling_checkpoint = next(waves), RollingCheckpoint()
    best_matches = rolling_checkpoint.advance(
        _top_matches(search_fn(wave_queries).repartition("id"), depth)
    )
    while not should_stop(best_matches) and (wave := next(waves, None)):
        best_matches = rolling_checkpoint.advance(
            _top_matches(_merge_wave(best_matches, wave, depth), depth)
        )
    return best_matches


def _generate_waves(
    queries: DataFrame,
    targets: DataFrame,
    layout: _PartitionLayout,
    depth: int,
    sizes: TaskMemoryLimits,
    effort: SearchMetrics,
) -> Iterator[Wave]:
    """Yield all search waves. Posting lists for hot columns are built lazily, only if the search reaches them."""
    queries, targets = (
        _flag_hot_columns(cells, layout.crowds) for cells in (queries, targets)
    )
    yield from (_packed_waves if layout.packed else _prefix_waves)(
        queries, targets, layout, depth, effort
    )
    if layout.crowds is not None:
        yield from _suffix_waves(
            queries.where("crowded"), targets.where("crowded"), depth, sizes, effort
        )


def _top_matches(matches: DataFrame, depth: int) -> DataFrame:
    return top_n(matches, ["id"], ranking_order("score", then="target"), depth)


def _merge_wave(best_matches: DataFrame, wave: Wave, depth: int) -> DataFrame:
    """Run a wave with score thresholds raised from ``best_matches``, then merge and deduplicate both sets of pairs."""
    wave_queries, search_fn = wave
    cutoff_scores = best_matches.where(col("rank") == depth).select(
        "id", col("score").alias("reached")
    )
    updated_queries = skew_join(wave_queries, cutoff_scores, ["id"], "left").withColumn(
        "floor", greatest("floor", "reached")
    )
    # A pair found again through a hot column is scored on its suffixes only, so the duplicate never scores higher.
    grouped_pairs = (
        best_matches.drop("rank")
        .union(search_fn(updated_queries.drop("reached")))
        .repartition("id")
        .groupBy("id", "target")
    )
    return grouped_pairs.agg(
        F.max("score").alias("score"), F.max("shared").alias("shared")
    )


def _plan_layout(
    queries: DataFrame,
    targets: DataFrame,
    depth: int,
    sizes: TaskMemoryLimits,
    divisor: int = 1,
) -> _PartitionLayout:
    query_freq = col("asked")
    target_freq = col("held")
    all_cells = union_by_name(
        [
            queries.select("column", lit(1).alias("asked")),
            targets.select("column", lit(1).alias("held")),
        ]
    )
    column_stats = all_cells.groupBy("column").agg(
        *(F.count(name).cast("double").alias(name) for name in ("asked", "held"))
    )
    num_query_cells, num_target_cells, max_column_pairs = column_stats.agg(
        *map(
            zeroifnull,
            (F.sum(query_freq), F.sum(target_freq), F.max(query_freq * target_freq)),
        )
    ).first()
    num_batches = part_count(
        queries.sparkSession, int(num_query_cells), _MIN_BATCH_SIZE, sizes.ratings
    )
    max_matches = _MATCHES_PER_RATING * sizes.ratings
    if num_query_cells * depth > num_batches * max_matches:
        # Very sparse rows produce more matches than they have cells.
        num_batches = max(
            num_batches,
            ceil(queries.select("id").distinct().count() * depth / max_matches),
        )
    hot_threshold = max(num_query_cells, num_target_cells, 2 * sizes.ratings) / divisor
    if max_column_pairs <= hot_threshold and num_target_cells <= sizes.ratings:
        return _PartitionLayout(num_batches, 1, None, packed=True)

    column_stats = checkpoint(column_stats.where(query_freq * target_freq > 0))
    is_hot = query_freq * target_freq > hot_threshold
    posting_count = when(~is_hot, target_freq).otherwise(0)
    postings_per_batch = F.sum(
        posting_count * least(query_freq / num_batches, lit(1))
    ) + F.max(posting_count)
    agg_exprs = (
        postings_per_batch,
        F.sum(target_freq - posting_count),
        count_if(is_hot),
    )
    num_prefix_cells, num_suffix_cells, num_hot_columns = column_stats.agg(
        *map(zeroifnull, agg_exprs)
    ).first()
    num_fetched_cells = num_prefix_cells + min(
        num_suffix_cells, num_prefix_cells * num_hot_columns
    )
    use_packing = _PACKING_GAIN * num_fetched_cells >= num_target_cells
    num_shards = ceil(
        (num_target_cells if use_packing else num_fetched_cells) / sizes.ratings
    )
    return _PartitionLayout(
        num_batches,
        max(num_shards, 1),
        column_stats.where(is_hot).drop("asked") if num_hot_columns else None,
        use_packing,
    )


def _flag_hot_columns(cells: DataFrame, hot_columns: DataFrame | None) -> DataFrame:
    if hot_columns is None:
        return cells.withColumn("crowded", lit(False))
    # Safe to broadcast: at most a few times sqrt(cell count) columns are hot, or a few million for a trillion ratings.
    return cells.join(broadcast(hot_columns), "column", "left").withColumn(
        "crowded", col("held").isNotNull()
    )


def _growing_ranges(count: int) -> Iterator[range]:
    start, stop = 0, 1
    while start < count:
        yield range(start, min(stop, count))
        start, stop = stop, stop * _WAVE_GROWTH


def _prefix_waves(
    queries: DataFrame,
    targets: DataFrame,
    layout: _PartitionLayout,
    depth: int,
    effort: SearchMetrics,
) -> list[Wave]:
    """Build the waves that search the prefix index. Each tile pairs one query batch with one group of shards."""
    cell = struct("id", "column", "weight")
    is_rare = ~col("crowded")
    queries = queries.withColumn("batch", hash_bucket("id", layout.batches))
    targets = targets.withColumn("shard", hash_bucket("id", layout.shards))
    targets = targets.withColumn("group", floor(col("shard") / SHARDS_PER_TASK))
    batch_columns = queries.where(is_rare).select("column", "batch").distinct()

    def collect_cells(cells: DataFrame, key: str) -> DataFrame:
        return cells.groupBy(key, "group", "shard", "crowded").agg(
            collect_list(cell).alias("cells")
        )

    def search(wave_queries: DataFrame, groups: range) -> DataFrame:
        wave_targets = targets.where(col("group").between(groups[0], groups[-1]))
        query_cells = wave_queries.select(
            "batch",
            _explode_range(groups).alias("group"),
            "crowded",
            "floor",
            array(cell).alias("cells"),
        )
        posting_lists = collect_cells(wave_targets.where(is_rare), "column").join(
            batch_columns, "column"
        )
        tile_inputs = [query_cells.withColumn("shard", lit(-1)), posting_lists]
        if layout.crowds is not None:
            candidate_ids = posting_lists.select(
                "batch", explode("cells.id").alias("id")
            ).distinct()
            tile_inputs.append(
                collect_cells(wave_targets.where("crowded"), "id").join(
                    candidate_ids, "id"
                )
            )
        return _search_tiles(
            union_by_name(tile_inputs),
            ["crowded", "floor", "cells"],
            layout.batches,
            groups,
            depth,
            effort,
        )

    return [
        (queries, partial(search, groups=group_range))
        for group_range in _growing_ranges(ceil(layout.shards / SHARDS_PER_TASK))
    ]


def _packed_waves(
    queries: DataFrame,
    targets: DataFrame,
    layout: _PartitionLayout,
    depth: int,
    effort: SearchMetrics,
) -> list[Wave]:
    """Build waves like ``_prefix_waves``, but send whole packed shards to each batch."""
    shards_per_task = SHARDS_PER_TASK**2

    def pack_partitions(
        cells: DataFrame, num_partitions: int, partition_col: str
    ) -> DataFrame:
        keys = col("id").cast("bigint"), col("column").cast("bigint")
        bucketed = cells.select(
            hash_bucket("id", num_partitions).alias("part"),
            *keys,
            "weight",
            "floor",
            "crowded",
        )
        grouped = bucketed.repartitionById(
            min(num_partitions, _MAX_TASKS), "part"
        ).groupBy("part")
        return grouped.applyInArrow(pack_cells, PACKED_CELLS_SCHEMA).withColumnRenamed(
            "part", partition_col
        )

    def search(wave_queries: DataFrame, groups: range) -> DataFrame:
        wave_targets = targets.where(
            floor(hash_bucket("id", layout.shards) / shards_per_task).between(
                groups[0], groups[-1]
            )
        )
        index = pack_partitions(
            wave_targets.withColumn("floor", lit(0.0)), layout.shards, "shard"
        )
        index = index.withColumns(
            {
                "batch": _explode_range(range(layout.batches)),
                "group": floor(col("shard") / shards_per_task),
            }
        )
        packed_queries = pack_partitions(
            wave_queries, layout.batches, "batch"
        ).withColumns({"group": _explode_range(groups), "shard": lit(-1)})
        return _search_tiles(
            union_by_name([packed_queries, index]),
            ["piece", "packed"],
            layout.batches,
            groups,
            depth,
            effort,
        )

    return [
        (queries, partial(search, groups=group_range))
        for group_range in _growing_ranges(ceil(layout.shards / shards_per_task))
    ]


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))


def _search_tiles(
    rows: DataFrame,
    content: list[str],
    num_batches: int,
    groups: range,
    depth: int,
    effort: SearchMetrics,
) -> DataFrame:
    tile_id = (
        col("batch").cast("bigint") * len(groups) + col("group") - groups.start
    ).alias("tile")
    num_tasks = min(num_batches * len(groups), _MAX_TASKS)
    return (
        rows.select(tile_id, "shard", *content)
        .repartitionById(num_tasks, (col("tile") % num_tasks).cast("int"))
        .sortWithinPartitions("tile", "shard")
        .mapInArrow(
            partial(prefix_matches, depth=depth, effort=effort), SHARED_MATCHES_SCHEMA
        )
    )


def _with_tails(suffixes: DataFrame) -> DataFrame:
    """Add the L2 norm (``tail``) and hash (``mark``) of each row's suffix starting at each cell."""
    suffix_window = Window.partitionBy("id").orderBy(desc("held"), desc("column"))
    suffix_norm = sqrt(F.sum(col("weight") ** 2).over(suffix_window))
    suffix_hash = bit_xor(xxhash64("column", "weight"))
    return checkpoint(
        suffixes.withColumns(
            {"tail": suffix_norm, "mark": suffix_hash.over(suffix_window)}
        ).drop("held", "crowded")
    )


def _suffix_waves(
    queries: DataFrame,
    targets: DataFrame,
    depth: int,
    sizes: TaskMemoryLimits,
    effort: SearchMetrics,
) -> list[Wave]:
    """Build the waves that search hot columns. Each search ``cell`` is one page of a hot column's posting list."""
    queries, targets = run_concurrently(
        queries.sparkSession, [partial(_with_tails, df) for df in (queries, targets)]
    )
    num_cells, num_rows = targets.agg(F.count("*"), approx_count_distinct("id")).first()
    page_size = max(min(sizes.vectors, sizes.ratings * num_rows // num_cells), 1)

    # Rows with identical suffixes tie for any query that first matches them here, so only the lowest ids can qualify.
    candidates = top_n(targets, ["column", "mark"], ["id"], depth + 1).select(
        "id", "column", "tail"
    )
    postings = number_rows(candidates, ["column"], [desc("tail"), "id"], "place")
    postings = checkpoint(
        postings.withColumn("page", floor((col("place") - 1) / page_size))
    )

    features = sort_array(collect_list(struct("column", "weight"))).alias("features")
    query_params = {"depth": lit(depth), "excluded": array("id")}
    vectors = queries.groupBy("id").agg(features).withColumns(
        query_params
    ), targets.groupBy("id").agg(features)
    cell_id = concat_ws("/", "column", "page").alias("cell")
    kernel = partial(suffix_matches, depth=depth, effort=effort)

    def search(wave_queries: DataFrame, pages: range) -> DataFrame:
        wave_postings = postings.where(col("page").between(pages[0], pages[-1]))
        page_bounds = wave_postings.groupBy("column", "page").agg(
            F.max("tail").alias("longest")
        )
        page_bounds = page_bounds.groupBy("column").agg(
            collect_list(struct("page", "longest")).alias("heads")
        )
        candidate_pages = F.filter(
            "heads",
            lambda bound: bound["longest"] * col("tail") >= col("floor") - TIE_MARGIN,
        )
        query_pages = skew_join(
            wave_queries, page_bounds, ["column"], salt_by="id"
        ).withColumn("page", explode(candidate_pages["page"]))
        query_pages = checkpoint(query_pages.select("id", cell_id, "tail", "floor"))
        return search_cells(
            query_pages,
            wave_postings.select("id", cell_id, "tail"),
            *vectors,
            kernel,
            page_size,
            SHARED_MATCHES_SCHEMA,
        )

    num_pages = postings.agg(F.max("page")).first()[0] + 1
    return [
        (queries, partial(search, pages=page_range))
        for page_range in _growing_ranges(num_pages)
    ]
