"""Approximate nearest neighbour search, based on the idea that a neighbour's neighbour is often a neighbour too.

Implements NN-descent (Dong, Charikar and Li, 2011). Each row keeps a list of its best matches so far, initialised from
the seed pools in ``neighbour_pools``. In each later iteration, a row picks some unvisited neighbours and is compared
with the rows in their lists. A match becomes a candidate for both of its rows, so reverse neighbours also improve a
row's list. The per-row cost of an iteration is independent of the dataset size.

Recall is estimated on probe rows that are also searched exactly, and the search stops once it reaches the target. If
progress stalls, the list width and the seeds are doubled. This eventually covers every pair that can have a score, so
difficult data increases runtime rather than reducing accuracy.

Iterations are expensive, so callers that can find most neighbours more cheaply can warm-start the lists. Large
iterations run in sequential waves, so that only some of the replicated vectors are on disk at any time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from itertools import count
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    size,
    xxhash64,
)

from marquee.config import TaskMemoryLimits
from marquee.functions.scores import TIE_MARGIN, ranking_order
from marquee.kernels.dense import dense_products, pack_vectors
from marquee.kernels.descent import (
    NEIGHBOUR_LISTS_SCHEMA,
    CANDIDATES_SCHEMA,
    DotProductFn,
    compare_pools,
    merge_candidates,
)
from marquee.kernels.effort import NOOP_METRICS, SearchMetrics
from marquee.kernels.search import dense_matches, feature_matches
from marquee.kernels.sparse import pack_features, sparse_products
from marquee.operators.neighbour_pools import (
    deal_pools,
    dense_seeds,
    explode_pool_ids,
    build_hop_pools,
    sparse_seeds,
)
from marquee.operators.ordering import top_n
from marquee.operators.tiles import (
    NO_MIN_SCORE,
    Kernel,
    hash_bucket,
    run_tiles,
    search_cells,
)
from marquee.runtime import checkpoint, run_concurrently, part_count, task_count

# Number of vectors sampled to estimate recall, giving a standard error of about one percentage point.
MAX_PROBES = 512

# Number of neighbours each row visits per iteration.
HOPS = 12
_MIN_TILE_SIZE = 100_000
# Lower bound on the per-wave tile limit.
_WAVE_TILES = 192
# An iteration has stalled unless it improves the odds of finding a true neighbour by more than this factor.
_MIN_PROGRESS_RATIO = 1.25
_STANDARD_ERRORS = 2
_LOG = logging.getLogger(__name__)


class VectorSpace(NamedTuple):
    """A vector representation: its ``column`` and its packing, dot product, exact search and seeding functions.

    ``shortest_list`` is the minimum list width during the search, as shorter lists would reach too few other rows.
    """

    column: str
    pack: Callable[[pa.Array], pa.Array]
    products: DotProductFn
    exact: Callable[..., pa.Table]
    seeds: Callable[[DataFrame, int, int], DataFrame]
    shortest_list: int = 1


SPARSE = VectorSpace(
    "features", pack_features, sparse_products, feature_matches, sparse_seeds
)
DENSE = VectorSpace(
    "vector", pack_vectors, dense_products, dense_matches, dense_seeds, shortest_list=40
)


def run_neighbour_descent(
    vectors: DataFrame,
    depth: int,
    floor: float,
    recall: float,
    sizes: TaskMemoryLimits,
    effort: SearchMetrics = NOOP_METRICS,
    space: VectorSpace = SPARSE,
    head_start: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each vector's approximate top ``depth`` matches (``id``, ``target``, exact ``score``) at the given ``recall``.

    ``vectors`` is read several times. It has an ``id``, unit-norm ``features`` (key, weight) or a dense ``vector``, a
    ``fingerprint`` shared by identical vectors, and an ``eligible`` flag marking possible neighbours. Scores below
    ``floor`` are dropped. ``head_start`` takes the probes' exact neighbours and returns pairs to warm-start the search.
    """
    num_rows, tile_size = _get_count_and_tile_size(vectors, space, sizes)
    packed = arrow_udf(space.pack, "binary")(space.column).alias("packed")
    packed = vectors.select("id", "eligible", size(space.column).alias("size"), packed)
    compute_ground_truth = partial(
        _find_probe_neighbours,
        vectors,
        partial(space.exact, effort=effort),
        depth,
        floor,
        tile_size,
    )
    setup_jobs = [partial(checkpoint, packed), partial(space.seeds, vectors, depth, 1)]
    neighbour_lists = None
    if head_start is None:
        packed, pools, ground_truth = run_concurrently(
            vectors.sparkSession, [*setup_jobs, compute_ground_truth]
        )
    else:
        ground_truth = compute_ground_truth()
        candidates = head_start(ground_truth).select(
            "id", array("target"), array("score"), array(lit(False))
        )
        num_buckets = part_count(
            vectors.sparkSession, 2 * num_rows * depth, *_tile_bounds(sizes)
        )
        neighbour_lists = _merge_into_lists(
            candidates.toDF("id", "targets", "scores", "followed"),
            num_buckets,
            depth,
            0,
        )
        current_recall, std_error = _estimate_recall(neighbour_lists, ground_truth)
        _LOG.info(
            "%d rows, head start: lists of %d have recall %.3f",
            num_rows,
            depth,
            current_recall,
        )
        # Without a minimum score, every list must be full, which only the seed pools guarantee.
        has_enough_neighbours = (
            floor > NO_MIN_SCORE
            or neighbour_lists.where(size("targets") == depth).count() == num_rows
        )
        if (
            has_enough_neighbours
            and current_recall - _STANDARD_ERRORS * std_error >= recall
        ):
            return _explode_top_pairs(neighbour_lists, depth)
        packed, pools = run_concurrently(vectors.sparkSession, setup_jobs)

    compare_fn = partial(compare_pools, effort=effort, products=space.products)
    scale, previous_recall = 1, 0.0
    for iteration in count(1):
        width = max(depth, space.shortest_list) * scale
        neighbour_lists = _improved(
            neighbour_lists, pools, packed, num_rows, width, floor, sizes, compare_fn
        )
        current_recall, std_error = _estimate_recall(neighbour_lists, ground_truth)
        _LOG.info(
            "%d rows, round %d: lists of %d have recall %.3f",
            num_rows,
            iteration,
            width,
            current_recall,
        )
        if current_recall - _STANDARD_ERRORS * std_error >= recall:
            break
        pools = build_hop_pools(neighbour_lists)
        if current_recall * (
            1 - previous_recall
        ) <= _MIN_PROGRESS_RATIO * previous_recall * (1 - current_recall):
            scale *= 2
            pools = pools.union(space.seeds(vectors, depth, scale))
        previous_recall = current_recall
    return _explode_top_pairs(neighbour_lists, depth)


def reaches_recall(
    neighbour_lists: DataFrame, ground_truth: DataFrame, recall: float
) -> bool:
    """Return whether the ``scores`` per ``id`` meet the target ``recall`` on the probes, allowing for sampling error."""
    estimated_recall, std_error = _estimate_recall(neighbour_lists, ground_truth)
    return estimated_recall - _STANDARD_ERRORS * std_error >= recall


def compute_probe_ground_truth(
    vectors: DataFrame,
    depth: int,
    floor: float,
    sizes: TaskMemoryLimits,
    effort: SearchMetrics,
) -> DataFrame:
    """Return the probes' exact neighbours among sparse vectors, for evaluating searches other than NN-descent."""
    _, tile_size = _get_count_and_tile_size(vectors, SPARSE, sizes)
    return _find_probe_neighbours(
        vectors, partial(SPARSE.exact, effort=effort), depth, floor, tile_size
    )


def _get_count_and_tile_size(
    vectors: DataFrame, space: VectorSpace, sizes: TaskMemoryLimits
) -> tuple[int, int]:
    """Return the total vector count and the number of vectors that fit on one side of a tile."""
    num_rows, num_entries = vectors.agg(F.count("*"), F.sum(size(space.column))).first()
    return num_rows, max(
        min(sizes.vectors, sizes.ratings * num_rows // (num_entries or 1)), 1
    )


def _explode_top_pairs(neighbour_lists: DataFrame, depth: int) -> DataFrame:
    top_neighbours = F.slice(arrays_zip("targets", "scores"), 1, depth)
    return neighbour_lists.select("id", inline(top_neighbours)).toDF(
        "id", "target", "score"
    )


def _tile_bounds(sizes: TaskMemoryLimits) -> tuple[int, int]:
    return _MIN_TILE_SIZE, max(sizes.ratings, _MIN_TILE_SIZE)


def _find_probe_neighbours(
    vectors: DataFrame, kernel: Kernel, depth: int, floor: float, tile_size: int
) -> DataFrame:
    """Return the exact neighbours (``id``, ``target``, ``score``) of up to ``MAX_PROBES`` hash-sampled vectors."""
    probes = checkpoint(
        vectors.select("id", lit(0).alias("cell"))
        .orderBy(xxhash64("id"))
        .limit(MAX_PROBES)
    )
    eligible_ids = vectors.where("eligible").select("id", lit(0).alias("cell"))
    base_vectors = vectors.drop("fingerprint", "eligible")
    queries = base_vectors.withColumns(
        {"depth": lit(depth), "floor": lit(floor), "excluded": array("id")}
    )
    queries = queries.join(broadcast(probes), "id", "left_semi")
    matches = search_cells(
        probes, eligible_ids, queries, base_vectors, kernel, tile_size
    )
    return checkpoint(
        top_n(matches, ["id"], ranking_order("score", then="target"), depth).drop(
            "rank"
        )
    )


def _improved(
    neighbour_lists: DataFrame | None,
    pools: DataFrame,
    packed: DataFrame,
    rows: int,
    width: int,
    floor: float,
    sizes: TaskMemoryLimits,
    compare_fn: Callable[..., pa.Table],
) -> DataFrame:
    """Run one iteration: score the pairs in each pool and return the updated neighbour lists."""
    pools, num_tiles = deal_pools(
        pools, packed.select("id", "size"), *_tile_bounds(sizes)
    )
    # A row receives a few times ``width`` candidates per iteration, and at most ``width`` from any one tile.
    num_buckets = part_count(
        pools.sparkSession, rows * width * HOPS, *_tile_bounds(sizes)
    )
    # Every wave rewrites the lists, so scale the wave size with them to keep the number of waves roughly constant.
    num_waves = ceil(num_tiles / max(num_buckets, _WAVE_TILES))
    pools = checkpoint(pools) if num_waves > 1 else pools

    for wave in range(num_waves):
        vectors = packed.drop("size").withColumn("floor", lit(floor))
        if neighbour_lists is not None:
            cutoff_scores = neighbour_lists.select(
                "id", get("scores", width - 1).alias("last")
            )
            vectors = (
                vectors.join(cutoff_scores, "id", "left")
                .withColumn("floor", coalesce("last", "floor"))
                .drop("last")
            )
        wave_pools = pools.where(col("tile") % num_waves == wave).withColumn(
            "tile", (col("tile") / num_waves).cast("int")
        )
        tile_vectors = (
            wave_pools.select("tile", explode_pool_ids()).distinct().join(vectors, "id")
        )
        candidates = run_tiles(
            wave_pools,
            tile_vectors,
            partial(compare_fn, width=width),
            CANDIDATES_SCHEMA,
            ceil(num_tiles / num_waves),
        )
        candidates = (
            candidates
            if neighbour_lists is None
            else candidates.union(neighbour_lists.drop("hops"))
        )
        neighbour_lists = _merge_into_lists(
            candidates, num_buckets, width, HOPS if wave == num_waves - 1 else 0
        )
    return neighbour_lists


def _merge_into_lists(
    candidates: DataFrame, homes: int, width: int, hops: int
) -> DataFrame:
    num_tasks = min(homes, task_count(candidates.sparkSession))
    partitioned = candidates.withColumn(
        "home", hash_bucket("id", homes)
    ).repartitionById(num_tasks, "home")
    return checkpoint(
        partitioned.groupBy("home").applyInArrow(
            lambda table: merge_candidates(table, width, hops), NEIGHBOUR_LISTS_SCHEMA
        )
    )


def _estimate_recall(
    neighbour_lists: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return recall on the probes and its standard error, counting ties with a true neighbour as hits."""
    # The number of probes is bounded, so they are safe to broadcast and collect.
    probes = ground_truth.groupBy("id").agg(
        F.min("score").alias("last"), F.count("*").alias("wanted")
    )
    hit_count = size(
        F.filter("scores", lambda score: score >= col("last") - TIE_MARGIN)
    )
    probe_hits = neighbour_lists.join(broadcast(probes), "id").select(
        "id", "wanted", least(hit_count, "wanted").alias("found")
    )
    counts = (
        probe_hits.union(probes.select("id", "wanted", lit(0)))
        .groupBy("id", "wanted")
        .max("found")
        .toArrow()
    )
    _, expected, hits = (column.to_numpy() for column in counts.columns)
    if not len(expected):
        return 1.0, 0.0
    recall = hits.sum() / expected.sum()
    return recall, sqrt(np.square(hits - recall * expected).sum()) / expected.sum()
