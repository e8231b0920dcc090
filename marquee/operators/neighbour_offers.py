"""Item-based candidate generation that avoids materialising a row for every (rating, neighbour) pair.

User histories are partitioned into tiles. Each tile receives the neighbour lists it needs once and emits only each
user's top candidates.
"""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, floor, lit, struct

from marquee.config import TASK_SIZES, TaskMemoryLimits
from marquee.kernels.offers import SEEDED_CANDIDATES_SCHEMA, combine_offers
from marquee.operators.tiles import hash_bucket, run_tiles
from marquee.runtime import task_count

_MOVIES_PER_CHUNK = 1024


def generate_neighbour_candidates(
    history: DataFrame,
    neighbours: DataFrame,
    k: int | Column,
    summed: bool,
    sizes: TaskMemoryLimits = TASK_SIZES,
) -> DataFrame:
    """Return candidates (``user_id``, ``movie_id``, ``score``, best ``seed_id``) covering each user's top ``k`` unseen movies.

    ``history`` has a ``user_id``, a seen ``movie_id``, its ``weight`` if it is a seed, and the ``size`` of that user's
    history. ``neighbours`` has a ``seed_id``, a ``movie_id`` and their ``similarity``. The score is the maximum of
    weight times similarity, or the sum if ``summed``. ``k`` may be a column of ``history``, with one value per user.

    Long histories are split across several tiles, each of which emits all candidates for its chunk. Callers must
    therefore still aggregate candidates by user and movie, filter out seen movies and rank the result.
    """
    num_rows = history.count()
    num_tiles = max(
        ceil(num_rows / sizes.block),
        min(num_rows // _MOVIES_PER_CHUNK + 1, task_count(history.sparkSession)),
    )
    num_chunks = floor(col("size") / _MOVIES_PER_CHUNK) + 1
    tiled_history = history.select(
        (
            (hash_bucket("user_id", num_tiles) + hash_bucket("movie_id", num_chunks))
            % num_tiles
        ).alias("tile"),
        *(col(name).cast("bigint") for name in ("user_id", "movie_id")),
        col("weight").cast("double"),
        (num_chunks == 1).alias("whole"),
        lit(k).alias("depth"),
    )
    entry = struct(
        col("movie_id").cast("bigint").alias("neighbours"),
        col("similarity").alias("similarities"),
    )
    neighbour_lists = (
        neighbours.repartition("seed_id")
        .groupBy("seed_id")
        .agg(collect_list(entry).alias("entries"))
    )
    tile_seeds = (
        tiled_history.dropna(subset="weight")
        .select("tile", col("movie_id").alias("seed_id"))
        .distinct()
    )
    tile_neighbours = neighbour_lists.select(
        "seed_id", "entries.neighbours", "entries.similarities"
    ).join(tile_seeds, "seed_id")
    return run_tiles(
        tiled_history,
        tile_neighbours,
        partial(combine_offers, summed=summed),
        SEEDED_CANDIDATES_SCHEMA,
        num_tiles,
    )
