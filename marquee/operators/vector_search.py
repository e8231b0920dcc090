"""Latent vector search: top unseen movies per user, and similar movies."""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    log2,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from marquee.config import DEFAULTS, TASK_SIZES, TaskMemoryLimits
from marquee.functions.scores import (
    SCALE,
    TIE_MARGIN,
    ranking_order,
    l2_norm,
    round_score,
)
from marquee.functions.text import once
from marquee.kernels.effort import NOOP_METRICS, SearchMetrics
from marquee.kernels.search import bounded_matches
from marquee.operators.joins import semi_join, skew_join, union_by_name, anti_join
from marquee.operators.neighbour_cells import cell_matches
from marquee.operators.neighbour_descent import DENSE, run_neighbour_descent
from marquee.operators.ordering import number_rows, top_n
from marquee.operators.tiles import NO_MIN_SCORE, search_cells, search_shard
from marquee.runtime import checkpoint

# Each search wave extends the range of shards covered by this factor.
_WAVE_GROWTH = 4
# The first shard also includes one of the lowest movie ids for every this many slots.
_PLACES_PER_LOW_ID = 32
# Floating-point tolerance, in units of the last decimal place used to compare scores.
_SLACK = 0.05


def with_zero_vectors(
    rows: DataFrame, vectors: DataFrame, key: str, width: int
) -> DataFrame:
    """Add each row's ``vector``, defaulting to a zero vector if the model has none."""
    return rows.join(vectors, key, "left").withColumn(
        "vector", coalesce("vector", array_repeat(lit(0.0), width))
    )


def find_top_unseen(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    sizes: TaskMemoryLimits = TASK_SIZES,
    effort: SearchMetrics = NOOP_METRICS,
) -> DataFrame:
    """Find each user's top ``depth`` unseen movies by exact maximum inner product search on ``vector``.

    Returns ``user_id``, ``rank``, ``movie_id`` and ``score``. An inner product is bounded by the product of the norms,
    so movies are sharded by descending norm. Every user searches the first shard and continues only while a shard could
    improve their results (Teflioudi et al., "LEMP", 2015). Few movies have large norms. Shards are searched in waves of
    increasing size, each raising the score threshold for the next. Within a shard, most remaining pairs are pruned
    using the inner product of the leading factors and the norms of the rest.

    A near-zero user vector ties on almost every movie. Ties are broken by lowest id, so the lowest ids are placed in
    the first shard regardless of norm, which avoids a full catalog scan for such users.
    """
    kernel = partial(bounded_matches, effort=effort)
    queries = checkpoint(users.select(col("user_id").alias("id"), "vector", "depth"))
    targets = checkpoint(movies.select(col("movie_id").alias("id"), "vector"))
    shards = targets.select(
        "id", l2_norm("vector").alias("length"), lit(0).alias("cell")
    )
    shard_count = ceil(targets.count() / sizes.vectors)
    if shard_count > 1:
        ranked_by_norm = number_rows(shards, [], [desc("length"), "id"], "place")
        low_ids = (
            targets.select("id")
            .orderBy("id")
            .limit(sizes.vectors // _PLACES_PER_LOW_ID + 1)
        )
        id_cutoff = low_ids.agg(F.max("id")).first()[0]
        cell = when(col("id") < id_cutoff, 0).otherwise(
            floor((col("place") - 1) / sizes.vectors)
        )
        shards = checkpoint(ranked_by_norm.withColumn("cell", cell.cast("int")))
    # Collect seen movies per shard, so each exclusion list is bounded by the shard size.
    excluded = (
        skew_join(
            seen,
            shards.select(col("id").alias("movie_id"), "cell"),
            ["movie_id"],
            salt_by="user_id",
        )
        .groupBy(col("user_id").alias("id"), "cell")
        .agg(collect_set("movie_id").alias("excluded"))
    )
    if shard_count > 1:
        excluded = checkpoint(excluded)

    in_first_shard = col("cell") == 0
    initial_queries = queries.join(
        excluded.where(in_first_shard).drop("cell"), "id", "left"
    ).withColumn("floor", lit(NO_MIN_SCORE))
    first_shard = targets.join(shards.where(in_first_shard), "id", "left_semi")
    matches = search_shard(
        initial_queries, queries.count(), first_shard, kernel, sizes.vectors
    )
    start, finished = 1, []
    while start < shard_count:
        in_wave = col("cell").between(start, start * _WAVE_GROWTH - 1)
        ranked = checkpoint(_top_matches(matches, queries))
        matches = ranked.select("id", "target", "score")
        wave_shards = shards.where(in_wave)
        query_cells = _find_remaining_shards(
            queries, ranked, wave_shards, start, id_cutoff
        )
        query_cells = checkpoint(
            query_cells.join(excluded.where(in_wave), ["id", "cell"], "left")
        )
        if query_cells.isEmpty():
            break
        # Later shards only have smaller norms, so results are final for users who skip this wave.
        finished.append(anti_join(ranked, query_cells, ["id"]))
        queries = checkpoint(semi_join(queries, query_cells, ["id"]))
        matches = semi_join(matches, query_cells, ["id"])
        members = wave_shards.select("id", "cell")
        matches = matches.union(
            search_cells(query_cells, members, queries, targets, kernel, sizes.vectors)
        )
        start *= _WAVE_GROWTH
    top_matches = union_by_name([*finished, _top_matches(matches, queries)])
    return top_matches.select("id", "rank", "target", round_score("score")).toDF(
        "user_id", "rank", "movie_id", "score"
    )


def _top_matches(matches: DataFrame, queries: DataFrame) -> DataFrame:
    return top_n(
        matches.join(queries.drop("vector"), "id"),
        ["id"],
        ranking_order("score", then="target"),
        col("depth"),
    )


def _find_remaining_shards(
    queries: DataFrame, ranked: DataFrame, shards: DataFrame, start: int, id_cutoff: int
) -> DataFrame:
    """Return the ``shards``, numbered from ``start``, that could still improve each user's results.

    Only the first shard has ids below ``id_cutoff``, so a tie cannot improve a list that ends in such an id.
    """
    # Summarize shards in log-scale bands: four per doubling, regardless of catalog size.
    bands = shards.groupBy(floor(4 * log2("cell")))
    band_stats = bands.agg(
        struct(F.max("length").alias("longest"), F.max("cell").alias("last")).alias(
            "band"
        )
    )
    # Minimum score needed to enter a full list. Searches also accept scores within a margin below ``floor``.
    threshold = (
        round_score("score")
        + (when(col("target") < id_cutoff, 0.5).otherwise(-0.5) - _SLACK) / SCALE
    )
    user_thresholds = ranked.where(col("rank") == col("depth")).select(
        "id", (threshold + TIE_MARGIN).alias("lowest")
    )
    min_score = coalesce("lowest", lit(NO_MIN_SCORE))
    with_bounds = queries.join(user_thresholds, "id", "left").withColumns(
        {
            "floor": min_score,
            "length": l2_norm("vector"),
            "bands": band_stats.agg(collect_list("band")).scalar(),
        }
    )
    candidate_bands = F.filter(
        "bands",
        lambda band: band["longest"] * col("length") >= col("floor") - TIE_MARGIN,
    )
    cells = sequence(lit(start), array_max(candidate_bands["last"]))
    return with_bounds.select("id", "floor", explode(cells).alias("cell"))


def latent_similarity(
    factors: DataFrame,
    k: int = 10,
    sizes: TaskMemoryLimits = TASK_SIZES,
    recall: float = DEFAULTS.recall,
    effort: SearchMetrics = NOOP_METRICS,
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by cosine similarity of loadings scaled by singular values.

    Uses neighbour descent regardless of catalog size and approximately achieves the target ``recall``. Each movie gets
    ``k`` neighbours, or all other movies if there are fewer. If the catalog exceeds one tile, the search is
    warm-started from ``neighbour_cells``.
    """
    scaled = factors.select(
        "movie_id",
        zip_with("loadings", "singular_values", lambda a, b: a * b).alias("vector"),
    )
    unit_vector = transform(
        "vector", lambda value: zeroifnull(try_divide(value, "length"))
    )
    normalized = (
        scaled.withColumn("length", once(l2_norm("vector")))
        .select("movie_id", unit_vector)
        .toDF("id", "vector")
    )
    fingerprint = xxhash64(transform("vector", lambda value: floor(value * 1e10 + 0.5)))
    normalized = checkpoint(normalized.withColumn("fingerprint", fingerprint))

    # Movies with identical unit vectors always tie, so only the lowest ids among them can be neighbours.
    eligible_ids = top_n(
        normalized.drop("vector"), ["fingerprint"], ["id"], k + 1
    ).select("id", lit(True).alias("eligible"))
    vectors = checkpoint(
        normalized.join(eligible_ids, "id", "left").fillna({"eligible": False})
    )
    vector_count = vectors.count()
    warm_start = (
        partial(cell_matches, vectors, vector_count, k, recall, sizes, effort)
        if vector_count > sizes.vectors
        else None
    )
    pairs = run_neighbour_descent(
        vectors, k, NO_MIN_SCORE, recall, sizes, effort, DENSE, warm_start
    )
    nearest = top_n(pairs, ["id"], ranking_order("score", then="target"), k)
    rounded = nearest.select("id", "rank", "target", round_score("score"))
    return rounded.toDF("movie_id", "rank", "neighbour_id", "similarity")
