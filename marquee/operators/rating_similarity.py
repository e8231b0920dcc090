"""User-user and item-item similarity: cosine nearest-neighbour search over the rows of a sparse matrix.

A self-join on the ratings would materialize every pair of users who rated a popular movie. Instead, each task emits
only the top neighbours per row. Exact search uses ``prefix_search``. Approximate search stops it early once the probe
rows reach the target recall, or uses ``neighbour_descent`` if the matrix is small or its rare columns produce too many
pairs.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from marquee.config import DEFAULTS, TASK_SIZES, Settings, TaskMemoryLimits
from marquee.functions.scores import TIE_MARGIN, ranking_order
from marquee.kernels.effort import NOOP_METRICS, SearchMetrics
from marquee.operators.joins import semi_join, skew_join, fanout_join, anti_join
from marquee.operators.neighbour_descent import (
    HOPS,
    run_neighbour_descent,
    compute_probe_ground_truth,
    reaches_recall,
)
from marquee.operators.neighbour_lists import mend_lists
from marquee.operators.ordering import top_n
from marquee.operators.prefix_search import (
    find_exact_matches,
    find_matches_with_early_stopping,
)
from marquee.runtime import checkpoint, result_of


def user_similarity(
    matrix: DataFrame,
    settings: Settings = DEFAULTS,
    sizes: TaskMemoryLimits = TASK_SIZES,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's nearest neighbours and ``shared_movies`` counts, optionally only for the given ``users``."""
    nearest = nearest_rows(
        matrix.select("user_id", "movie_id", "rating"), settings, sizes, users
    )
    return nearest.toDF(
        "user_id", "rank", "neighbour_id", "similarity", "shared_movies"
    )


def item_similarity(
    matrix: DataFrame,
    settings: Settings = DEFAULTS,
    sizes: TaskMemoryLimits = TASK_SIZES,
) -> DataFrame:
    """Return each movie's nearest neighbours in the interaction matrix, with ``shared_users`` counts."""
    nearest = nearest_rows(
        matrix.select("movie_id", "user_id", "rating"), settings, sizes
    )
    return nearest.toDF(
        "movie_id", "rank", "neighbour_id", "similarity", "shared_users"
    )


def nearest_rows(
    cells: DataFrame,
    settings: Settings,
    sizes: TaskMemoryLimits,
    query_ids: DataFrame | None = None,
    effort: SearchMetrics = NOOP_METRICS,
) -> DataFrame:
    """Find each row's nearest neighbours in a matrix of positive (row, column, value) cells.

    Neighbours must share at least one column. ``query_ids`` restricts the rows queried, but all rows remain candidates.
    Approximate search may miss neighbours and does not count ``shared`` columns, but its reported cosines are exact.
    """
    cells = cells.toDF("id", "column", "value")
    return _find_nearest(
        _normalize_entries(cells, cells),
        query_ids,
        settings,
        settings.approximate,
        sizes,
        effort,
    )


def update_nearest_rows(
    existing: DataFrame,
    cells: DataFrame,
    changed_ids: DataFrame,
    settings: Settings = DEFAULTS,
    sizes: TaskMemoryLimits = TASK_SIZES,
    effort: SearchMetrics = NOOP_METRICS,
) -> DataFrame:
    """Incrementally update a ``nearest_rows`` result to match ``cells`` after the rows in ``changed_ids`` changed.

    Only rows that share a column with a changed row are normalized, and they are compared only with the changed rows.
    The rest of the matrix is scanned but not shuffled. The result has the column names of ``existing``.
    """
    cells, changed_ids = cells.toDF("id", "column", "value"), checkpoint(
        changed_ids.toDF("id").distinct()
    )
    neighbours = existing.toDF("id", "rank", "target", "score", "shared")
    depth = settings.neighbours
    candidates = result_of(
        lambda: _match_against_changed(
            neighbours, cells, changed_ids, depth, sizes, effort
        )
    )

    def search(ids: DataFrame) -> DataFrame:
        return _find_nearest(
            _get_overlapping_entries(cells, ids), ids, settings, False, sizes, effort
        )

    return mend_lists(neighbours, changed_ids, candidates, search, depth).toDF(
        *existing.columns
    )


def _match_against_changed(
    neighbours: DataFrame,
    cells: DataFrame,
    changed_ids: DataFrame,
    depth: int,
    sizes: TaskMemoryLimits,
    effort: SearchMetrics,
) -> DataFrame:
    """Match unchanged rows against changed rows, returning at least the matches that could enter their top ``depth``."""
    entries = _get_overlapping_entries(cells, changed_ids)
    min_scores = semi_join(
        neighbours.where(col("rank") == depth).select(
            "id", col("score").alias("floor")
        ),
        entries,
        ["id"],
    )
    unchanged = checkpoint(
        skew_join(
            anti_join(entries, changed_ids, ["id"]), min_scores, ["id"], "left"
        ).fillna({"floor": 0.0})
    )

    fits_in_block = col("size") <= sizes.block
    candidates = find_exact_matches(
        unchanged.where(fits_in_block),
        semi_join(entries.where(fits_in_block), changed_ids, ["id"]),
        depth,
        sizes,
        effort,
    )
    if not entries.where(~fits_in_block).isEmpty():
        oversized_matches = semi_join(
            _match_oversized_rows(entries, sizes.block),
            changed_ids.toDF("target"),
            ["target"],
        )
        candidates = candidates.unionByName(
            top_n(
                oversized_matches, ["id"], ranking_order("score", then="target"), depth
            ).drop("rank")
        )
    return candidates


def _normalize_entries(cells: DataFrame, full_rows: DataFrame) -> DataFrame:
    """Return each cell's L2-normalized ``weight`` and its row's ``size``, using norms and sizes from ``full_rows``."""
    norm = sqrt(F.sum(col("value") ** 2)).alias("length")
    row_stats = full_rows.groupBy("id").agg(norm, count("*").alias("size"))
    weight = (col("value") / col("length")).alias("weight")
    return checkpoint(
        skew_join(cells, row_stats, ["id"], salt_by="column").select(
            "id", "column", weight, "size"
        )
    )


def _get_overlapping_entries(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all normalized entries in the columns used by the given rows. No other entry contributes to their scores."""
    overlapping = checkpoint(
        semi_join(cells, semi_join(cells, ids, ["id"]), ["column"])
    )
    return _normalize_entries(overlapping, semi_join(cells, overlapping, ["id"]))


def _find_nearest(
    entries: DataFrame,
    query_ids: DataFrame | None,
    settings: Settings,
    approximate: bool,
    sizes: TaskMemoryLimits,
    effort: SearchMetrics,
) -> DataFrame:
    def filter_to_query_ids(df: DataFrame) -> DataFrame:
        return df if query_ids is None else semi_join(df, query_ids.toDF("id"), ["id"])

    depth = settings.neighbours
    fits_in_block = col("size") <= sizes.block
    if approximate:
        approximate_matches = _find_approximate_matches(
            entries.where(fits_in_block), settings, sizes, effort
        )
        matches = filter_to_query_ids(
            approximate_matches.withColumn("shared", lit(None).cast("bigint"))
        )
    else:
        queries = filter_to_query_ids(entries.where(fits_in_block)).withColumn(
            "floor", lit(0.0)
        )
        matches = find_exact_matches(
            queries, entries.where(fits_in_block), depth, sizes, effort
        )
    if entries.agg(count_if(~fits_in_block)).first()[0]:
        matches = matches.drop("rank").unionByName(
            filter_to_query_ids(_match_oversized_rows(entries, sizes.block))
        )
    if "rank" not in matches.columns:
        matches = top_n(matches, ["id"], ranking_order("score", then="target"), depth)
    return matches.select("id", "rank", "target", "score", "shared")


def _find_approximate_matches(
    entries: DataFrame,
    settings: Settings,
    sizes: TaskMemoryLimits,
    effort: SearchMetrics,
) -> DataFrame:
    """Find matches at the target recall. The result includes ``rank`` if it already holds each row's final list.

    Each round of neighbour descent copies a vector to every candidate pool that references it, and more rows need more
    rounds. Index search is therefore preferred whenever its rare columns need fewer products than a single round.
    """
    depth = settings.neighbours
    vectors = _build_sparse_vectors(entries)
    # The minimum score excludes rows with no columns in common.
    get_ground_truth = cache(
        lambda: compute_probe_ground_truth(vectors, depth, TIE_MARGIN, sizes, effort)
    )

    def meets_recall_target(top_matches: DataFrame) -> bool:
        probe_matches = top_matches.join(
            broadcast(get_ground_truth().select("id").distinct()), "id"
        )
        probe_scores = probe_matches.groupBy("id").agg(
            collect_list("score").alias("scores")
        )
        return reaches_recall(probe_scores, get_ground_truth(), settings.recall)

    matches = find_matches_with_early_stopping(
        entries, depth, HOPS * depth, meets_recall_target, sizes, effort
    )
    return (
        run_neighbour_descent(
            vectors, depth, TIE_MARGIN, settings.recall, sizes, effort
        )
        if matches is None
        else matches
    )


def _build_sparse_vectors(entries: DataFrame) -> DataFrame:
    entry = struct(col("column").alias("key"), "weight")
    vectors = entries.groupBy("id").agg(
        sort_array(collect_list(entry)).alias("features")
    )
    quantized_weights = transform(
        "features.weight", lambda value: floor(value * 1e9 + 0.5)
    )
    return checkpoint(
        vectors.withColumns(
            {
                "fingerprint": xxhash64("features.key", quantized_weights),
                "eligible": lit(True),
            }
        )
    )


def _match_oversized_rows(entries: DataFrame, max_row_size: int) -> DataFrame:
    """Return all matches, in both directions, for the few rows too large for a single task.

    Scores are aggregated through a shuffle and never materialized: the downstream ranking prunes them in the same task
    that aggregates them.
    """
    oversized = entries.where(col("size") > max_row_size).select(
        col("id").alias("target"), "column", col("weight").alias("target_weight")
    )
    pairs = (
        fanout_join(entries, oversized, "column", salt_by="id")
        .where(col("id") != col("target"))
        .groupBy("id", "target", "size")
        .agg(
            F.sum(col("weight") * col("target_weight")).alias("score"),
            count("*").alias("shared"),
        )
    )
    directions = array(
        struct("id", "target"),
        struct(col("target").alias("id"), col("id").alias("target")),
    )
    # The join already produces both directions when both rows are oversized.
    direction_count = when(col("size") <= max_row_size, 2).otherwise(1)
    return pairs.select(
        inline(F.slice(directions, 1, direction_count)), "score", "shared"
    )
