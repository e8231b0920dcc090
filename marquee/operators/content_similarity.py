"""Content-based movie similarity: nearest neighbours by the cosine similarity of feature vectors.

Genres account for most of a vector's norm, so exact search uses them to prune candidates. Each movie's genres are
sorted by global frequency, rarest first, followed by a sentinel genre common to all movies. A pair is compared under
its first shared genre, and its overlap cannot exceed the shorter of the two remaining genre lists. This gives an upper
bound on the similarity to a whole *cell*: the candidates with the same genre, position and number of genres.
This is the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

Cells are grouped into *buckets* (the ``shelf`` column): a genre's small cells share one, and each large cell has its
own. A query vector is shuffled once to each tile of the buckets it searches, where ``kernels.genres`` restricts the
comparison to the cells and term postings that could contain a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.config import DEFAULTS, TASK_SIZES, Settings, TaskMemoryLimits
from marquee.functions.scores import TIE_MARGIN, ranking_order, round_score
from marquee.kernels.effort import NOOP_METRICS, SearchMetrics
from marquee.kernels.genres import MATCH_LISTS_SCHEMA, genre_matches
from marquee.kernels.search import feature_matches
from marquee.operators.catalog import filter_quality
from marquee.operators.features import GENRE_PREFIX, TEXT_PREFIX
from marquee.operators.joins import semi_join, skew_join, union_by_name, anti_join
from marquee.operators.neighbour_descent import run_neighbour_descent, reaches_recall
from marquee.operators.neighbour_lists import mend_lists
from marquee.operators.ordering import top_n
from marquee.operators.tiles import search_cells, search_shard
from marquee.runtime import checkpoint

_NEIGHBOUR_COLUMNS = ("id", "rank", "target", "score")
_SCORE_BOUND_COLUMNS = ("genres_left", "genre_weight", "rest", "text", "numbers")
# Queries per tile, candidates per tile and maximum cell size in a shared bucket, as multiples of ``sizes.vectors``.
_TILE_VISITORS = 8
_TILE_MEMBERS = 16
_SMALL_CELL = 4
# Approximate search leaves cells with more tiles than this to neighbour descent, to bound the work per movie.
_WARM_START_SHARDS = 4


def filter_similarity(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the pairs whose rounded ``similarity`` is at least ``min_similarity``."""
    return pairs.where(round_score("similarity") >= min_similarity)


def content_similarity(
    features: DataFrame,
    movies: DataFrame,
    settings: Settings = DEFAULTS,
    sizes: TaskMemoryLimits = TASK_SIZES,
    seeds: DataFrame | None = None,
    effort: SearchMetrics = NOOP_METRICS,
    floors: DataFrame | None = None,
) -> DataFrame:
    """Return each movie's nearest neighbours among the other movies that meet the rating and similarity thresholds.

    ``features`` holds the item features. ``seeds`` optionally limits the queries to the given ids; their neighbours are
    still drawn from all movies. Approximate search may miss neighbours, but the similarities it reports are exact.
    ``floors`` optionally maps an ``id`` to a minimum score (``floor``), below which exact search omits its neighbours.
    """
    vectors = checkpoint(_pack_movie_features(features))
    eligible = vectors.join(
        filter_quality(movies, settings.min_vote).select(col("movie_id").alias("id")),
        "id",
    )
    # Duplicate vectors always tie and ties are broken by id, so only their lowest ids can be neighbours.
    candidates = top_n(
        eligible.select("id", "fingerprint"),
        ["fingerprint"],
        ["id"],
        settings.neighbours + 1,
    )
    candidates = checkpoint(candidates.select("id"))

    search = _SimilaritySearch(
        vectors, seeds, settings, sizes, effort, [] if floors is None else [floors]
    )
    if settings.approximate:
        matches = search.by_descent(features, candidates)
    elif candidates.count() <= sizes.vectors:
        matches = search.in_one_shard(candidates)
    else:
        matches = search.by_genre(features, candidates)
    pairs = filter_similarity(
        matches.toDF("movie_id", "neighbour_id", "similarity"), settings.min_similarity
    )
    nearest = top_n(
        pairs,
        ["movie_id"],
        ranking_order("similarity", then="neighbour_id"),
        settings.neighbours,
    )
    return nearest.select("movie_id", "rank", "neighbour_id", "similarity")


def update_content_similarity(
    stored: DataFrame,
    features: DataFrame,
    movies: DataFrame,
    changed_ids: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update a stored ``content_similarity`` result for the new or modified movies in ``changed_ids``.

    Unchanged movies are compared only with the changed ones, unless they lose a neighbour that none of those replaces.
    """
    settings, changed_ids = replace(settings, approximate=False), checkpoint(
        changed_ids.toDF("id").distinct()
    )

    def rank_similar(
        catalog: DataFrame,
        seeds: DataFrame | None = None,
        floors: DataFrame | None = None,
    ) -> DataFrame:
        return content_similarity(
            features, catalog, settings, seeds=seeds, floors=floors
        ).toDF(*_NEIGHBOUR_COLUMNS)

    previous = stored.toDF(*_NEIGHBOUR_COLUMNS)
    kth_scores = previous.where(col("rank") == settings.neighbours).select(
        "id", col("score").alias("floor")
    )
    delta = rank_similar(
        semi_join(movies, changed_ids.toDF("movie_id"), ["movie_id"]), floors=kth_scores
    ).drop("rank")
    updated = mend_lists(
        previous, changed_ids, delta, partial(rank_similar, movies), settings.neighbours
    )
    return updated.toDF(*stored.columns)


def _is_genre() -> Column:
    return col("feature").startswith(GENRE_PREFIX)


def _pack_movie_features(features: DataFrame) -> DataFrame:
    """Aggregate to one row per movie with its features, per-genre weight and the norms of its non-genre components."""
    weight = col("weight")
    is_term = col("feature").startswith(TEXT_PREFIX)
    masks = {"rest": ~_is_genre(), "text": is_term, "numbers": ~_is_genre() & ~is_term}
    entry = struct(xxhash64("feature").alias("key"), weight, is_term.alias("is_term"))
    packed = features.groupBy(col("movie_id").alias("id")).agg(
        sort_array(collect_list(entry)).alias("features"),
        F.max(when(_is_genre(), weight).otherwise(0.0)).alias("genre_weight"),
        *(
            sqrt(F.sum(when(mask, weight * weight).otherwise(0.0))).alias(name)
            for name, mask in masks.items()
        ),
    )
    quantized = transform("features.weight", lambda value: floor(value * 1e13))
    pairs = arrays_zip(
        col("features.key").alias("key"), col("features.weight").alias("weight")
    )
    fingerprinted = packed.select(
        "*",
        "features.is_term",
        xxhash64("features.key", quantized).alias("fingerprint"),
    )
    return fingerprinted.withColumn("features", pairs)


def _explode_pairs(match_lists: DataFrame) -> DataFrame:
    return match_lists.select(
        "id", inline(arrays_zip("targets", "scores")).alias("target", "score")
    )


class _SimilaritySearch:
    """Exact and approximate nearest-neighbour search strategies over packed vectors."""

    def __init__(
        self,
        vectors: DataFrame,
        seeds: DataFrame | None,
        settings: Settings,
        sizes: TaskMemoryLimits,
        effort: SearchMetrics,
        floors: Sequence[DataFrame] = (),
    ) -> None:
        self.vectors = vectors
        self.settings = settings
        self.sizes = sizes
        self.effort = effort
        self._kernel = partial(feature_matches, effort=effort)
        self._floors = floors
        self._seeds = None if seeds is None else checkpoint(seeds.toDF("id").distinct())
        self._targets = vectors.select("id", "features")
        self._queries = self._targets.withColumns(
            {"depth": lit(settings.neighbours), "excluded": array("id")}
        )

    def _of_seeds(self, rows: DataFrame) -> DataFrame:
        return (
            rows if self._seeds is None else rows.join(self._seeds, "id", "left_semi")
        )

    def _floored(self, rows: DataFrame, *extra_floors: DataFrame) -> DataFrame:
        """Add each movie's ``floor``: the maximum of ``min_similarity``, its initial floors and ``extra_floors``."""
        threshold = lit(float(self.settings.min_similarity))
        all_floors = [*self._floors, *extra_floors]
        if not all_floors:
            return rows.withColumn("floor", threshold)
        max_floors = (
            union_by_name(all_floors).groupBy("id").agg(F.max("floor").alias("floor"))
        )
        return rows.join(max_floors, "id", "left").withColumn(
            "floor", greatest("floor", threshold)
        )

    def by_descent(self, features: DataFrame, candidates: DataFrame) -> DataFrame:
        """Run neighbour descent to the target recall, warm-starting from the buckets if candidates exceed one task."""
        flags = candidates.withColumn("eligible", lit(True))
        flagged = self.vectors.join(flags, "id", "left").fillna({"eligible": False})
        vectors = checkpoint(
            flagged.select("id", "features", "fingerprint", "eligible")
        )
        settings = self.settings
        criteria = settings.neighbours, settings.min_similarity, settings.recall
        # Neighbour descent needs a list for every movie, not just the seeds.
        full_search = _SimilaritySearch(
            self.vectors, None, settings, self.sizes, self.effort
        )
        warm_start = full_search.head_start(features, candidates)
        return self._of_seeds(
            run_neighbour_descent(
                vectors, *criteria, self.sizes, self.effort, head_start=warm_start
            )
        )

    def head_start(
        self, features: DataFrame, candidates: DataFrame
    ) -> Callable[[DataFrame], DataFrame] | None:
        """Build a warm start that searches each movie's primary bucket, and the others only if probe recall is too low.

        It replicates far fewer vectors than an iteration of neighbour descent. Return ``None`` if the candidates fit in
        one task, or if genres partition the catalog so poorly that most pairs would be compared.
        """
        if (count := candidates.count()) <= self.sizes.vectors:
            return None
        queries, members, cells = self._shelved(features, candidates)
        stats = (
            queries.where(col("position") == 0)
            .groupBy("cell")
            .count()
            .join(cells, "cell")
        )
        if (
            stats.agg(zeroifnull(F.sum(col("count") * col("size")))).first()[0]
            > self.vectors.count() * count / 2
        ):
            return None
        is_oversized = (
            col("size") > _WARM_START_SHARDS * _TILE_MEMBERS * self.sizes.vectors
        )
        members = anti_join(members, cells.where(is_oversized), ["cell"])

        def search(ground_truth: DataFrame) -> DataFrame:
            matches = checkpoint(self._at_home(queries, members))
            if not reaches_recall(matches, ground_truth, self.settings.recall):
                matches = matches.union(
                    self._away(queries, members, cells.where(~is_oversized), matches)
                )
            return _explode_pairs(matches)

        return search

    def in_one_shard(self, candidates: DataFrame) -> DataFrame:
        """Search candidates that fit in a single task, where partitioning into cells is not worth the overhead."""
        queries = self._floored(self._of_seeds(self._queries))
        targets = self._targets.join(candidates, "id", "left_semi")
        query_count = (self.vectors if self._seeds is None else self._seeds).count()
        return search_shard(
            queries, query_count, targets, self._kernel, self.sizes.vectors
        )

    def by_genre(self, features: DataFrame, candidates: DataFrame) -> DataFrame:
        """Search each movie's primary bucket, then any other buckets that could contain a better match."""
        queries, members, cells = self._shelved(features, candidates)
        matches = checkpoint(self._at_home(queries, members))
        # Repartition for ranking before exploding, because matches are cheaper to shuffle as arrays.
        return _explode_pairs(
            matches.union(self._away(queries, members, cells, matches)).repartition(
                "id"
            )
        )

    def _shelved(
        self, features: DataFrame, candidates: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the query postings, candidate postings and per-cell maxima, each with its bucket key (``shelf``)."""
        postings = checkpoint(self._postings(features))
        members = postings.join(candidates, "id", "left_semi")
        queries = self._of_seeds(postings)
        maxima = [F.max(name).alias(f"most_{name}") for name in _SCORE_BOUND_COLUMNS]
        cells = checkpoint(
            members.groupBy("genre", "cell").agg(*maxima, F.count("*").alias("size"))
        )
        # Each large cell holds tens of thousands of postings, so there are few enough to broadcast.
        large = cells.where(col("size") > _SMALL_CELL * self.sizes.vectors).select(
            "cell", col("cell").alias("own")
        )
        return tuple(
            rows.join(broadcast(large), "cell", "left")
            .withColumn("shelf", coalesce("own", "genre"))
            .drop("own")
            for rows in (queries, members, cells)
        )

    def _at_home(self, queries: DataFrame, members: DataFrame) -> DataFrame:
        return self._on_shelves(
            self._floored(queries.where(col("position") == 0)), members
        )

    def _away(
        self,
        queries: DataFrame,
        members: DataFrame,
        cells: DataFrame,
        primary_matches: DataFrame,
    ) -> DataFrame:
        """Search non-primary buckets where a cell's upper bound reaches the movie's ``floor``, its k-th best score."""

        def should_search(cell: Column) -> Column:
            bounds = {
                name: col(name) * cell[f"most_{name}"] for name in _SCORE_BOUND_COLUMNS
            }
            genre_bound = (
                least("genres_left", cell["most_genres_left"]) * bounds["genre_weight"]
            )
            upper_bound = genre_bound + least(
                bounds["rest"], bounds["text"] + bounds["numbers"]
            )
            is_non_primary = (col("position") > 0) | (cell["shelf"] != col("shelf"))
            return is_non_primary & (upper_bound >= col("floor") - TIE_MARGIN)

        kth_score = get("scores", self.settings.neighbours - 1).alias("floor")
        queries = self._floored(queries, primary_matches.select("id", kth_score))
        genre_cells = cells.groupBy("genre").agg(
            collect_list(struct("*")).alias("cells")
        )
        buckets = explode(array_distinct(F.filter("cells", should_search)["shelf"]))
        routed = (
            skew_join(queries, genre_cells, ["genre"], salt_by="id")
            .withColumn("shelf", buckets)
            .drop("cells")
        )
        return self._on_shelves(checkpoint(routed), members)

    def _on_shelves(self, queries: DataFrame, members: DataFrame) -> DataFrame:
        """Return a list of top matches from each tile of the buckets that a query is routed to."""
        batch_size = self.sizes.vectors
        posting_cols = (
            "id",
            col("shelf").alias("cell"),
            col("cell").alias("filed"),
            "genres_left",
        )
        feature_cols = (
            col("features.key").alias("keys"),
            col("features.weight").alias("weights"),
            "is_term",
        )
        vectors = self.vectors.select(
            "id", *feature_cols, "genre_weight", "text", "numbers"
        )
        kernel = partial(
            genre_matches,
            depth=self.settings.neighbours,
            at_once=batch_size,
            effort=self.effort,
        )
        inputs = (
            queries.select(*posting_cols, "passed", "floor"),
            members.select(*posting_cols),
            vectors,
            vectors,
        )
        return search_cells(
            *inputs,
            kernel,
            _TILE_MEMBERS * batch_size,
            MATCH_LISTS_SCHEMA,
            _TILE_VISITORS * batch_size,
        )

    def _postings(self, features: DataFrame) -> DataFrame:
        """Return one row per movie and genre (sentinel included) with its cell and preceding genres (``passed``)."""
        genres = features.where(_is_genre()).select(
            col("movie_id").alias("id"), "feature"
        )
        with_counts = skew_join(
            genres, genres.groupBy("feature").count(), ["feature"], salt_by="id"
        )
        rarest_first = sort_array(
            collect_list(struct("count", xxhash64("feature").alias("key")))
        )["key"]
        with_genres = self.vectors.join(
            with_counts.groupBy("id").agg(rarest_first.alias("genres")), "id", "left"
        )
        sentinel = xxhash64(lit(""))
        with_genres = with_genres.withColumn(
            "genres", coalesce(array_append("genres", sentinel), array(sentinel))
        )
        return with_genres.select(
            "*", posexplode("genres").alias("position", "genre")
        ).select(
            "id",
            "genre",
            "position",
            "genre_weight",
            "rest",
            "text",
            "numbers",
            F.slice("genres", 1, col("position")).alias("passed"),
            (size("genres") - 1 - col("position")).alias("genres_left"),
            xxhash64(size("genres"), "position", "genre").alias("cell"),
        )
