"""Near-duplicate embedding detection: lattice hashing generates candidate pairs and exact cosine verifies them.

Candidates are prefiltered on compact sketches. A full vector is only shuffled to cells where it has a likely match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    exists,
    first,
    forall,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.functions.scores import dot
from marquee.kernels.arrays import iter_group_slices, concat_ranges
from marquee.llm.components import connected_components, find_local_roots
from marquee.llm.frames import (
    with_computed_columns,
    checkpoint_and_release,
    assign_tiles,
    map_groups,
    salted_join,
)
from marquee.llm.lattice import (
    SKETCH_TOLERANCE,
    SKETCH_WORDS,
    HashingConfig,
    plan_hashing,
    compute_sketches,
    unit_vectors,
    probe_cell_ids,
)
from marquee.llm.text import to_binary_array, flatten, to_list_array, owners
from marquee.operators.joins import semi_join, skew_join, union_by_name, anti_join
from marquee.runtime import checkpoint

# Cells with at least this many probes are searched for a clique. Affects cost, not which edges are guaranteed.
_DENSE_CELL_THRESHOLD = 32
_ROUNDING_TOLERANCE = 1e-9
# Approximate sample size for estimating cell sizes, and the 1-in-N sampling rate for detecting hot cells.
_PLANNING_SAMPLE, _HOT_SAMPLING = 1024, 16
# Hash tables are prefiltered in this many rounds, so only a fraction of the probes is on disk at a time.
_CLIQUE_ROUNDS = 3
_PREFILTER_BATCH_SIZE = 2**18


def _is_finite_nonzero(vector: Column) -> Column:
    finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return finite & exists(vector, lambda x: x != 0)


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, unit_vectors(
            vectors.take(rows).flatten().to_numpy().reshape(-1, dim)
        )


def _sample_background_cosines(
    distinct: DataFrame, count: int, threshold: float
) -> np.ndarray:
    """Return the pairwise cosines below the threshold in a sample of at most ``2 * _PLANNING_SAMPLE`` vectors."""
    sampled_df = distinct.where(
        pmod(xxhash64("vec_id"), lit(count // _PLANNING_SAMPLE + 1)) == 0
    )
    sample = (
        sampled_df.select("vector")
        .limit(2 * _PLANNING_SAMPLE)
        .toArrow()["vector"]
        .combine_chunks()
    )
    cosines = np.concatenate(
        [
            [],
            *(
                (units @ units.T).ravel()
                for _, units in _unit_vectors_by_dimension(sample)
            ),
        ]
    )
    return np.maximum(cosines[cosines < threshold - _ROUNDING_TOLERANCE], -1)


def _hash_vectors(
    distinct: DataFrame, config: HashingConfig, threshold: float
) -> DataFrame:
    """Return each ``vec_id`` with its ``sketch`` and the ``cells`` it probes, ordered by table and probe."""

    def hash_batch(vectors: pa.Array) -> tuple:
        cells = np.empty((len(vectors), config.tables, config.probes), np.int64)
        words = np.empty((len(vectors), SKETCH_WORDS), np.uint64)
        bounds = np.arange(len(vectors) + 1)
        for rows, units in _unit_vectors_by_dimension(vectors):
            cells[rows], words[rows] = probe_cell_ids(units, config), compute_sketches(
                units, threshold, config.seed
            )
        return to_binary_array(words.ravel(), bounds * SKETCH_WORDS), to_list_array(
            cells.ravel(), bounds * config.tables * config.probes
        )

    hashed = with_computed_columns(
        distinct, col("vector"), hash_batch, "sketch binary, cells array<long>"
    )
    return checkpoint(hashed.select("vec_id", "sketch", "cells"))


def _explode_probes(hashed: DataFrame, config: HashingConfig) -> DataFrame:
    """Explode ``cells`` into one row per ``cell`` with its ``table``. ``home`` flags the vector's primary cell."""
    probes = hashed.select("*", posexplode("cells").alias("place", "cell"))
    table = (col("place") / config.probes).cast("int")
    is_home = col("place") % config.probes == 0
    return probes.withColumns({"table": table, "home": is_home}).drop("cells", "place")


def _prefilter_cells(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple]:
    """Keep probes with a close sketch match, where either is a home probe. Each connected group gets its own cell."""
    words = (
        flatten(batch["sketch"])[0].view(np.uint64).reshape(-1, SKETCH_WORDS).T.copy()
    )
    home_rows = np.flatnonzero(batch["home"].to_numpy(zero_copy_only=False))
    cell_indices = owners(bounds)[home_rows]
    starts = bounds[cell_indices]
    sizes = np.diff(bounds)[cell_indices]
    roots = np.arange(batch.num_rows)
    for chunk in iter_group_slices(np.cumsum(sizes) // _PREFILTER_BATCH_SIZE):
        host, query = np.repeat(home_rows[chunk], sizes[chunk]), concat_ranges(
            starts[chunk], sizes[chunk]
        )
        is_similar = (
            sum(np.bitwise_count(word[host] ^ word[query]) for word in words)
            <= SKETCH_TOLERANCE
        )
        roots = find_local_roots(
            roots[host[is_similar]], roots[query[is_similar]], len(roots)
        )[roots]
    matched = np.flatnonzero(np.bincount(roots)[roots] > 1)
    cells = (
        batch["cell"].to_numpy()[matched] + batch["vec_id"].to_numpy()[roots[matched]]
    )
    yield cells, *(batch[name].take(matched) for name in ("vec_id", "table", "home"))


def _candidate_probes(
    hashed: DataFrame, config: HashingConfig, max_cell_size: int
) -> DataFrame:
    """Return the probes that pass the sketch prefilter, plus all probes of cells too large to prefilter."""
    sampled = _explode_probes(
        hashed.where(pmod(xxhash64("vec_id"), lit(_HOT_SAMPLING)) == 0), config
    )
    hot_cells = checkpoint_and_release(
        sampled.groupBy("cell")
        .count()
        .where(col("count") * _HOT_SAMPLING > max_cell_size)
    )
    probes = _explode_probes(hashed, config)
    fields = "cell long, vec_id long, table int, home boolean"
    regular_probes = anti_join(probes, hot_cells, ["cell"])
    rounds = (
        regular_probes.where(col("table") % _CLIQUE_ROUNDS == i)
        for i in range(_CLIQUE_ROUNDS)
    )
    prefiltered = [
        checkpoint_and_release(map_groups(df, ["cell"], _prefilter_cells, fields))
        for df in rounds
    ]
    return union_by_name(
        [*prefiltered, semi_join(probes.drop("sketch"), hot_cells, ["cell"])]
    )


def _normalize_vectors(vectors: pa.Array) -> tuple:
    by_row = {
        row: unit
        for rows, units in _unit_vectors_by_dimension(vectors)
        for row, unit in zip(rows.tolist(), units, strict=True)
    }
    return ([by_row[row] for row in range(len(vectors))],)


def _build_clique_edges(
    distinct: DataFrame, homes: DataFrame, crowded: DataFrame, threshold: float
) -> DataFrame:
    """Return each clique member (``src``), the clique's lowest id (``dst``) and the member's degree in it (``links``).

    Vectors with dense home cells are grouped by the lowest ``flag`` of those cells. Those within half the threshold
    angle of their centroid form a clique: the triangle inequality guarantees that every pair matches, with no
    comparison needed.
    """
    assignments = (
        salted_join(homes, crowded, "cell", "vec_id")
        .groupBy("vec_id")
        .agg(F.min("flag").alias("flag"))
    )
    units = with_computed_columns(
        distinct.join(assignments, "vec_id"),
        col("vector"),
        _normalize_vectors,
        "unit array<double>",
    )
    units = checkpoint_and_release(units.select("vec_id", "copies", "flag", "unit"))
    coordinates = units.select("flag", posexplode("unit").alias("place", "value"))
    sums = coordinates.groupBy("flag", "place").agg(
        F.sum("value").alias("value"), F.count("*").alias("uses")
    )
    centroid = sort_array(collect_list(struct("place", "value")))["value"].alias(
        "centre"
    )
    norm = F.sqrt(F.sum(col("value") ** 2)).alias("length")
    centroids = checkpoint_and_release(
        sums.groupBy("flag").agg(centroid, norm, F.max("uses").alias("uses"))
    )
    in_clique = (
        dot("unit", "centre")
        > col("length") * (sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE)
        + _ROUNDING_TOLERANCE
    )
    members = salted_join(units, centroids, "flag", "vec_id").where(in_clique)
    members = checkpoint_and_release(members.select("vec_id", "copies", "flag"))
    aggregates = (
        F.min("vec_id").alias("dst"),
        F.sum("copies").alias("total"),
        F.count("*").alias("uses"),
    )
    joined = salted_join(
        members, members.groupBy("flag").agg(*aggregates), "flag", "vec_id"
    )
    degree = (col("total") - col("copies")).alias("links")
    return checkpoint_and_release(
        joined.select(col("vec_id").alias("src"), "dst", degree)
    )


def _find_similar_pairs(
    rows: dict[str, np.ndarray], units: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each tile's home rows with similar rows of a different ``side``. Two-part tiles only pair across parts."""
    pairs = []
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(rows["tile"], prepend=-1)), len(units)]
    ):
        home_rows = start + np.flatnonzero(rows["home"][start:end])
        is_similar = units[home_rows] @ units[start:end].T >= threshold
        is_similar &= rows["side"][home_rows, None] != rows["side"][start:end]
        if rows["low"][start] != rows["high"][start]:
            is_similar &= rows["part"][home_rows, None] != rows["part"][start:end]
        host, query = np.nonzero(is_similar)
        pairs.append(
            (home_rows[host].astype(np.int32), (start + query).astype(np.int32))
        )
    return tuple(map(np.concatenate, zip(*pairs)))


def _keep_first_collisions(
    rows: dict[str, np.ndarray],
    units: np.ndarray,
    host: np.ndarray,
    query: np.ndarray,
    config: HashingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that collide in no earlier table. If each probes the other's home cell, use that of the lower id.

    Any task can determine this from the two vectors alone, so each edge is counted once without shuffling pairs.
    """
    is_paired = np.zeros(len(units), bool)
    is_paired[host] = is_paired[query] = True
    cells = np.zeros((config.tables, config.probes, len(units)), np.int64)
    cells[:, :, is_paired] = probe_cell_ids(units[is_paired], config).transpose(1, 2, 0)
    first_collisions = []
    for table, probes in enumerate(cells):
        forward, backward = (
            np.logical_or.reduce(
                [probe[probing_rows] == home_cells for probe in probes]
            )
            for probing_rows, home_cells in (
                (query, probes[0][host]),
                (host, probes[0][query]),
            )
        )
        in_table = rows["table"][host] == table
        keep_mask = in_table & (
            ~backward | (rows["vec_id"][host] < rows["vec_id"][query])
        )
        first_collisions.append((host[keep_mask], query[keep_mask]))
        no_collision = ~(forward | backward)
        host, query = host[no_collision], query[no_collision]
    return tuple(map(np.concatenate, zip(*first_collisions)))


def _build_tile_edges(
    batch: pa.RecordBatch, bounds: np.ndarray, config: HashingConfig, threshold: float
) -> Iterator[tuple]:
    """Yield the id, local root id and within-tile degree of each row that has an edge."""
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in batch.column_names
        if name != "vector"
    }
    columns["tile"] = owners(bounds)
    for indices, units in _unit_vectors_by_dimension(batch["vector"]):
        rows = {name: values[indices] for name, values in columns.items()}
        host, query = _find_similar_pairs(rows, units, threshold)
        if len(host):
            host, query = _keep_first_collisions(rows, units, host, query, config)
            ids, copies = rows["vec_id"], rows["copies"]
            degrees = np.bincount(host, copies[query], len(ids)) + np.bincount(
                query, copies[host], len(ids)
            )
            roots = ids[find_local_roots(host, query, len(ids))]
            yield ids[degrees > 0], roots[degrees > 0], degrees[degrees > 0].astype(
                np.int64
            )


def _build_similarity_edges(
    distinct: DataFrame, config: HashingConfig, threshold: float, tile_vectors: int
) -> DataFrame:
    """Build similarity edges from cliques and tiled comparisons.

    Cell sizes are computed from ids alone. Vectors are only shuffled to cells with a home probe and multiple cliques.
    """
    probes = _candidate_probes(
        _hash_vectors(distinct, config, threshold), config, tile_vectors
    )
    cells = probes.groupBy("cell").agg(
        F.count("*").alias("total"),
        bool_or("home").alias("inhabited"),
        F.min(xxhash64("vec_id")).alias("flag"),
    )
    candidate_cells = checkpoint_and_release(
        cells.where("inhabited AND total > 1").drop("inhabited")
    )
    dense_cells = candidate_cells.where(
        col("total") >= _DENSE_CELL_THRESHOLD
    ).withColumnRenamed("total", "uses")
    clique_edges = _build_clique_edges(
        distinct, probes.where("home"), dense_cells, threshold
    )

    with_clique_id = probes.join(
        clique_edges.select("src", "dst").toDF("vec_id", "crowd"), "vec_id", "left"
    )
    tiles = assign_tiles(
        with_clique_id, candidate_cells, "cell", "vec_id", tile_vectors
    )
    with_side = tiles.withColumn("side", coalesce("crowd", "vec_id")).drop("crowd")
    with_vectors = skew_join(with_side, distinct.drop("digest"), ["vec_id"])

    def build_edges(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple]:
        # Process tiles in chunks so their pairs fit in memory even if every pair matches.
        chunk_ids = np.cumsum(np.square(np.diff(bounds))) // (2 * tile_vectors) ** 2
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
        ):
            chunk = batch.slice(bounds[start], bounds[end] - bounds[start])
            yield from _build_tile_edges(
                chunk, bounds[start : end + 1] - bounds[start], config, threshold
            )

    return clique_edges.union(
        map_groups(
            with_vectors,
            ["cell", "low", "high"],
            build_edges,
            "src long, dst long, links long",
        )
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    probes: int = 6,
    tile_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (edges to other vectors), ``component_id`` (the smallest
    connected id) and ``kept`` (true for that smallest id). Pairs below the threshold are never linked. A pair exactly
    at the threshold is found with probability of about ``recall`` regardless of table size, and more similar pairs with
    higher probability. Identical vectors are always linked.

    Cell size is tuned on a sample of at most 2,048 vectors, so it adapts to both anisotropic and uniformly distributed
    embeddings. Identical vectors are hashed once. Edges within a tight cluster of near-duplicates are inferred from its
    centroid, so the cost is linear in its size. The rest of a dense cell is compared in parts of about
    ``tile_vectors`` vectors. Tasks return counts and spanning edges, never the full list of pairs.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked. Vectors of
    different dimensions are never linked to each other. Rows with a null ``vec_id`` are dropped, and duplicate ids keep
    the maximum vector. Other columns are ignored. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector = col("vector")
    digest_halves = (
        xxhash64(lit(half), vector).alias(half) for half in ("high", "low")
    )
    digest = when(_is_finite_nonzero(vector), struct(*digest_halves))
    valid_df = embeddings.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    vectors = (
        valid_df.groupBy("vec_id")
        .agg(F.max("embedding").alias("vector"))
        .withColumn("digest", digest)
    )
    distinct = checkpoint_and_release(
        vectors.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )

    count = distinct.count()
    config = plan_hashing(
        count,
        threshold,
        recall,
        probes,
        seed,
        _sample_background_cosines(distinct, count, threshold),
    )
    edges = checkpoint_and_release(
        _build_similarity_edges(distinct, config, threshold, tile_vectors)
    )
    degrees = edges.groupBy(col("src").alias("vec_id")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    by_digest = (
        distinct.join(degrees, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "digest",
            col("copies").alias("uses"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    component = coalesce("component_id", "vec_id")
    # Replace null digests with unique keys that match nothing, so they don't all land in one partition.
    placeholder_digest = struct(
        col("vec_id").alias("high"), lit(None).cast("long").alias("low")
    )
    digests = vectors.select(
        "vec_id", coalesce("digest", placeholder_digest).alias("digest")
    )
    return salted_join(
        digests, checkpoint_and_release(by_digest), "digest", "vec_id", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )
