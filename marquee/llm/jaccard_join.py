"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. ``shingle_sets`` orders every set by ascending shingle frequency and prunes sets that cannot have a match.
2. Identical sets are deduplicated to one representative.
3. Representatives are clustered around a similar anchor set, in families of bounded size. Each family is stored as a
   core plus per-member deltas, and is self-joined locally.
4. Set prefixes form an inverted index over families. Its posting lists are probed with block skipping.
5. Candidate family pairs are compared through their cores, one tile of families at a time.

Family assignment only affects how much work is shared. Every similar pair is found regardless of the assignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from marquee.llm.components import (
    connected_components,
    find_local_roots,
    spanning_edges,
)
from marquee.llm.frames import (
    checkpoint_and_release,
    columns_except,
    assign_tiles,
    unused_column_names,
    map_groups,
    salted_join,
)
from marquee.llm.set_relations import (
    IndexEntries,
    Family,
    make_family,
    probe_lists,
    find_similar_members,
)
from marquee.llm.shingle_sets import build_ordered_sets
from marquee.llm.text import lengths_to_offsets, to_list_array
from marquee.operators.joins import skew_join
from marquee.operators.ordering import top_n
from marquee.runtime import checkpoint

_PAIRS_PER_SIDE = 2**18
_SHINGLES_PER_TASK = 2**24
_INDEX_FIELDS = ("shingle", "size", "anchored", "position")
_FAMILIES_SCHEMA = f"""
    family long, anchor long, divided boolean, ids array<long>, roots array<long>, sets array<binary>,
    entries array<struct<{", ".join(f"{name}: long" for name in _INDEX_FIELDS)}>>
"""


@dataclass(frozen=True)
class JoinBatchSizes:
    """Approximate size limits per Python call. These affect memory use and speed, never the result."""

    block_bytes: int = 4 * 2**20
    tally_fan: int = 4096
    family_members: int = 768
    family_shingles: int = 2**19
    list_entries: int = 2048
    side_bytes: int = 16 * 2**20
    side_members: int = 16_384


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document of each distinct candidate set, and ``src``/``dst`` edges from its duplicates."""
    candidates = sets.where(col("digest").isNotNull())
    first_values = [
        first(name).alias(name) for name in ("size", "shared", "markers", "oddness")
    ]
    grouped = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("uses"), *first_values
    )
    distinct_sets = checkpoint_and_release(grouped)
    duplicated = distinct_sets.where("uses > 1").select(
        "digest", "uses", col("doc_id").alias("dst")
    )
    edges = salted_join(
        candidates.select("digest", col("doc_id").alias("src")),
        checkpoint(duplicated),
        "digest",
        "src",
    )
    return distinct_sets, edges.where("src <> dst").select("src", "dst")


def _assign_anchors(distinct_sets: DataFrame, sizes: JoinBatchSizes) -> DataFrame:
    """Assign each set an ``anchor`` (the lowest-``oddness`` set sharing a marker) and a ``part`` of that cluster.

    Every part of a split cluster also gets a replica of the anchor, flagged as ``guest``, which connects the parts.
    """
    weight = greatest(
        col("size") / sizes.family_shingles, lit(1 / sizes.family_members)
    )
    markers = distinct_sets.select(
        "doc_id", "oddness", weight.alias("weight"), explode("markers").alias("marker")
    )
    marker_anchors = markers.groupBy("marker").agg(
        F.min(struct("oddness", "doc_id")).alias("centre")
    )
    candidates = skew_join(markers, marker_anchors, ["marker"])
    assignments = checkpoint(
        candidates.groupBy("doc_id", "weight").agg(
            F.min("centre")["doc_id"].alias("anchor")
        )
    )
    load = F.sum(col("weight").cast("decimal(20, 9)"))
    clusters = assignments.groupBy("anchor").agg(
        least(F.ceil(load), count("*")).cast("long").alias("parts")
    )

    part = pmod(xxhash64("doc_id"), col("parts")).alias("part")
    members = skew_join(assignments, clusters, ["anchor"]).select(
        "doc_id", "anchor", part, lit(0).alias("guest")
    )
    all_parts = explode(sequence(lit(0), col("parts") - 1))
    anchor_replicas = clusters.where("parts > 1").select(
        "anchor", "anchor", all_parts, lit(1)
    )
    return skew_join(
        members.union(anchor_replicas),
        distinct_sets.select("doc_id", "size", "shared"),
        ["doc_id"],
    )


def _index_entries(
    sets: list[np.ndarray], sizes: np.ndarray, anchored: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the members' prefix shingles, each with its earliest position per set size and ``anchored`` flag."""
    prefixes = []
    for shared, size, is_anchored in zip(
        sets, sizes.tolist(), anchored.tolist(), strict=True
    ):
        prefix = np.empty(
            (len(shared) - ceil(size * threshold) + 1, len(_INDEX_FIELDS)), np.int64
        )
        prefix[:] = 0, size, is_anchored, size - len(shared)
        prefix[:, 0] = shared[: len(prefix)]
        prefix[:, -1] += np.arange(len(prefix))
        prefixes.append(prefix)
    entries = np.concatenate(prefixes)
    entries = entries[np.lexsort(entries.T[::-1])]
    return entries[np.append(True, (entries[1:, :-1] != entries[:-1, :-1]).any(axis=1))]


def _build_family_batches(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    ids, sizes, anchors, replica_flags = (
        batch[name].to_numpy() for name in ("doc_id", "size", "anchor", "guest")
    )
    sets = [np.frombuffer(shared, np.int64) for shared in batch["shared"].to_pylist()]

    def build_family(rows: np.ndarray) -> Family:
        return make_family(ids[rows], sizes[rows], [sets[row] for row in rows])

    families, indexes = [], []
    for start, end in pairwise(bounds):
        rows, anchor, is_member = (
            np.arange(start, end),
            anchors[start],
            replica_flags[start:end] == 0,
        )
        if not is_member.any():
            continue
        family = build_family(rows)
        roots = family.ids[
            find_local_roots(
                *find_similar_members(family, family, threshold)[:2], len(rows)
            )
        ]
        anchored = np.isin(roots, roots[family.ids == anchor])
        rows, roots, anchored = (
            rows[is_member],
            np.where(anchored, anchor, roots)[is_member],
            anchored[is_member],
        )
        family = family if is_member.all() else build_family(rows)
        serialized = [part.tobytes() for part in family]
        families.append(
            (
                family.ids.min(),
                anchor,
                not is_member.all(),
                family.ids,
                roots,
                serialized,
            )
        )
        indexes.append(
            _index_entries(
                [sets[row] for row in rows], sizes[rows], anchored, threshold
            )
        )
    if families:
        entries = pa.StructArray.from_arrays(
            list(np.concatenate(indexes).T.copy()), _INDEX_FIELDS
        )
        yield *zip(*families), to_list_array(
            entries, lengths_to_offsets([*map(len, indexes)])
        )


def _group_into_families(
    distinct_sets: DataFrame, threshold: Fraction, sizes: JoinBatchSizes
) -> DataFrame:
    """Return one row per family, keyed by its lowest document id.

    ``roots`` holds the local component root for each of ``ids``. ``divided`` flags the parts of a split cluster.
    """

    def build(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple]:
        return _build_family_batches(batch, bounds, threshold)

    min_partitions = ceil(
        (distinct_sets.agg(F.sum("size")).first()[0] or 0) / _SHINGLES_PER_TASK
    )
    return checkpoint_and_release(
        map_groups(
            _assign_anchors(distinct_sets, sizes),
            ["anchor", "part"],
            build,
            _FAMILIES_SCHEMA,
            min_partitions,
        )
    )


def _find_candidate_pairs(
    families: DataFrame, connected: Column, threshold: Fraction, sizes: JoinBatchSizes
) -> DataFrame:
    """Return the family pairs (``left``, ``right``) that may contain similar sets. Long posting lists are tiled.

    Sets already ``connected`` to the same anchor share a ``side`` and are not paired with each other.
    """
    side = xxhash64(connected, when(connected, col("anchor")).otherwise(col("family")))
    cluster_id = when(connected & col("divided"), col("anchor"))
    entries = families.select(
        "family", "anchor", "divided", inline("entries")
    ).withColumn("side", side)
    entries = entries.select(
        "shingle", *IndexEntries._fields, cluster_id.alias("crowd")
    )
    posting_stats = entries.groupBy("shingle").agg(
        count("*").alias("total"), (F.min("side") < F.max("side")).alias("mixed")
    )
    tiles = assign_tiles(
        entries, posting_stats.where("mixed"), "shingle", "family", sizes.list_entries
    ).drop("crowd")

    def probe(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple]:
        columns = (batch[name].to_numpy() for name in IndexEntries._fields)
        return probe_lists(IndexEntries(*columns), bounds, threshold)

    return map_groups(
        tiles, ["shingle", "low", "high"], probe, "left long, right long"
    ).distinct()


def _build_tiles(
    pairs: DataFrame, families: DataFrame, sizes: JoinBatchSizes
) -> DataFrame:
    """Return one row per tile (``low``, ``high``) and family, with the ``partners`` to compare it with in that tile.

    Families with the same lowest partner, such as those from one template, are hashed into blocks of bounded size. A
    tile is a pair of blocks, so a family is shuffled once per block containing a partner rather than once per partner.
    """
    pairs = checkpoint_and_release(pairs)
    num_members = array_size("ids")
    num_bytes = aggregate("sets", lit(0.0), lambda acc, part: acc + length(part))
    loads = families.select(
        "family",
        greatest(num_bytes / sizes.side_bytes, num_members / sizes.side_members).alias(
            "load"
        ),
    )
    endpoints = pairs.select(
        explode(array("left", "right")).alias("family"), "left"
    ).groupBy("family")
    joined = endpoints.agg(F.min("left").alias("hub"), count("*").alias("uses")).join(
        loads, "family"
    )
    paired_families = checkpoint(
        joined.withColumn("load", col("load") + col("uses") / _PAIRS_PER_SIDE)
    )
    load = F.sum(col("load").cast("decimal(20, 9)"))
    clusters = paired_families.groupBy("hub").agg(
        F.ceil(load).cast("long").alias("parts"), count("*").alias("uses")
    )
    block = xxhash64("hub", pmod(xxhash64("family"), "parts")).alias("block")
    blocks = checkpoint(
        salted_join(paired_families, clusters, "hub", "family").select(
            "family", "uses", block
        )
    )

    for key, salt_by in (("left", "right"), ("right", "left")):
        pairs = salted_join(
            pairs, blocks.toDF(key, "uses", f"{key}_block"), key, salt_by
        )
    low = least("left_block", "right_block").alias("low")
    high = greatest("left_block", "right_block").alias("high")
    tile_endpoints = pairs.select(
        low, high, "right", posexplode(array("left", "right")).alias("side", "family")
    )
    partners = collect_list(when(col("side") == 0, col("right"))).alias("partners")
    assignments = tile_endpoints.groupBy("low", "high", "family").agg(partners)
    return skew_join(assignments, families.select("family", "sets"), ["family"])


def _compare(
    tiles: DataFrame, threshold: Fraction, report: Callable[..., tuple], fields: str
) -> DataFrame:
    """Compare each candidate family pair and emit ``report(left_ids, right_ids, similarities)`` for its matches."""

    def compare(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple]:
        rows = batch.select(["family", "partners", "sets"]).to_pylist()
        by_id = {
            row["family"]: Family(
                *(np.frombuffer(part, np.int64) for part in row["sets"])
            )
            for row in rows
        }
        for left, right in (
            (by_id[row["family"]], by_id[partner])
            for row in rows
            for partner in row["partners"]
        ):
            left_indices, right_indices, similarity = find_similar_members(
                left, right, threshold
            )
            if len(similarity):
                yield report(
                    left.ids[left_indices], right.ids[right_indices], similarity
                )

    return map_groups(tiles, ["low", "high"], compare, fields)


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sizes: JoinBatchSizes = JoinBatchSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable through similar documents.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds the 64-bit hash of every run of
    ``width`` consecutive words in its full ``text``; a shorter text is one shingle. Two documents are similar when
    their intersection over union is at least ``threshold``. The comparison uses integers, so exact ties are included.

    Sets already connected through their anchor are not compared again. The cost of a near-duplicate cluster is
    therefore linear in its size, and no edge that would change a component is missed.

    Null texts and texts without words have no shingles and form singleton components. Rows with a null ``doc_id`` are
    dropped, and duplicate ids keep the maximum text. Other columns are ignored. Empty input returns no rows.
    """
    ratio = _to_fraction(threshold)
    sets = checkpoint_and_release(
        build_ordered_sets(docs, width, ratio, sizes.block_bytes, sizes.tally_fan)
    )
    distinct_sets, duplicate_edges = _deduplicate_sets(sets)
    families = _group_into_families(distinct_sets, ratio, sizes)
    tiles = _build_tiles(
        _find_candidate_pairs(families, col("anchored") == 1, ratio, sizes),
        families,
        sizes,
    )
    cross_edges = _compare(
        tiles,
        ratio,
        lambda left, right, _: spanning_edges(left, right),
        "src long, dst long",
    )
    local_edges = families.select(inline(arrays_zip("ids", "roots")))
    components = connected_components(
        duplicate_edges.union(local_edges).union(cross_edges)
    ).withColumnRenamed("node", "doc_id")
    joined = sets.select("doc_id", col("size").alias("n_shingles")).join(
        components, "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def jaccard_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sizes: JoinBatchSizes = JoinBatchSizes(),
) -> DataFrame:
    """Return ``left_id``, the higher ``right_id`` and ``jaccard`` for similar documents (see ``jaccard_components``).

    Documents with identical sets are paired only with the lowest id among them, which represents them in all other
    pairs. Every edge between distinct sets is listed, so prefer ``jaccard_components`` for large near-duplicate clusters.
    """
    ratio = _to_fraction(threshold)
    sets = checkpoint_and_release(
        build_ordered_sets(docs, width, ratio, sizes.block_bytes, sizes.tally_fan)
    )
    distinct_sets, duplicate_edges = _deduplicate_sets(sets)
    families = _group_into_families(distinct_sets, ratio, sizes)
    pairs = _find_candidate_pairs(families, lit(False), ratio, sizes).union(
        families.select("family", "family")
    )

    def order_pair_ids(
        left: np.ndarray, right: np.ndarray, similarity: np.ndarray
    ) -> tuple:
        return np.minimum(left, right), np.maximum(left, right), similarity

    matches = _compare(
        _build_tiles(pairs, families, sizes),
        ratio,
        order_pair_ids,
        "left_id long, right_id long, jaccard double",
    )
    return matches.union(duplicate_edges.select("dst", "src", lit(1.0)))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, per ``jaccard_components`` component, preserving all columns."""
    canonical_ids = (
        jaccard_components(docs, width, threshold)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    (rank_col,) = unused_column_names(docs, "place")
    deduplicated = top_n(
        docs.join(canonical_ids, "doc_id", "left_semi"),
        ["doc_id"],
        [desc("text")],
        1,
        rank_col,
    )
    return deduplicated.select(*columns_except(docs, ()))
