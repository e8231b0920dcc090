"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the size of the largest component. Each node's edges are aggregated and
then joined back, so the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from marquee.operators.joins import skew_join
from marquee.runtime import checkpoint

_CONTRACTION_BATCH_COUNT = 64


def find_local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each id to the smallest id in its component."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[find_local_roots(indices[: len(left)], indices[len(left) :], len(ids))]
    return ids[ids != roots], roots[ids != roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _CONTRACTION_BATCH_COUNT)):
        edges = pa.Table.from_batches(chunk)
        yield pa.record_batch(
            list(spanning_edges(edges["src"].to_numpy(), edges["dst"].to_numpy())),
            ["src", "dst"],
        )


def _contract_and_materialize(edges: DataFrame) -> DataFrame:
    """Contract edges within each partition and checkpoint them, directed from the larger node to the smaller."""
    return checkpoint(
        edges.distinct().mapInArrow(_contract_edges, "src long, dst long")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return skew_join(
        edges, edges.groupBy("src").agg(F.min("dst").alias("lowest")), ["src"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    neighbours = _with_min_neighbour(edges.union(edges.select("dst", "src"))).where(
        col("dst") > col("src")
    )
    return neighbours.select(
        col("dst").alias("src"), least("src", "lowest").alias("dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    new_src = when(col("dst") == col("lowest"), col("src")).otherwise(col("dst"))
    return _with_min_neighbour(edges).select(
        new_src.alias("src"), col("lowest").alias("dst")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and every root points only to itself."""
    roots = (
        edges.union(edges.select("dst", "dst"))
        .groupBy("src")
        .agg((F.min("dst") < F.max("dst")).alias("several"))
    )
    return roots.where("several").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component_id`` (the smallest connected node) for ``src``/``dst`` edges.

    The smallest node of each component is omitted from the output.
    """
    edges = _contract_and_materialize(
        edges.select(col("src").cast("long"), col("dst").cast("long")).where(
            "src <> dst"
        )
    )
    while not _is_star_forest(edges):
        edges = _contract_and_materialize(_small_star(_large_star(edges)))
    return edges.distinct().toDF("node", "component_id")
