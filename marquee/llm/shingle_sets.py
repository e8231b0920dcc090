"""Build each document's set of word shingles, ordered by corpus-wide document frequency.

Texts are hash-partitioned into blocks of a few megabytes. The ``tallies`` module aggregates the per-block counts to
identify shingles shared with other documents. A shingle that occurs only once cannot be in any intersection, so most
documents are ruled out as match candidates here and need no further shuffling.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from marquee.llm.frames import sanitize_text
from marquee.llm.tallies import (
    LEVELS_PER_DOUBLING,
    COUNTS_SCHEMA,
    compute_frequency_levels,
    initial_bucket_span,
    lookup_frequency_levels,
    pack_counts,
)
from marquee.llm.text import lengths_to_offsets, shingle_hashes, word_hashes
from marquee.runtime import part_count

_BYTES_PER_ROW = 64
_MARKERS = 8

_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "markers": pa.list_(pa.int64()),
        "oddness": pa.int64(),
    }
)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the block's unique document IDs and their shingle sets as sorted hash arrays."""
    order = pc.sort_indices(
        block, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    doc_ids, first_idx = np.unique(block["doc_id"].to_numpy()[order], return_index=True)
    texts = pc.ascii_lower(block["text"].take(order[first_idx]).combine_chunks())
    hashes, offsets = shingle_hashes(*word_hashes(texts), width)
    return doc_ids, [
        _distinct(hashes[start:end].view(np.int64)) for start, end in pairwise(offsets)
    ]


def _counter_keys(sets: list[np.ndarray], n_buckets: int) -> np.ndarray:
    """Build a counter key for each shingle from a bucket ID and a 32-bit hash code.

    Colliding shingles share a counter. This can inflate their frequency, which affects performance but not correctness.
    """
    hashes = np.concatenate(sets).view(np.uint64)
    bucket_ids = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return (bucket_ids << np.uint64(32) | hashes & np.uint64(2**32 - 1)).view(np.int64)


def _summarize_set(shingles: np.ndarray, levels: np.ndarray) -> dict:
    """Compute the summary fields for a candidate set.

    Typical shingles have a frequency close to the median of the set's shared shingles, which excludes both
    document-specific edits and common phrases. Near-duplicates have almost the same typical shingles, and the one with
    the lowest ``oddness`` is closest to the original document.
    """
    shared = shingles[levels > 0]
    levels = levels[levels > 0]
    order = np.argsort(levels, kind="stable")
    typical = shared[
        np.abs(levels - levels[order[len(order) // 2]]) <= LEVELS_PER_DOUBLING
    ]
    return {
        "digest": xxhash.xxh3_128_digest(shingles),
        "shared": shared[order].tobytes(),
        "markers": typical[:_MARKERS].tolist(),
        "oddness": len(shingles) - 2 * len(typical),
    }


def _build_ordered_sets_table(
    doc_ids: np.ndarray,
    sets: list[np.ndarray],
    shingle_levels: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    levels_per_set = np.split(
        shingle_levels, lengths_to_offsets([*map(len, sets)])[1:-1]
    )
    rows = []
    for doc_id, shingles, levels in zip(
        doc_ids.tolist(), sets, levels_per_set, strict=True
    ):
        is_candidate = np.count_nonzero(levels) * threshold.denominator >= max(
            len(shingles) * threshold.numerator, 1
        )
        rows.append(
            {
                "doc_id": doc_id,
                "size": len(shingles),
                **(_summarize_set(shingles, levels) if is_candidate else {}),
            }
        )
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def build_ordered_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int, fan: int
) -> DataFrame:
    """Return each set's ``doc_id`` and ``size``, plus four columns that are null unless it could meet ``threshold``.

    ``digest`` is a hash of the full set. ``shared`` packs the 64-bit shingles also found in other documents, rarest
    first. ``markers`` holds a few shingles of near-median frequency, and ``oddness`` is an outlier score that is lowest
    at the centre of a near-duplicate cluster.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna()
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)).first()[0]
        or 0
    )
    n_blocks = part_count(
        docs.sparkSession, total_bytes, ceil(block_bytes / 4), block_bytes
    )
    n_buckets = ceil(n_blocks / 2)
    span = initial_bucket_span(n_buckets, fan)
    blocks_df = texts_df.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))

    def count_shingles(block: pa.Table) -> pa.Table:
        keys = _counter_keys(_build_shingle_sets(block, width)[1], n_buckets)
        return pack_counts(
            block["block"][0].as_py(), *np.unique(keys, return_counts=True), span
        )

    def order_by_frequency(block: pa.Table, levels_table: pa.Table) -> pa.Table:
        doc_ids, sets = _build_shingle_sets(block, width)
        return _build_ordered_sets_table(
            doc_ids,
            sets,
            lookup_frequency_levels(_counter_keys(sets, n_buckets), levels_table, span),
            threshold,
        )

    levels_df = compute_frequency_levels(
        blocks_df.groupBy("block").applyInArrow(count_shingles, COUNTS_SCHEMA),
        n_buckets,
        span,
        fan,
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(levels_df.groupBy("block"))
        .applyInArrow(order_by_frequency, from_arrow_schema(_SETS_SCHEMA))
    )
