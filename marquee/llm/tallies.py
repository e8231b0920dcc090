"""Count keys across all blocks of a corpus and return the global frequencies of each block's keys.

A key packs a bucket ID in its high bits and a 32-bit code in its low bits. Each block emits one packed row of counts
per bucket and receives a matching row of frequency levels. When the number of buckets exceeds the fan-out limit
``fan``, counts go through a tree aggregation in which each intermediate task merges a group of blocks for a range of
buckets. This keeps rows densely packed and limits each task's fan-in to a small multiple of ``fan``, regardless of
corpus size or key skew. Intermediate aggregation does not affect the results.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from marquee.llm.text import to_binary_array, flatten

COUNTS_SCHEMA = "block long, bucket long, codes binary, counts binary"

# Counts are quantized to log-scale frequency levels. Level 0 is a count of one.
LEVELS_PER_DOUBLING = 4

_LEVELS_SCHEMA = "block long, bucket long, codes binary, levels binary"
_MAX_COUNT = 2**32 - 1


def initial_bucket_span(n_buckets: int, fan: int) -> int:
    """Return the number of buckets each row must cover so that a block emits at most ``fan`` rows."""
    if fan < 2:
        raise ValueError("fan must be at least 2")
    return (
        1 if n_buckets <= fan else fan * initial_bucket_span(ceil(n_buckets / fan), fan)
    )


def _code_dtype(span: int) -> np.dtype:
    return np.dtype(np.uint32 if span == 1 else np.int64)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values, offsets).cast(pa.binary())


def _encode_keys(keys: np.ndarray, offsets: np.ndarray, span: int) -> pa.Array:
    return _pack_binary((keys % (span << 32)).astype(_code_dtype(span)), offsets)


def _decode_keys(table: pa.Table, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the packed keys into a flat array and per-row offsets."""
    data, offsets = flatten(table["codes"].combine_chunks())
    offsets = offsets // _code_dtype(span).itemsize
    return (
        np.repeat(table["bucket"].to_numpy() * (span << 32), np.diff(offsets))
        + data.view(_code_dtype(span)),
        offsets,
    )


def _totals(
    keys: np.ndarray, counts_table: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, their summed counts, and each input key's index into the unique keys."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        np.bincount(
            inverse, flatten(counts_table["counts"].combine_chunks())[0].view(np.uint32)
        ),
        inverse,
    )


def pack_counts(
    block_id: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack keys (sorted ascending) and their counts into a ``COUNTS_SCHEMA`` table, one row per ``span`` buckets."""
    range_ids = keys // (span << 32)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(starts), block_id),
            "bucket": range_ids[starts],
            "codes": _encode_keys(keys, offsets, span),
            "counts": _pack_binary(
                np.minimum(counts, _MAX_COUNT).astype(np.uint32), offsets
            ),
        }
    )


def lookup_frequency_levels(
    keys: np.ndarray, levels_table: pa.Table, span: int
) -> np.ndarray:
    """Look up each key's frequency level in its block's ``levels_table``, defaulting to 0."""
    if not levels_table.num_rows:
        return np.zeros(len(keys), np.int16)
    known_keys, _ = _decode_keys(levels_table, span)
    key_idx = (
        pc.index_in(keys, pa.array(known_keys)).fill_null(len(known_keys)).to_numpy()
    )
    return np.append(flatten(levels_table["levels"].combine_chunks())[0], 0).astype(
        np.int16
    )[key_idx]


def _build_levels_table(
    counts_table: pa.Table,
    keys: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    span: int,
) -> pa.Table:
    """For each row of ``counts_table``, pack the keys with a global count above one and their frequency levels."""
    shared_idx = np.flatnonzero(levels)
    offsets = np.searchsorted(shared_idx, offsets)
    packed = {
        "codes": _encode_keys(keys[shared_idx], offsets, span),
        "levels": _pack_binary(levels[shared_idx].astype(np.uint8), offsets),
    }
    return pa.table(
        {"block": counts_table["block"], "bucket": counts_table["bucket"], **packed}
    )


def _compute_bucket_levels(counts_table: pa.Table) -> pa.Table:
    keys, offsets = _decode_keys(counts_table, 1)
    _, totals, inverse = _totals(keys.astype(np.uint32), counts_table)
    return _build_levels_table(
        counts_table,
        keys,
        offsets,
        np.rint(np.log2(totals) * LEVELS_PER_DOUBLING)[inverse],
        1,
    )


def compute_frequency_levels(
    counts_df: DataFrame, n_buckets: int, span: int, fan: int
) -> DataFrame:
    """Return one row of global frequency levels per row of ``counts_df``, for use with ``lookup_frequency_levels``.

    Each block's rows together cover ``n_buckets`` buckets.
    """
    if span == 1:
        return counts_df.groupBy("bucket").applyInArrow(
            _compute_bucket_levels, _LEVELS_SCHEMA
        )
    next_span = span // fan

    def merge_counts(counts_table: pa.Table) -> pa.Table:
        unique_keys, totals, _ = _totals(
            _decode_keys(counts_table, span)[0], counts_table
        )
        return pack_counts(
            counts_table["team"][0].as_py(), unique_keys, totals, next_span
        )

    def propagate_levels(counts_table: pa.Table, levels_table: pa.Table) -> pa.Table:
        keys, offsets = _decode_keys(counts_table, span)
        return _build_levels_table(
            counts_table,
            keys,
            offsets,
            lookup_frequency_levels(keys, levels_table, next_span),
            span,
        )

    # Group as many blocks as there are rows per block, so each merge task holds about as many keys as one block.
    grouped_counts = counts_df.withColumn(
        "team", floor(col("block") / ceil(n_buckets / span))
    ).groupBy("team", "bucket")
    parent_levels_df = compute_frequency_levels(
        grouped_counts.applyInArrow(merge_counts, COUNTS_SCHEMA), span, next_span, fan
    )
    grouped_levels = parent_levels_df.withColumn(
        "relay", floor(col("bucket") / fan)
    ).groupBy("block", "relay")
    return grouped_counts.cogroup(grouped_levels).applyInArrow(
        propagate_levels, _LEVELS_SCHEMA
    )
