"""Array utilities and conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

Rows = pa.Table | pa.RecordBatch


def _list_column(rows: Rows, name: str) -> pa.ListArray:
    column = rows[name]
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unnest(rows: Rows, name: str) -> list[np.ndarray]:
    """Flatten a list column into parent row indices followed by the values, or by one array per struct field."""
    lists = _list_column(rows, name)
    elements = lists.flatten()
    fields = elements.flatten() if isinstance(elements, pa.StructArray) else [elements]
    return [
        array.to_numpy(zero_copy_only=False)
        for array in (lists.value_parent_indices(), *fields)
    ]


def to_matrix(rows: Rows) -> np.ndarray:
    """Convert the ``vector`` column to a matrix. All vectors must have the same length."""
    return _list_column(rows, "vector").flatten().to_numpy().reshape(rows.num_rows, -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. Keys must be sorted in ascending order."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def iter_group_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with identical keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return starmap(slice, pairwise(np.flatnonzero(is_boundary).tolist()))


def factorize(values: np.ndarray) -> tuple[int, np.ndarray]:
    """Dictionary-encode values without sorting, returning the distinct count and each element's zero-based code."""
    encoded = pa.array(values).dictionary_encode()
    return len(encoded.dictionary), encoded.indices.to_numpy().astype(np.int64)


def deterministic_noise(ids: np.ndarray, width: int) -> np.ndarray:
    """Generate ``width`` pseudorandom values in [-1, 1] per id, seeded by the id. Uses the SplitMix64 constants."""
    bits = (
        ids.view(np.uint64)[:, None] * width + np.arange(1, width + 1, dtype=np.uint64)
    ) * 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits.view(np.int64) / 2.0**63
