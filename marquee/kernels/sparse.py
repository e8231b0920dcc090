"""Task-local operations on sparse rows: dot products of selected pairs and per-row top-k matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marquee.functions.scores import SCALE
from marquee.kernels.arrays import (
    factorize,
    rank_within_groups,
    iter_group_slices,
    concat_ranges,
)

_ENTRY_DTYPE = np.dtype([("column", "<i8"), ("weight", "<f8")])
_ROW_BATCH_SIZE = 64
_ENTRY_BATCH_SIZE = 2**15
_MATCHES_PER_PAGE = 2**14


def pack_features(features: pa.Array) -> pa.Array:
    """Serialize (feature, weight) lists to binary so that Spark copies them in bulk rather than element by element."""
    columns, weights = features.flatten().flatten()
    entries = np.empty(len(columns), _ENTRY_DTYPE)
    entries["column"], entries["weight"] = columns, weights
    list_offsets = features.offsets.to_numpy()
    byte_offsets = ((list_offsets - list_offsets[0]) * _ENTRY_DTYPE.itemsize).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(features),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(entries)],
    )


class SparseRows:
    """Zero-indexed sparse rows, built from their ``sizes`` and their entries in row-major order."""

    def __init__(
        self, sizes: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> None:
        self._sizes = sizes
        self._starts = np.cumsum(sizes) - sizes
        (num_columns, self._columns), self._weights = factorize(
            columns
        ), np.ascontiguousarray(weights)
        self._slots = np.zeros(num_columns, np.int64)

    @classmethod
    def unpack(cls, packed: pa.ChunkedArray) -> SparseRows:
        """Deserialize the output of ``pack_features``."""
        _, offsets, data = pa.concat_arrays(
            packed.cast(pa.large_binary()).chunks
        ).buffers()
        sizes = (
            np.diff(np.frombuffer(offsets, np.int64, len(packed) + 1))
            // _ENTRY_DTYPE.itemsize
        )
        entries = np.frombuffer(data, _ENTRY_DTYPE, sizes.sum())
        return cls(sizes, entries["column"], entries["weight"])

    def products(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dot product and the number of shared columns for each pair of rows.

        ``left`` must be sorted ascending and ``right`` must not refer to empty rows. Each batch of left rows is
        densified over only the columns it uses and probed with the right rows, so the cost of a pair is linear in the
        size of its right row.
        """
        scores = np.empty(len(left))
        shared = np.empty(len(left), np.int64)
        is_group_start = np.diff(left, prepend=-1) != 0
        unique_left = left[is_group_start]
        groups = np.cumsum(is_group_start) - 1
        right_sizes = self._sizes[right]
        for batch in iter_group_slices(
            groups // _ROW_BATCH_SIZE + np.cumsum(right_sizes) // _ENTRY_BATCH_SIZE
        ):
            rows = unique_left[groups[batch.start] : groups[batch.stop - 1] + 1]
            sizes = right_sizes[batch]
            build = concat_ranges(self._starts[rows], self._sizes[rows])
            columns = self._columns[build]
            width = len(build) + 1
            self._slots[columns] = np.arange(1, width)
            dense = np.zeros((len(rows), width))
            dense[
                np.repeat(np.arange(len(rows)), self._sizes[rows]), self._slots[columns]
            ] = self._weights[build]

            probe = concat_ranges(self._starts[right[batch]], sizes)
            cells = (
                np.repeat((groups[batch] - groups[batch.start]) * width, sizes)
                + self._slots[self._columns[probe]]
            )
            terms = dense.take(cells) * self._weights[probe]
            offsets = np.cumsum(sizes) - sizes
            scores[batch], shared[batch] = np.add.reduceat(
                terms, offsets
            ), np.add.reduceat(terms != 0, offsets)
            self._slots[columns] = 0
        return scores, shared


def sparse_products(
    packed: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot product of each given pair of ``pack_features`` rows. ``left`` must be sorted ascending."""
    return SparseRows.unpack(packed).products(left, right)[0]


def top_k_indices(
    query_rows: np.ndarray, targets: np.ndarray, scores: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of each query's top ``depth`` matches, sorted by query and rank. Query rows are zero-based."""
    quantized = np.floor(scores * SCALE + 0.5).astype(np.int64)
    sort_keys = (
        query_rows * (quantized.max(initial=0) - quantized.min(initial=0) + 1)
        - quantized
    )
    counts = np.bincount(query_rows)
    # A single-key sort is cheap. Run the full lexsort only on matches that beat or tie with the k-th best.
    cutoffs = np.sort(sort_keys)[
        np.cumsum(counts) - counts + np.minimum(counts, depth) - 1
    ]
    candidates = np.flatnonzero(sort_keys <= cutoffs[query_rows])
    candidates = candidates[np.lexsort((targets[candidates], sort_keys[candidates]))]
    return candidates[rank_within_groups(query_rows[candidates]) < depth]


class TopKLists:
    """Running top-k matches for each query, with the minimum scores (``floors``) that new matches must reach.

    Matches are stored in pages of a few queries each, because a merge uses ten times the memory of its input.
    """

    def __init__(self, floors: np.ndarray, depth: int) -> None:
        self.floors, self._depth = floors.copy(), depth
        self.owners_per_page = max(_MATCHES_PER_PAGE // depth, 1)
        self._pages: dict[int, list[np.ndarray]] = {}

    def offer(self, *matches: np.ndarray) -> None:
        """Merge previously unseen matches, given as ascending query rows, targets, cosines and any extra columns."""
        self._pages.setdefault(0, [column[:0].copy() for column in matches])
        page_starts = matches[0] - matches[0] % self.owners_per_page
        for page_slice in iter_group_slices(page_starts):
            page_start, incoming = int(page_starts[page_slice.start]), [
                column[page_slice] for column in matches
            ]
            columns = [
                np.concatenate(pair)
                for pair in zip(self._pages.get(page_start, ()), incoming)
            ] or incoming
            top_idx = top_k_indices(columns[0] - page_start, *columns[1:3], self._depth)
            query_rows, _, cosines, *_ = self._pages[page_start] = [
                column[top_idx] for column in columns
            ]
            is_kth = rank_within_groups(query_rows) == self._depth - 1
            self.floors[query_rows[is_kth]] = np.maximum(
                self.floors[query_rows[is_kth]], cosines[is_kth]
            )

    def drain(self) -> Iterator[list[np.ndarray]]:
        """Remove and yield the match columns one page at a time, sorted by query and rank."""
        return map(self._pages.pop, sorted(self._pages))
