"""Locality-sensitive hashing (LSH) keys that tend to sort similar vectors together. Each table has its own hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import deterministic_noise, to_matrix, unnest

Hasher = Callable[[pa.RecordBatch, int], Iterator[np.ndarray]]

_DRAWS_PER_KEY = 4
_DIRECTIONS = 32


def sampled_features(batch: pa.RecordBatch, n_hashes: int) -> Iterator[np.ndarray]:
    """Yield weighted MinHash values. Each hash samples one of a row's ``features`` in proportion to its squared weight.

    A feature uses the same random value in all rows, so the collision probability approximates the rows' overlap.
    """
    row_idx, features, weights = unnest(batch, "features")
    starts = np.flatnonzero(np.diff(row_idx, prepend=-1))
    distinct, codes = np.unique(features, return_inverse=True)
    for seed in range(n_hashes):
        hashes = (
            -np.log((deterministic_noise(distinct * n_hashes + seed, 1)[:, 0] + 1) / 2)[
                codes
            ]
            / weights**2
        )
        min_idx = np.flatnonzero(hashes == np.minimum.reduceat(hashes, starts)[row_idx])
        samples = np.empty(batch.num_rows, np.int64)
        samples[row_idx[min_idx]] = features[min_idx]
        yield samples


def nearest_directions(batch: pa.RecordBatch, n_hashes: int) -> Iterator[np.ndarray]:
    """Yield random projection hashes: the index of the signed random direction closest to each ``vector``."""
    vectors = to_matrix(batch)
    for seed in range(n_hashes):
        directions = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], _DIRECTIONS)
        )
        projections = vectors @ (directions / np.linalg.norm(directions, axis=0))
        yield np.hstack([projections, -projections]).argmax(axis=1)


def sort_keys(
    batches: Iterator[pa.RecordBatch], hasher: Hasher, tables: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``id``, ``table``, ``key`` and ``eligible`` per row and hash table. Only identical vectors share a key."""
    for batch in batches:
        hashes, fingerprints = (
            hasher(batch, tables * _DRAWS_PER_KEY),
            batch["fingerprint"].to_numpy(),
        )
        for table in range(tables):
            parts = np.column_stack(
                [*(next(hashes) for _ in range(_DRAWS_PER_KEY)), fingerprints]
            )
            keys = pa.Array.from_buffers(
                pa.binary(parts[0].nbytes), len(parts), [None, pa.py_buffer(parts)]
            )
            columns = [
                batch["id"],
                np.full(len(parts), table, np.int32),
                keys.cast(pa.binary()),
                batch["eligible"],
            ]
            yield pa.record_batch(columns, ["id", "table", "key", "eligible"])
