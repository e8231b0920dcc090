"""Locality-sensitive hashing on the E8 lattice (Jégou, Amsaleg, Schmid and Gros, 2008).

For each hash table, a unit vector is randomly projected onto two 8-dimensional blocks, and each block is decoded
to its nearest E8 point. The two points identify the vector's home cell. Multi-probe lookup also checks the closest
neighbouring cells, each offset from the home cell by one of the lattice's 240 shortest vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from math import ceil, log, pi, sqrt
from typing import NamedTuple

import numpy as np

_BLOCKS = 2
_SCALES = 0.4 * 1.1 ** np.arange(24)
# Shuffling one probe to its cell costs about as much as filtering out this many false candidates.
_FALSE_CANDIDATES_PER_PROBE = 32
_TRIAL_TABLES = 4096
_DECODE_BATCH_SIZE = 4096

SKETCH_WORDS = 3
# With a quantization step of four times the distance between two vectors, each bit differs with probability 0.2. The
# Hamming distance over 192 bits then exceeds the tolerance for one pair in a thousand.
_STRIPE_WIDTH, SKETCH_TOLERANCE = 4, 56

# The lattice's shortest vectors: two coordinates of +/-1, or eight of +/-0.5 with an even number of minus signs.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if root.count(-0.5) % 2 == 0]
)


class HashingConfig(NamedTuple):
    """LSH parameters. A larger ``scale`` gives finer cells, and ``probes`` includes the home cell."""

    scale: float
    tables: int
    probes: int
    seed: int


def _nearest_even_point(points: np.ndarray) -> np.ndarray:
    """Round to the nearest even-sum integer point, rounding the largest-error coordinate the other way if needed."""
    rounded = np.rint(points)
    error = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(error[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        error[odd_rows, max_error_cols] >= 0, 1, -1
    )
    return rounded


def nearest_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row, choosing between the integer and half-integer candidates."""
    integer = _nearest_even_point(points)
    half_integer = _nearest_even_point(points - 0.5) + 0.5
    integer_is_closer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(integer_is_closer[:, None], integer, half_integer)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, rescaling first to avoid overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    """Round to fixed point so that dot products are exact and cells are deterministic across machines and batches."""
    return np.ldexp(np.rint(np.ldexp(values, bits)), -bits)


def probe_cell_ids(unit_vecs: np.ndarray, config: HashingConfig) -> np.ndarray:
    """Return 64-bit cell IDs with shape (vectors, tables, probes). The first probe is the home cell."""
    rng = np.random.default_rng([config.seed, unit_vecs.shape[1]])
    output_dim = config.tables * _BLOCKS * 8
    projection = _quantize(
        rng.standard_normal((unit_vecs.shape[1], output_dim)) * config.scale, 12
    )
    shift = _quantize(rng.uniform(0, 2, output_dim), 12)
    weights = rng.integers(-(2**63), 2**63, (_BLOCKS, 8))
    table_salts = rng.integers(-(2**63), 2**63, config.tables)
    # IDs are linear in the doubled coordinates, so a neighbour's ID is the home cell's ID plus a per-root offset.
    root_offsets = (weights @ (2 * E8_ROOTS).astype(np.int64).T).ravel()

    def hash_batch(batch: np.ndarray) -> np.ndarray:
        points = _quantize(_quantize(batch, 20) @ projection + shift, 20).reshape(-1, 8)
        decoded = nearest_point(points)
        home_ids = (2 * decoded).astype(np.int64).reshape(
            len(batch), config.tables, -1
        ) @ weights.ravel() + table_salts
        root_scores = ((points - decoded) @ E8_ROOTS.T).reshape(home_ids.size, -1)
        probe_ids = [home_ids]
        for _ in range(config.probes - 1):
            nearest = root_scores.argmax(axis=1)
            root_scores[np.arange(home_ids.size), nearest] = -np.inf
            probe_ids.append(home_ids + root_offsets[nearest].reshape(home_ids.shape))
        return np.stack(probe_ids, axis=-1)

    batch_size = max(1, _DECODE_BATCH_SIZE // config.tables)
    return np.concatenate(
        [
            hash_batch(unit_vecs[i : i + batch_size])
            for i in range(0, len(unit_vecs), batch_size)
        ]
    )


def compute_sketches(unit_vecs: np.ndarray, threshold: float, seed: int) -> np.ndarray:
    """Compute bit sketches. At cosine similarity ``threshold``, they rarely differ by over ``SKETCH_TOLERANCE`` bits.

    Each bit is the parity of a quantized random projection (Boufounos, 2012). Unlike with sign bits, the mismatch rate
    depends only on distance, so the sketch also distinguishes vectors concentrated in a narrow cone.
    """
    rng = np.random.default_rng([seed, unit_vecs.shape[1], 1])
    n_bits = 64 * SKETCH_WORDS
    bin_width = _STRIPE_WIDTH * max(sqrt(2 - 2 * threshold), 0.01)
    projection = _quantize(
        rng.standard_normal((unit_vecs.shape[1], n_bits)) / bin_width, 12
    )
    bins = np.floor(
        _quantize(unit_vecs, 20) @ projection + _quantize(rng.uniform(0, 2, n_bits), 12)
    )
    return np.packbits(bins % 2 == 1, axis=1).view(np.uint64)


def plan_hashing(
    n_vectors: int,
    threshold: float,
    recall: float,
    probes: int,
    seed: int,
    cosines: Sequence[float] = (),
) -> HashingConfig:
    """Choose the lowest-cost scale and table count, given the ``cosines`` of unrelated pairs (0 by default).

    The collision probability of two vectors in a random table depends only on their distance. It is estimated for a
    pair exactly at ``threshold``, and the table count is set so that such a pair is found with probability ``recall``.
    Finer cells need more tables but yield fewer false candidates, whose collision probability decays with distance
    raised to the table's dimensionality.
    """
    counts, edges = np.histogram(cosines if len(cosines) else [0.0], 400, (-1, 1))
    fractions = counts / counts.sum()
    squared_distances = 2 - edges[1:] - edges[:-1]
    pair = np.array([[1, 0], [threshold, sqrt(1 - threshold**2)]])
    plans = []
    for scale in _SCALES * min(0.32 / sqrt(2.001 - 2 * threshold), 1):
        left_ids, right_ids = probe_cell_ids(
            pair, HashingConfig(scale, _TRIAL_TABLES, probes, seed)
        )
        collisions = np.count_nonzero(
            ((left_ids == right_ids[:, :1]) | (right_ids == left_ids[:, :1])).any(
                axis=1
            )
        )
        if plans and collisions < 64:
            # Too few collisions for a reliable estimate, and this scale would need hundreds of tables.
            break
        tables = ceil(
            log(1 - recall) / log(1 - (collisions - sqrt(collisions)) / _TRIAL_TABLES)
        )
        false_candidates = (
            n_vectors
            * fractions
            @ (1 + 2 * pi * scale**2 * squared_distances) ** (-4 * _BLOCKS)
        )
        plans.append(
            (
                tables * (_FALSE_CANDIDATES_PER_PROBE + false_candidates),
                HashingConfig(float(scale), tables, probes, seed),
            )
        )
        if false_candidates < 1:
            break
    return min(plans)[1]
