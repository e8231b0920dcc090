"""Two optimizations for set similarity joins (Wang, Qin, Lin, Zhang and Chang, 2017).

``probe_lists`` prunes index entries by position, and ``intersection_sizes`` computes a set's overlaps incrementally
from those of a similar set. Both run within a single task; ``jaccard_join`` distributes the work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from marquee.llm.text import lengths_to_offsets, owners

_COLUMN_BATCH_SIZE = 2048
_PAIRS_AT_ONCE = 2**18


class IndexEntries(NamedTuple):
    """Inverted index entries, each recording a shingle's earliest position among a family's sets of a given size.

    Sets with the same ``side`` do not need to be compared.
    """

    size: np.ndarray
    position: np.ndarray
    family: np.ndarray
    side: np.ndarray


class Family(NamedTuple):
    """Similar sets, delta-encoded as a core set plus the shingles each member adds (sign 1) or removes (sign -1)."""

    ids: np.ndarray
    sizes: np.ndarray
    core: np.ndarray
    shingles: np.ndarray
    members: np.ndarray
    signs: np.ndarray


def min_required_overlap(
    size: int | np.ndarray, other_size: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    """Return the minimum intersection size for sets of the given sizes to meet the Jaccard threshold."""
    return -(
        -(size + other_size)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _iter_range_batches(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (range index, offset within range) for all elements of ranges of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    for start in range(0, offsets[-1], _PAIRS_AT_ONCE):
        flat_idx = np.arange(start, min(start + _PAIRS_AT_ONCE, offsets[-1]))
        range_idx = np.searchsorted(offsets, flat_idx, "right") - 1
        yield range_idx, flat_idx - offsets[range_idx]


def _is_median_side(sides: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of entries on their posting list's median side, which is the majority side if one exists."""
    list_idx = owners(offsets)
    return (
        sides
        == sides[np.lexsort((sides, list_idx))][
            (offsets[list_idx] + offsets[list_idx + 1]) // 2
        ]
    )


def probe_lists(
    entries: IndexEntries, offsets: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate family pairs as (lower IDs, higher IDs).

    A pair is a candidate if it could meet the threshold when the posting list's shingle is its first common shingle.

    Posting lists are delimited by ``offsets``. Each is split into blocks of equal set size, sorted by position. The
    required overlap is fixed for a pair of blocks, so binary search finds the prefix of each with enough shingles
    remaining. Later entries are skipped, as are blocks whose set size is too small. Entries on a list's median side
    are placed in separate blocks that are never compared with each other.
    """
    keys = (
        owners(offsets) << 33
        | entries.size << 1
        | _is_median_side(entries.side, offsets)
    )
    order = np.lexsort((entries.position, keys))
    keys, starts, blocks = np.unique(
        keys[order], return_index=True, return_inverse=True
    )
    sizes = entries.size[order][starts]
    positions = blocks << 32 | entries.position[order]
    sides = entries.side[order]
    families, family_idx = np.unique(entries.family[order], return_inverse=True)

    def get_prefix_length(block: np.ndarray, min_overlap: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(
                positions, (block << 32) + sizes[block] - min_overlap, "right"
            )
            - starts[block]
        )

    min_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    first_candidate_block = np.searchsorted(keys, keys >> 33 << 33 | min_sizes << 1)
    for probe_block, block_offset in _iter_range_batches(
        np.arange(len(keys)) - first_candidate_block + 1
    ):
        index_block = probe_block - block_offset
        min_overlap = min_required_overlap(
            sizes[probe_block], sizes[index_block], threshold
        )
        n_rows = get_prefix_length(probe_block, min_overlap)
        n_cols = get_prefix_length(index_block, min_overlap)
        for pair, flat_idx in _iter_range_batches(
            np.where(keys[probe_block] & keys[index_block] & 1, 0, n_rows * n_cols)
        ):
            row, column = np.divmod(flat_idx, n_cols[pair])
            left = starts[probe_block[pair]] + row
            right = starts[index_block[pair]] + column
            is_candidate = (
                (left > right)
                & (sides[left] != sides[right])
                & (family_idx[left] != family_idx[right])
            )
            if is_candidate.any():
                left = family_idx[left[is_candidate]]
                right = family_idx[right[is_candidate]]
                low, high = np.divmod(
                    np.unique(np.minimum(left, right) << 32 | np.maximum(left, right)),
                    2**32,
                )
                yield families[low], families[high]


def make_family(
    ids: np.ndarray, sizes: np.ndarray, sets: Sequence[np.ndarray]
) -> Family:
    """Delta-encode ``sets`` as a ``Family``.

    The core contains the shingles found in a majority of members, so the deltas never exceed the sets in total size.
    """
    shingles = np.concatenate(sets)
    members = owners(lengths_to_offsets([*map(len, sets)]))
    unique_shingles, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    in_core = 2 * counts > len(sets)
    core = unique_shingles[in_core]
    is_added = ~in_core[inverse]
    is_missing = np.ones((len(sets), len(core)), bool)
    is_missing[members[~is_added], (np.cumsum(in_core) - 1)[inverse[~is_added]]] = False
    missing_member_idx, missing_core_idx = np.nonzero(is_missing)
    deltas = np.concatenate([shingles[is_added], core[missing_core_idx]])
    signs = np.repeat([1, -1], [np.count_nonzero(is_added), len(missing_core_idx)])
    order = np.argsort(deltas)
    return Family(
        ids,
        sizes,
        core,
        deltas[order],
        np.concatenate([members[is_added], missing_member_idx])[order],
        signs[order],
    )


def _overlap_corrections(family: Family, other_set: np.ndarray) -> np.ndarray:
    """Return each member's overlap with ``other_set`` minus the core's overlap with it."""
    in_other = np.searchsorted(other_set, family.shingles, "right") > np.searchsorted(
        other_set, family.shingles
    )
    return np.bincount(
        family.members[in_other], family.signs[in_other], len(family.ids)
    ).astype(np.int64)


def _sign_matrix(family: Family, columns: np.ndarray) -> np.ndarray:
    span = slice(
        np.searchsorted(family.shingles, columns[0]),
        np.searchsorted(family.shingles, columns[-1], "right"),
    )
    column_idx = np.searchsorted(columns, family.shingles[span])
    is_match = columns[column_idx] == family.shingles[span]
    matrix = np.zeros((len(family.ids), len(columns)), np.float32)
    matrix[family.members[span][is_match], column_idx[is_match]] = family.signs[span][
        is_match
    ]
    return matrix


def intersection_sizes(left: Family, right: Family) -> np.ndarray:
    """Compute the exact intersection size for every pair of distinct members, one from each family.

    Only the cores are intersected in full. Applying the right members' deltas gives their overlaps with the left core,
    and applying each left member's deltas to those gives the pairwise overlaps.
    """
    core_overlaps = len(
        np.intersect1d(left.core, right.core, assume_unique=True)
    ) + _overlap_corrections(right, left.core)
    overlaps = core_overlaps + _overlap_corrections(left, right.core)[:, None]
    if left is right:
        shared_deltas = np.unique(
            left.shingles[1:][left.shingles[1:] == left.shingles[:-1]]
        )
    else:
        shared_deltas = np.intersect1d(left.shingles, right.shingles)
    for start in range(0, len(shared_deltas), _COLUMN_BATCH_SIZE):
        columns = shared_deltas[start : start + _COLUMN_BATCH_SIZE]
        overlaps += (
            _sign_matrix(left, columns) @ _sign_matrix(right, columns).T
        ).astype(np.int64)
    return overlaps


def find_similar_members(
    left: Family, right: Family, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left indices, right indices and Jaccard similarities of all member pairs that meet the threshold.

    When a family is compared with itself, each pair is returned once.
    """
    overlaps = intersection_sizes(left, right)
    is_similar = overlaps >= min_required_overlap(
        left.sizes[:, None], right.sizes, threshold
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if left is right else is_similar
    )
    overlaps = overlaps[left_idx, right_idx]
    return (
        left_idx,
        right_idx,
        overlaps / (left.sizes[left_idx] + right.sizes[right_idx] - overlaps),
    )
