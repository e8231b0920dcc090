"""The two steps of an NN-Descent iteration: scoring pairs within candidate pools and updating neighbour lists."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.functions.scores import TIE_MARGIN
from marquee.kernels.arrays import factorize, rank_within_groups, concat_ranges, unnest
from marquee.kernels.effort import SearchMetrics
from marquee.kernels.sparse import top_k_indices, sparse_products

DotProductFn = Callable[[pa.ChunkedArray, np.ndarray, np.ndarray], np.ndarray]

CANDIDATES_SCHEMA = (
    "id bigint, targets array<bigint>, scores array<double>, followed array<boolean>"
)
NEIGHBOUR_LISTS_SCHEMA = f"{CANDIDATES_SCHEMA}, hops array<bigint>"


def _build_list_columns(
    row_idx: np.ndarray, n_rows: int, **columns: np.ndarray
) -> dict[str, pa.ListArray]:
    offsets = np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32)
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def compare_pools(
    pools: pa.Table,
    vectors: pa.Table,
    width: int,
    effort: SearchMetrics,
    products: DotProductFn = sparse_products,
) -> pa.Table:
    """Score each pool's ``visitors`` against its ``members`` and return the top ``width`` candidates per row.

    Each distinct pair is scored once and considered in both directions. ``vectors`` must contain every row the pools
    reference, with its ``packed`` vector, score threshold (``floor``) and whether it is ``eligible`` as a candidate.
    """
    # Sort by descending packed size so that the second vector of each pair is the shorter one.
    vectors = vectors.take(
        np.lexsort(
            (vectors["id"].to_numpy(), -pc.binary_length(vectors["packed"]).to_numpy())
        )
    )
    ids, thresholds, eligible = (
        vectors[name].to_numpy() for name in ("id", "floor", "eligible")
    )
    (visitor_pools, visitors), (member_pools, members) = unnest(
        pools, "visitors"
    ), unnest(pools, "members")
    visitors, members = (
        pc.index_in(keys, vectors["id"]).to_numpy().astype(np.int64)
        for keys in (visitors, members)
    )
    pool_sizes = np.bincount(member_pools, minlength=pools.num_rows)
    left = np.repeat(visitors, pool_sizes[visitor_pools])
    right = members[
        concat_ranges(
            (np.cumsum(pool_sizes) - pool_sizes)[visitor_pools],
            pool_sizes[visitor_pools],
        )
    ]
    pairs = np.sort(
        ((np.minimum(left, right) << 32) + np.maximum(left, right))[left != right]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    longer, shorter = pairs >> 32, pairs & (2**32 - 1)
    scores = products(vectors["packed"], longer, shorter)
    effort.add_tile(len(pairs))

    def filter_pairs(
        sources: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        valid_idx = np.flatnonzero(
            (scores > thresholds[sources] - TIE_MARGIN) & eligible[targets]
        )
        return sources[valid_idx], ids[targets[valid_idx]], scores[valid_idx]

    sources, targets, scores = map(
        np.concatenate,
        zip(filter_pairs(longer, shorter), filter_pairs(shorter, longer)),
    )
    top_k = top_k_indices(sources, targets, scores, width)
    followed = np.zeros(len(top_k), bool)
    cols = _build_list_columns(
        sources[top_k],
        len(ids),
        targets=targets[top_k],
        scores=scores[top_k],
        followed=followed,
    )
    return pa.table({"id": ids, **cols}).filter(
        np.bincount(sources, minlength=len(ids)) > 0
    )


def merge_candidates(rows: pa.Table, width: int, hops: int) -> pa.Table:
    """Merge candidate lists, keeping the top ``width`` distinct targets per id.

    The top ``hops`` targets not yet ``followed`` are selected for expansion in the next iteration.
    """
    (row_idx, targets), (_, scores), (_, followed) = (
        unnest(rows, name) for name in ("targets", "scores", "followed")
    )
    ids, sources = np.unique(rows["id"].to_numpy(), return_inverse=True)
    sources, (n_targets, target_codes) = sources[row_idx], factorize(targets)
    pairs = sources * n_targets + target_codes
    order = np.argsort(2 * pairs + ~followed)
    distinct_idx = order[np.diff(pairs[order], prepend=-1) != 0]
    top_k = distinct_idx[
        top_k_indices(
            sources[distinct_idx], targets[distinct_idx], scores[distinct_idx], width
        )
    ]

    sources = sources[top_k]
    targets = targets[top_k]
    followed = followed[top_k]
    hop_idx = np.flatnonzero(~followed)
    hop_idx = hop_idx[rank_within_groups(sources[hop_idx]) < hops]
    followed[hop_idx] = True
    cols = _build_list_columns(
        sources, len(ids), targets=targets, scores=scores[top_k], followed=followed
    )
    return pa.table(
        {
            "id": ids,
            **cols,
            **_build_list_columns(sources[hop_idx], len(ids), hops=targets[hop_idx]),
        }
    )
