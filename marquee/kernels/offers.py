"""Item-based candidate generation for the users in one tile, using the neighbour lists of their movies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.functions.scores import SCALE
from marquee.kernels.arrays import (
    factorize,
    rank_within_groups,
    iter_group_slices,
    concat_ranges,
)
from marquee.kernels.sparse import top_k_indices

SEEDED_CANDIDATES_SCHEMA = (
    "user_id bigint, movie_id bigint, score double, seed_id bigint"
)

_CANDIDATE_BATCH_SIZE = 2**15


def _argmax_per_group(
    groups: np.ndarray, n_groups: int, scores: np.ndarray
) -> np.ndarray:
    """Return the index of the highest rounded score in each group, breaking ties by first occurrence."""
    rounded = np.floor(scores * SCALE + 0.5)
    maxima = np.full(n_groups, -np.inf)
    argmax = np.full(n_groups, len(scores))
    np.maximum.at(maxima, groups, rounded)
    tied_idx = np.flatnonzero(rounded == maxima[groups])
    np.minimum.at(argmax, groups[tied_idx], tied_idx)
    return argmax


def combine_offers(
    history: pa.Table, neighbour_lists: pa.Table, summed: bool
) -> pa.Table:
    """Score each user's unseen candidates by the sum (if ``summed``) or maximum of ``weight`` times similarity.

    Results are limited to the top ``depth`` only for users whose entire history is in this tile (``whole``).
    ``neighbour_lists`` contains the ``neighbours`` and ``similarities`` of each ``seed_id``.
    """
    history = history.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    users, movies, weights, is_complete = (
        history[name].to_numpy() for name in ("user_id", "movie_id", "weight", "whole")
    )
    neighbours, similarities = (
        pc.list_flatten(neighbour_lists[name]).to_numpy()
        for name in ("neighbours", "similarities")
    )
    sizes = np.append(pc.list_value_length(neighbour_lists["neighbours"]).to_numpy(), 0)
    list_idx = (
        pc.index_in(history["movie_id"], neighbour_lists["seed_id"])
        .fill_null(len(neighbour_lists))
        .to_numpy()
    )
    starts = (np.cumsum(sizes) - sizes)[list_idx]
    sizes = np.where(np.isnan(weights), 0, sizes[list_idx])
    user_ids, user_starts, user_idx = np.unique(
        users, return_index=True, return_inverse=True
    )

    results = []
    depths = history["depth"].to_numpy()[user_starts]
    for batch in iter_group_slices(
        (np.cumsum(np.bincount(user_idx, sizes + 1)) // _CANDIDATE_BATCH_SIZE)[user_idx]
    ):
        entries = concat_ranges(starts[batch], sizes[batch])
        seeds = np.repeat(np.arange(batch.start, batch.stop), sizes[batch])
        if not len(entries):
            continue
        neighbour_ids = neighbours[entries]
        contributions = similarities[entries] * weights[seeds]
        user_offset = user_idx[batch.start]
        n_movies, movie_codes = factorize(
            np.concatenate([neighbour_ids, movies[batch]])
        )
        # Codes are assigned in order of first occurrence, so candidate pairs precede history-only pairs.
        _, pair_codes = factorize(
            np.concatenate([user_idx[seeds], user_idx[batch]]) * n_movies + movie_codes
        )
        pair_codes, seen_codes = np.split(pair_codes, [len(entries)])
        n_pairs = pair_codes.max() + 1
        max_idx = _argmax_per_group(pair_codes, n_pairs, contributions)
        scores = (
            np.bincount(pair_codes, contributions) if summed else contributions[max_idx]
        )
        max_idx, scores = (
            np.delete(column, seen_codes[seen_codes < n_pairs])
            for column in (max_idx, scores)
        )
        pair_users = user_idx[seeds[max_idx]]
        candidates = neighbour_ids[max_idx]
        mask = ~is_complete[user_starts[pair_users]]
        top_k = top_k_indices(
            pair_users - user_offset,
            candidates,
            scores,
            depths[pair_users].max(initial=1),
        )
        mask[
            top_k[rank_within_groups(pair_users[top_k]) < depths[pair_users[top_k]]]
        ] = True
        results.append(
            (
                user_ids[pair_users[mask]],
                candidates[mask],
                scores[mask],
                movies[seeds[max_idx[mask]]],
            )
        )
    return pa.table(
        dict(
            zip(
                ("user_id", "movie_id", "score", "seed_id"),
                map(np.concatenate, zip(*results)),
            )
        )
    )
