"""Top-k inner product search between a block of queries and a block of targets. Ties are broken by lowest target id."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marquee.functions.scores import SCALE, TIE_MARGIN
from marquee.kernels.arrays import rank_within_groups, concat_ranges, to_matrix, unnest
from marquee.kernels.effort import NOOP_METRICS, SearchMetrics

MATCHES_SCHEMA = "id bigint, target bigint, score double"

_QUERY_BATCH_SIZE = 256
_DENSE_FEATURES = 256
_FIRST_BAND = 128
# Above this fraction of candidates in a row, scoring pair by pair is slower than scoring the full row at once.
_SCATTERED_SHARE = 0.1


def _round_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * SCALE + 0.5)


def _concat_to_table(batches: list[tuple[np.ndarray, ...]], *names: str) -> pa.Table:
    return pa.table([np.concatenate(column) for column in zip(*batches)], list(names))


def _top_k_matches(
    queries: pa.Table, target_ids: np.ndarray, score_fn: Callable[[slice], np.ndarray]
) -> pa.Table:
    """Return each query's top ``depth`` targets that meet its minimum score (``floor``) and are not ``excluded``.

    ``score_fn`` scores a slice of the queries against all targets. ``target_ids`` must be sorted ascending.
    """
    ids, depths, thresholds = (
        queries[name].to_numpy() for name in ("id", "depth", "floor")
    )
    excluded_rows, excluded = unnest(queries, "excluded")
    in_targets = np.isin(excluded, target_ids)
    excluded_rows = excluded_rows[in_targets]
    excluded = np.searchsorted(target_ids, excluded[in_targets])
    matches = []
    for start in range(0, len(ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = score_fn(batch)
        masked = slice(*np.searchsorted(excluded_rows, [batch.start, batch.stop]))
        scores[excluded_rows[masked] - start, excluded[masked]] = -np.inf
        # Sort only the scores that beat or could tie with the k-th best.
        kth = max(len(target_ids) - depths[batch].max(), 0)
        is_candidate = scores > thresholds[batch, None] - TIE_MARGIN
        overflow = np.flatnonzero(
            is_candidate.sum(axis=1, dtype=np.int32) > depths[batch]
        )
        row_scores = scores[overflow]
        is_candidate[overflow] &= (
            row_scores
            > np.partition(row_scores, kth, axis=1)[:, kth, None] - TIE_MARGIN
        )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(target_ids))
        order = np.lexsort((-_round_scores(scores[rows, columns]), rows))
        top_idx = order[rank_within_groups(rows) < depths[batch][rows]]
        rows, columns = rows[top_idx], columns[top_idx]
        matches.append((ids[batch][rows], target_ids[columns], scores[rows, columns]))
    return _concat_to_table(matches, "id", "target", "score")


def dense_matches(
    queries: pa.Table, targets: pa.Table, effort: SearchMetrics = NOOP_METRICS
) -> pa.Table:
    """Run a brute-force top-k search between two blocks of dense vectors."""
    effort.add_tile(queries.num_rows * targets.num_rows)
    targets = targets.sort_by("id")
    left = to_matrix(queries)
    right = to_matrix(targets).T
    return _top_k_matches(
        queries, targets["id"].to_numpy(), lambda batch: left[batch] @ right
    )


def _head_with_tail_norm(vectors: np.ndarray, head_dims: int) -> np.ndarray:
    """Replace the dimensions after ``head_dims`` with their norm. The resulting dot products are upper bounds."""
    return np.column_stack(
        [vectors[:, :head_dims], np.linalg.norm(vectors[:, head_dims:], axis=1)]
    )


def _pruned_dense_matches(queries: pa.Table, targets: pa.Table) -> tuple[pa.Table, int]:
    """Return the ``dense_matches`` result and the number of pairs scored, pruning by a partial dot product bound."""
    targets = targets.sort_by("id")
    thresholds = queries["floor"].to_numpy()[:, None] - TIE_MARGIN
    pair_counts = []
    left = to_matrix(queries)
    right = to_matrix(targets)
    left_heads, right_heads = (
        _head_with_tail_norm(side, left.shape[1] // 2) for side in (left, right)
    )

    def score_batch(batch: slice) -> np.ndarray:
        is_candidate = left_heads[batch] @ right_heads.T >= thresholds[batch]
        scores = np.full(is_candidate.shape, -np.inf)
        is_dense = is_candidate.mean(axis=1) > _SCATTERED_SHARE
        scores[is_dense], is_candidate[is_dense] = (
            left[batch][is_dense] @ right.T,
            False,
        )
        rows, columns = np.nonzero(is_candidate)
        scores[rows, columns] = np.einsum("ij,ij->i", left[batch][rows], right[columns])
        pair_counts.append(len(rows) + np.count_nonzero(is_dense) * len(right))
        return scores

    return _top_k_matches(queries, targets["id"].to_numpy(), score_batch), sum(
        pair_counts
    )


def bounded_matches(
    queries: pa.Table, targets: pa.Table, effort: SearchMetrics = NOOP_METRICS
) -> pa.Table:
    """Compute ``dense_matches`` with pruning, for targets with widely varying norms. Query ids must be unique.

    Targets are scanned in bands of descending norm. A query is pruned once the next band cannot reach its threshold.
    """
    queries, target_norms = queries.sort_by("id"), np.linalg.norm(
        to_matrix(targets), axis=1
    )
    ids, depths, thresholds = (
        queries[name].to_numpy().copy() for name in ("id", "depth", "floor")
    )
    query_norms = np.linalg.norm(to_matrix(queries), axis=1)
    norm_order = np.argsort(-target_norms, kind="stable")
    top_k, start, num_scored = [ids[:0], ids[:0], thresholds[:0]], 0, 0
    while start < len(norm_order):
        band = norm_order[start : start + max(start, _FIRST_BAND)]
        active = np.flatnonzero(
            query_norms * target_norms[band[0]] >= thresholds - TIE_MARGIN
        )
        if not len(active):
            break
        active_queries = (
            queries.drop_columns("floor")
            .take(active)
            .append_column("floor", [thresholds[active]])
        )
        matches, num_pairs = _pruned_dense_matches(active_queries, targets.take(band))
        query, target, score = (
            np.concatenate([old, new.to_numpy()])
            for old, new in zip(top_k, matches.columns)
        )
        order = np.lexsort((target, -_round_scores(score), query))
        rows = np.searchsorted(ids, query[order])
        slots_left = depths[rows] - 1 - rank_within_groups(rows)
        thresholds[rows[slots_left == 0]] = np.maximum(
            thresholds[rows[slots_left == 0]], score[order[slots_left == 0]]
        )
        top_k = [column[order[slots_left >= 0]] for column in (query, target, score)]
        start = start + len(band)
        num_scored = num_scored + num_pairs
    effort.add_tile(num_scored)
    return pa.table(top_k, ["id", "target", "score"])


def feature_matches(
    queries: pa.Table, targets: pa.Table, effort: SearchMetrics = NOOP_METRICS
) -> pa.Table:
    """Run a top-k search between two blocks of sparse (feature, weight) lists.

    The most frequent features are scored by dense matrix multiplication, and the rest through an inverted index.
    """
    effort.add_tile(queries.num_rows * targets.num_rows)
    targets = targets.sort_by("id")
    query_rows, query_cols, query_weights = unnest(queries, "features")
    target_rows, target_cols, target_weights = unnest(targets, "features")

    # Reindex the features by descending frequency among the targets, then build the inverted index.
    keys, inverse = np.unique(
        np.concatenate([query_cols, target_cols]), return_inverse=True
    )
    frequency_order = np.argsort(
        -np.bincount(inverse[len(query_cols) :], minlength=len(keys)), kind="stable"
    )
    query_cols, target_cols = np.split(
        np.argsort(frequency_order)[inverse], [len(query_cols)]
    )
    by_feature = np.argsort(target_cols, kind="stable")
    counts = np.bincount(target_cols, minlength=len(keys))
    starts = np.cumsum(counts) - counts

    def to_dense(
        num_rows: int, rows: np.ndarray, features: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, _DENSE_FEATURES))
        is_frequent = features < _DENSE_FEATURES
        matrix[rows[is_frequent], features[is_frequent]] = weights[is_frequent]
        return matrix

    left = to_dense(queries.num_rows, query_rows, query_cols, query_weights)
    right = to_dense(targets.num_rows, target_rows, target_cols, target_weights).T

    def score_batch(batch: slice) -> np.ndarray:
        scores = left[batch] @ right
        entries = np.arange(*np.searchsorted(query_rows, [batch.start, batch.stop]))
        entries = entries[query_cols[entries] >= _DENSE_FEATURES]
        lengths = counts[query_cols[entries]]
        postings = by_feature[concat_ranges(starts[query_cols[entries]], lengths)]
        flat_idx = (
            np.repeat((query_rows[entries] - batch.start) * targets.num_rows, lengths)
            + target_rows[postings]
        )
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            np.repeat(query_weights[entries], lengths) * target_weights[postings],
        )
        return scores

    return _top_k_matches(queries, targets["id"].to_numpy(), score_batch)
