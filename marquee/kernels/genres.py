"""Top-k movie similarity search over the cells of one genre, pruned by each query's score threshold (``floor``).

Large cells are searched with an inverted index. Terms are ordered by ascending frequency, followed by a sentinel term
that every movie has. If the first term two movies share is *t*, their text score is bounded by the product of their
*suffix norms*, the norms of their term weights from *t* onward. Each term's postings are therefore grouped into blocks
of similar movies with per-block maxima (block-max pruning; Ding and Suel, 2011). A query is only compared with those
blocks of its own terms whose upper bound reaches its threshold.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa

from marquee.functions.scores import TIE_MARGIN
from marquee.kernels.arrays import (
    factorize,
    rank_within_groups,
    iter_group_slices,
    concat_ranges,
    unnest,
)
from marquee.kernels.effort import SearchMetrics
from marquee.kernels.search import feature_matches
from marquee.kernels.sparse import TopKLists

MATCH_LISTS_SCHEMA = "id bigint, targets array<bigint>, scores array<double>"

# Cells larger than this many comparison batches are searched with an inverted index.
_LARGE_CELL = 2
# Number of targets scored up front to initialize a large cell's thresholds, as a multiple of k.
_HEAD_LISTS = 10
# Postings are bucketed by the suffix's share of the squared text norm; the sentinel term's by component norms.
_TAIL_BANDS, _NORM_BANDS = 3, 50
# A query feature with this weight excludes all targets that have it, so a pair only matches on its first shared feature.
_EXCLUDED_SCORE = -1e30


class _MovieVectors:
    """The query or target side of a tile: flattened sparse vector entries and each vector's component norms."""

    def __init__(self, rows: pa.Table) -> None:
        (
            self.ids,
            self.cells,
            self.genres_left,
            self.genre_weight,
            self.text,
            self.numbers,
        ) = (
            rows[name].to_numpy()
            for name in (
                "id",
                "filed",
                "genres_left",
                "genre_weight",
                "text",
                "numbers",
            )
        )
        self.rest = np.hypot(self.text, self.numbers)
        self.wordless = np.sqrt(np.maximum(1 - self.text**2, 0) + TIE_MARGIN)
        (self.owners, self.keys), (_, self.weights), (_, self.is_term) = (
            unnest(rows, name) for name in ("keys", "weights", "is_term")
        )
        self.sizes = np.bincount(self.owners, minlength=len(rows))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def entries(self, rows: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[rows], self.sizes[rows])

    def bar(self, rows: np.ndarray, keys: np.ndarray) -> None:
        entries, self.weights = self.entries(rows), self.weights.copy()
        self.weights[
            entries[self.keys[entries] == np.repeat(keys, self.sizes[rows])]
        ] = _EXCLUDED_SCORE

    def vectors(self, rows: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.Table:
        entries = self.entries(rows)
        offsets = np.append(0, np.cumsum(self.sizes[rows])).astype(np.int32)
        features = pa.StructArray.from_arrays(
            [self.keys[entries], self.weights[entries]], ["key", "weight"]
        )
        return pa.table(
            {
                "id": self.ids[rows],
                "features": pa.ListArray.from_arrays(offsets, features),
                **columns,
            }
        )

    def postings(
        self, entries: np.ndarray, ranks: np.ndarray
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Map each term rank to its entries and their suffix norms. ``entries`` must be in ascending order."""
        suffix_order = np.lexsort((-ranks, self.owners[entries]))
        entries, ranks = entries[suffix_order], ranks[suffix_order]
        totals = np.append(0, np.cumsum(self.weights[entries] ** 2))
        norms = np.sqrt(
            totals[1:]
            - totals[np.arange(len(entries)) - rank_within_groups(self.owners[entries])]
            + TIE_MARGIN
        )
        order = np.argsort(ranks, kind="stable")
        return {
            ranks[order[group.start]]: (entries[order[group]], norms[order[group]])
            for group in iter_group_slices(ranks[order])
        }


class _TileTopK:
    """Maintains the running top-k matches for a tile's queries as target blocks are scored."""

    def __init__(
        self,
        queries: pa.Table,
        targets: pa.Table,
        depth: int,
        at_once: int,
        effort: SearchMetrics,
    ) -> None:
        self.ours = _MovieVectors(queries)
        self.theirs = _MovieVectors(targets)
        self.ours.bar(*unnest(queries, "passed"))
        self.best = TopKLists(queries["floor"].to_numpy(), depth)
        self._depth = depth
        self._at_once = at_once
        self._effort = effort
        self._waiting = []
        self._waiting_count = 0

    def search(self, query_idx: np.ndarray, target_idx: np.ndarray) -> None:
        """Find matches for the given queries among the targets in one cell."""
        queries, targets = self.ours, self.theirs
        query_idx = self._hopeful(
            query_idx,
            target_idx,
            queries.text[query_idx] * targets.text[target_idx].max(),
        )
        # Building the postings costs as much as comparing ``head_size`` queries with every target.
        head_size = _HEAD_LISTS * self._depth
        if (
            len(target_idx) <= max(_LARGE_CELL * self._at_once, head_size)
            or len(query_idx) <= head_size
        ):
            self._compare(query_idx, target_idx)
            return
        # Movies with the highest genre weight are the most similar to the rest of their cell, so score them first.
        sorted_idx = target_idx[
            np.argsort(-targets.genre_weight[target_idx], kind="stable")
        ]
        self._compare(query_idx, sorted_idx[:head_size])
        self.merge()
        self._search_by_terms(query_idx, np.sort(sorted_idx[head_size:]))

    def merge(self) -> None:
        """Merge buffered matches into the top-k lists, raising the score thresholds."""
        if self._waiting:
            ids, targets, scores = (
                column.to_numpy() for column in pa.concat_tables(self._waiting).columns
            )
            order = np.argsort(ids, kind="stable")
            self.best.offer(
                np.searchsorted(self.ours.ids, ids[order]),
                targets[order],
                scores[order],
            )
        self._waiting, self._waiting_count = [], 0

    def _search_by_terms(self, query_idx: np.ndarray, target_idx: np.ndarray) -> None:
        queries = self.ours
        targets = self.theirs
        original_weights = self.ours.weights.copy()
        q_entries = queries.entries(query_idx)
        t_entries = targets.entries(target_idx)
        q_entries = q_entries[queries.is_term[q_entries]]
        t_entries = t_entries[targets.is_term[t_entries]]
        term_codes = factorize(
            np.concatenate([queries.keys[q_entries], targets.keys[t_entries]])
        )[1]
        ranks = np.argsort(np.argsort(np.bincount(term_codes), kind="stable"))[
            term_codes
        ]
        q_postings = queries.postings(q_entries, ranks[: len(q_entries)])
        t_postings = targets.postings(t_entries, ranks[len(q_entries) :])
        for rank in sorted(q_postings.keys() & t_postings.keys()):
            (entries, q_suffix_norms), (postings, t_suffix_norms) = (
                q_postings[rank],
                t_postings[rank],
            )
            posting_rows = targets.owners[postings]
            bands = np.minimum(
                np.ceil(
                    (t_suffix_norms / targets.text[posting_rows]) ** 2 * _TAIL_BANDS
                ),
                _TAIL_BANDS,
            )
            for band in np.unique(bands)[::-1]:
                block = posting_rows[bands == band]
                max_suffix_norm = t_suffix_norms[bands == band].max()
                self._compare(
                    self._hopeful(
                        queries.owners[entries], block, q_suffix_norms * max_suffix_norm
                    ),
                    block,
                )
            queries.weights[entries] = _EXCLUDED_SCORE
        self.merge()
        text_bands, numeric_bands = (
            np.floor(norms[target_idx] * _NORM_BANDS)
            for norms in (targets.text, targets.numbers)
        )
        order = np.lexsort((numeric_bands, text_bands))
        for group in iter_group_slices(text_bands[order], numeric_bands[order]):
            self._compare(
                self._hopeful(query_idx, target_idx[order[group]], 0.0),
                target_idx[order[group]],
            )
        queries.weights = original_weights

    def _hopeful(
        self, query_idx: np.ndarray, block: np.ndarray, text_bound: np.ndarray | float
    ) -> np.ndarray:
        """Return the queries that could reach their threshold in a block, given an upper bound on the text score."""

        def max_product(attr: str) -> np.ndarray:
            return (
                getattr(self.ours, attr)[query_idx]
                * getattr(self.theirs, attr)[block].max()
            )

        max_shared_genres = np.minimum(
            self.ours.genres_left[query_idx], self.theirs.genres_left[block].max()
        )
        bound = max_shared_genres * max_product("genre_weight") + np.minimum(
            max_product("rest"), max_product("numbers") + text_bound
        )
        return query_idx[
            np.minimum(bound, max_product("wordless") + text_bound)
            >= self.best.floors[query_idx] - TIE_MARGIN
        ]

    def _compare(self, query_idx: np.ndarray, block: np.ndarray) -> None:
        step = self._at_once
        for t_start, q_start in product(
            range(0, len(block), step), range(0, len(query_idx), step)
        ):
            batch = query_idx[q_start : q_start + step]
            self_ids = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32), self.ours.ids[batch]
            )
            params = {
                "depth": np.full(len(batch), self._depth),
                "floor": self.best.floors[batch],
                "excluded": self_ids,
            }
            inputs = self.ours.vectors(batch, **params), self.theirs.vectors(
                block[t_start : t_start + step]
            )
            self._waiting.append(feature_matches(*inputs, self._effort))
            self._waiting_count += len(self._waiting[-1])
            # A merge scans every top-k list, so buffer a proportional number of matches to amortize the cost.
            if 4 * self._waiting_count > len(self.ours.ids) * self._depth:
                self.merge()


def genre_matches(
    queries: pa.Table,
    targets: pa.Table,
    depth: int,
    at_once: int,
    effort: SearchMetrics,
) -> pa.Table:
    """Return each query's top ``depth`` matches that score at least its ``floor``.

    Self-matches and movies with any of the query's ``passed`` genres are excluded. Each movie must appear only once
    per side, with its cell in ``filed``. At most ``at_once`` rows from each side are compared at a time.
    """
    tile = _TileTopK(queries.sort_by("id"), targets, depth, at_once, effort)
    # Search each movie's own cell first, because it yields the highest pruning threshold.
    for same_cell in (True, False):
        for cell in np.unique(tile.theirs.cells):
            tile.search(
                np.flatnonzero((tile.ours.cells == cell) == same_cell),
                np.flatnonzero(tile.theirs.cells == cell),
            )
        tile.merge()
    results = []
    for query_idx, *columns in tile.best.drain():
        matched_idx, starts = np.unique(query_idx, return_index=True)
        offsets = np.append(starts, len(query_idx)).astype(np.int32)
        list_columns = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        results.append(
            pa.table(
                [tile.ours.ids[matched_idx], *list_columns], ["id", "targets", "scores"]
            )
        )
    return pa.concat_tables(results) if results else pa.table({})
