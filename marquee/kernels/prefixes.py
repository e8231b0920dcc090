"""Exact top-k search over L2-normalized sparse rows, split into a rare-column prefix and a frequent-column suffix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from marquee.functions.scores import TIE_MARGIN
from marquee.kernels.arrays import iter_group_slices, concat_ranges, unnest
from marquee.kernels.effort import NOOP_METRICS, SearchMetrics
from marquee.kernels.search import MATCHES_SCHEMA, feature_matches
from marquee.kernels.sparse import TopKLists, SparseRows, top_k_indices

SHARED_MATCHES_SCHEMA = f"{MATCHES_SCHEMA}, shared bigint"
PACKED_CELLS_SCHEMA = "part int, piece int, packed binary"

_QUERY_BATCH_SIZE = 256
_ENTRY_BATCH_SIZE = 2**15
_SLOTS = 2**21
_SCORE_LEVELS = 256
_FIRST_BAND = 128
_BYTES_PER_PIECE = 2**13
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def pack_cells(cells: pa.Table) -> pa.Table:
    """Losslessly serialize the cells of one ``part`` as chunked Parquet, a fifth of the size of plain cell lists."""
    part = cells["part"][0]
    keys = ["id", "floor", "crowded", "weight"]
    cells = cells.take(
        np.lexsort([cells[name].to_numpy() for name in ("weight", "crowded", "id")])
    )
    # A row has few distinct weights, so store each weight once with its list of columns.
    values = [cells[name].to_numpy() for name in keys]
    starts = np.flatnonzero(
        np.append(True, np.any([value[1:] != value[:-1] for value in values], axis=0))
    )
    columns = pa.ListArray.from_arrays(
        np.append(starts, len(cells)).astype(np.int32), cells["column"].combine_chunks()
    )
    encodings = {
        "id": "DELTA_BINARY_PACKED",
        "columns.list.element": "BYTE_STREAM_SPLIT",
    }
    grouped = cells.select(keys).take(starts).append_column("columns", columns)
    sink = pa.BufferOutputStream()
    pq.write_table(
        grouped,
        sink,
        compression="zstd",
        use_dictionary=["floor", "weight"],
        column_encoding=encodings,
    )
    data = sink.getvalue().to_pybytes()
    chunks = [
        data[start : start + _BYTES_PER_PIECE]
        for start in range(0, len(data), _BYTES_PER_PIECE)
    ]
    chunk_ids = np.arange(len(chunks), dtype=np.int32)
    return pa.table(
        {"part": pa.repeat(part, len(chunks)), "piece": chunk_ids, "packed": chunks}
    )


def _extract_cells(table: pa.Table) -> list[np.ndarray]:
    """Flatten cell lists or packed chunks into per-cell arrays of id, column, weight, ``floor`` and ``crowded``."""
    if "packed" in table.column_names:
        reader = pa.BufferReader(b"".join(table.sort_by("piece")["packed"].to_pylist()))
        table = pq.ParquetFile(reader).read(use_threads=False)
        parent_idx, columns = unnest(table, "columns")
        ids, weights = (table[name].to_numpy()[parent_idx] for name in ("id", "weight"))
    else:
        parent_idx, ids, columns, weights = unnest(table, "cells")
    return [
        ids,
        columns,
        weights,
        *(table[name].to_numpy()[parent_idx] for name in ("floor", "crowded")),
    ]


class _Block:
    """A block of sparse rows, indexed in id order and split into prefix and suffix entries."""

    def __init__(self, table: pa.Table) -> None:
        ids, columns, weights, thresholds, is_frequent = _extract_cells(table)
        self.ids = np.sort(pc.unique(ids))
        rows = pc.index_in(ids, pa.array(self.ids)).to_numpy()
        self.floors = np.empty(len(self.ids))
        self.floors[rows] = thresholds
        prefix = np.flatnonzero(~is_frequent)
        suffix = np.flatnonzero(is_frequent)
        prefix = prefix[np.argsort(columns[prefix])]
        suffix = suffix[np.lexsort((columns[suffix], rows[suffix]))]
        self.rows = rows[prefix]
        self.columns = columns[prefix]
        self.weights = weights[prefix]
        self.suffixes = (
            np.bincount(rows[suffix], minlength=len(self.ids)),
            columns[suffix],
            weights[suffix],
        )
        self.suffix_norms = np.sqrt(
            np.bincount(rows[suffix], weights[suffix] ** 2, len(self.ids))
        )
        # Hash each suffix column to one bit of its row's signature. ``spare`` counts the hash collisions.
        self.signatures, self.heaviest = np.zeros(len(self.ids), np.uint64), np.zeros(
            len(self.ids)
        )
        bits = columns[suffix].astype(np.uint64) * _GOLDEN_RATIO >> 58
        np.bitwise_or.at(self.signatures, rows[suffix], 1 << bits)
        np.maximum.at(self.heaviest, rows[suffix], weights[suffix])
        self.spare = self.suffixes[0] - np.bitwise_count(self.signatures)


def _overlap_bounds(
    queries: _Block, index: _Block, query_rows: np.ndarray, target_rows: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each pair's suffix dot product, based on the overlap of their bit signatures."""
    common_bits = np.bitwise_count(
        queries.signatures[query_rows] & index.signatures[target_rows]
    )
    max_overlap = (
        common_bits + np.minimum(queries.spare[query_rows], index.spare[target_rows])
    ) * (common_bits > 0)
    return max_overlap * queries.heaviest[query_rows] * index.heaviest[target_rows]


def _approx_score_cutoffs(
    query_rows: np.ndarray, scores: np.ndarray, num_queries: int, depth: int
) -> np.ndarray:
    """Return a lower bound on each query's ``depth``-th best score, or 0. Uses a histogram to avoid sorting."""
    bins = query_rows * _SCORE_LEVELS + (scores * (_SCORE_LEVELS - 1)).astype(np.int64)
    counts = np.bincount(bins, minlength=num_queries * _SCORE_LEVELS).reshape(
        -1, _SCORE_LEVELS
    )
    return np.count_nonzero(np.cumsum(counts[:, :0:-1], axis=1) >= depth, axis=1) / (
        _SCORE_LEVELS - 1
    )


def _iter_prefix_candidates(
    queries: _Block, index: _Block
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of pairs with overlapping prefixes as (query row, target row, prefix dot product, overlap size)."""
    order = np.argsort(queries.rows, kind="stable")
    starts, ends = (
        np.searchsorted(index.columns, queries.columns, side)[order]
        for side in ("left", "right")
    )
    matched = np.flatnonzero(ends > starts)
    query_rows = queries.rows[order[matched]]
    weights = queries.weights[order[matched]]
    starts, sizes = starts[matched], (ends - starts)[matched]
    del order, ends, matched

    batch_size = min(_QUERY_BATCH_SIZE, max(_SLOTS // len(index.ids), 1))
    slots = np.zeros(batch_size * len(index.ids), np.int32)
    entry_batch_ids = np.cumsum(np.bincount(query_rows, sizes)) // _ENTRY_BATCH_SIZE
    for batch in iter_group_slices(
        entry_batch_ids[query_rows] + query_rows // batch_size
    ):
        offset = query_rows[batch.start]
        entries = concat_ranges(starts[batch], sizes[batch])
        pairs = (
            np.repeat((query_rows[batch] - offset) * len(index.ids), sizes[batch])
            + index.rows[entries]
        )
        products = np.repeat(weights[batch], sizes[batch]) * index.weights[entries]
        # Duplicates of a pair all read back the same position, which gives a group id without sorting.
        positions = np.arange(len(pairs), dtype=slots.dtype)
        slots[pairs] = positions
        group_ids = slots[pairs]
        distinct = np.flatnonzero(group_ids == positions)
        pairs = pairs[distinct]
        query = pairs // len(index.ids)
        query, target = query.astype(np.intp), (pairs - query * len(index.ids)).astype(
            np.intp
        )
        yield query + offset, target, np.bincount(group_ids, products)[
            distinct
        ], np.bincount(group_ids)[distinct]


def _search_shard(queries: _Block, index: _Block, top_k: TopKLists, depth: int) -> int:
    """Merge one shard's matches into ``top_k`` and return the number of candidate pairs.

    Suffix dot products are computed only for pairs that survive upper-bound pruning.
    """
    suffixes = SparseRows(*map(np.concatenate, zip(queries.suffixes, index.suffixes)))
    num_pairs, pending, last_flushed = 0, [], 0
    for query, target, scores, shared in _iter_prefix_candidates(queries, index):
        num_pairs = num_pairs + len(query)
        local = query - query[0]
        floors = top_k.floors[query[0] : query[-1] + 1]
        suffix_bound = queries.suffix_norms[query] * index.suffix_norms[target]
        idx = np.flatnonzero(scores + suffix_bound >= (floors - TIE_MARGIN)[local])
        cutoff = (
            np.maximum(
                _approx_score_cutoffs(local[idx], scores[idx], len(floors), depth + 1),
                floors,
            )
            - TIE_MARGIN
        )
        suffix_bound = np.minimum(
            suffix_bound[idx], _overlap_bounds(queries, index, query[idx], target[idx])
        )
        is_candidate = scores[idx] + suffix_bound >= cutoff[local[idx]]
        idx, to_rescore = idx[is_candidate], idx[is_candidate & (suffix_bound > 0)]
        suffix_scores, suffix_shared = suffixes.products(
            query[to_rescore], len(queries.ids) + target[to_rescore]
        )
        scores[to_rescore] += suffix_scores
        shared[to_rescore] += suffix_shared
        idx = idx[
            (scores[idx] >= cutoff[local[idx]])
            & (index.ids[target[idx]] != queries.ids[query[idx]])
        ]
        idx = idx[top_k_indices(local[idx], target[idx], scores[idx], depth)]
        pending.append(
            (
                query[idx].astype(np.int32),
                index.ids[target[idx]],
                scores[idx],
                shared[idx].astype(np.int32),
            )
        )
        if query[-1] >= last_flushed + top_k.owners_per_page:
            top_k.offer(*map(np.concatenate, zip(*pending)))
            pending, last_flushed = [], query[-1]
    if pending:
        top_k.offer(*map(np.concatenate, zip(*pending)))
    return num_pairs


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Block]]:
    """Yield a (tile, block) pair for each shard, in input order."""

    def iter_shard_batches() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            shards = batch["shard"].to_numpy()
            for rows in iter_group_slices(tiles, shards):
                yield tiles[rows.start], shards[rows.start], batch[rows]

    for (tile, _), group in groupby(iter_shard_batches(), itemgetter(0, 1)):
        block = _Block(pa.Table.from_batches(map(itemgetter(2), group)))
        # Arrow's pool would otherwise retain the memory used for unpacking, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()
        yield tile, block


def prefix_matches(
    batches: Iterator[pa.RecordBatch], depth: int, effort: SearchMetrics = NOOP_METRICS
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``depth`` matches by full dot product, among other rows that share a prefix column.

    Input rows are cell lists with a ``crowded`` flag, or chunks from ``pack_cells``, sorted by ``tile`` and ``shard``.
    A tile's first shard holds its queries and their minimum scores (``floor``). The remaining shards are streamed
    against it, so at most two shards are in memory at once.
    """
    for _, shards in groupby(_blocks(batches), itemgetter(0)):
        _, queries = next(shards)
        top_k = TopKLists(queries.floors, depth)
        effort.add_tile(
            sum(_search_shard(queries, index, top_k, depth) for _, index in shards)
        )
        for query_rows, target_ids, scores, shared in top_k.drain():
            columns = [
                queries.ids[query_rows],
                target_ids,
                scores,
                shared.astype(np.int64),
            ]
            yield pa.record_batch(columns, ["id", "target", "score", "shared"])


def suffix_matches(
    queries: pa.Table,
    targets: pa.Table,
    depth: int,
    effort: SearchMetrics = NOOP_METRICS,
) -> pa.Table:
    """Run ``feature_matches`` with norm-based pruning on the suffixes that contain one frequent column.

    ``tail`` is a row's norm from that column onward. Two rows that share no earlier column score at most the product
    of their tail norms, so targets are scanned in bands of descending tail norm and a query is pruned as soon as the
    next band cannot reach its current threshold.
    """
    queries, targets = queries.sort_by("id"), targets.sort_by(
        [("tail", "descending"), ("id", "ascending")]
    )
    ids, tail_norms, thresholds = (
        queries[name].to_numpy() for name in ("id", "tail", "floor")
    )
    top_k = TopKLists(thresholds, depth)
    start = 0
    num_scored = 0
    while start < targets.num_rows:
        active = np.flatnonzero(
            tail_norms * targets["tail"][start].as_py() >= top_k.floors - TIE_MARGIN
        )
        if not len(active):
            break
        active_queries = (
            queries.drop_columns("floor")
            .take(active)
            .append_column("floor", [top_k.floors[active]])
        )
        band = targets.slice(start, max(start, _FIRST_BAND))
        query_ids, *match_columns = (
            column.to_numpy()
            for column in feature_matches(active_queries, band).columns
        )
        top_k.offer(np.searchsorted(ids, query_ids), *match_columns)
        start = start + band.num_rows
        num_scored = num_scored + len(active) * band.num_rows
    effort.add_tile(num_scored)
    pages = list(top_k.drain())
    if not pages:
        return pa.table({})

    query_rows, target_ids, scores = map(np.concatenate, zip(*pages))
    rows, *entries = unnest(
        pa.concat_tables([side.select(["features"]) for side in (queries, targets)]),
        "features",
    )
    target_rows = len(ids) + pc.index_in(target_ids, targets["id"]).to_numpy()
    _, shared = SparseRows(np.bincount(rows), *entries).products(
        query_rows, target_rows
    )
    return pa.table(
        {"id": ids[query_rows], "target": target_ids, "score": scores, "shared": shared}
    )
