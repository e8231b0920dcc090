"""Kernels for multiplying sparse matrix blocks by dense vectors.

Vectors are shuffled in *bundles*. A bundle holds the ``ids`` of vectors with the same destination tile and one binary
with their ``values`` for one *slab*, a contiguous range of dimensions starting at ``first``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marquee.kernels.arrays import (
    deterministic_noise,
    iter_group_slices,
    to_matrix,
    to_vectors,
    unnest,
)

PIECES_SCHEMA = """
    block int, whole boolean, piece int, users array<bigint>, sizes array<bigint>, movies array<bigint>,
    columns binary, values binary
"""
VECTORS_SCHEMA = "id bigint, vector array<double>"
ROUTED_VECTORS_SCHEMA = "id bigint, blocks array<int>, vector array<double>"
BUNDLES_SCHEMA = (
    "tile int, first int, values binary, ids array<bigint>, copies array<bigint>"
)
PARTIAL_BUNDLES_SCHEMA = (
    "tile int, first int, values binary, ids array<bigint>, block int"
)

_CELL_BATCH_SIZE = 4096
_CELLS_PER_PIECE = 2**15


class Objective(NamedTuple):
    """The least-squares objective used to fit a row's factor vector.

    Without ``confidence`` (explicit feedback), the targets are the observed values. With it (implicit feedback), the
    target is 1 for observed cells, weighted more heavily for larger values, and 0 elsewhere. In that case ``gram`` must
    be the Gram matrix of all factor vectors on the fixed side.
    """

    regularization: float
    confidence: float | None = None
    gram: np.ndarray | float = 0.0


def pack_block(cells: pa.Table) -> pa.Table:
    """Encode the cells of one ``tile`` in compressed sparse row (CSR) format, chunked to limit the output row size."""
    cells = cells.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    users, sizes = np.unique(cells["user_id"].to_numpy(), return_counts=True)
    movies = cells["movie_id"].combine_chunks().dictionary_encode()
    num_chunks = ceil(len(cells) / _CELLS_PER_PIECE)
    list_columns = {
        "users": users,
        "sizes": sizes,
        "movies": movies.dictionary.to_numpy(),
    }
    binary_columns = {
        "columns": movies.indices.to_numpy(),
        "values": cells["rating"].to_numpy(),
    }

    def get_chunk_offsets(array: np.ndarray) -> np.ndarray:
        return (np.arange(num_chunks + 1) * len(array) // num_chunks).astype(np.int32)

    return pa.table(
        {
            "block": pa.repeat(cells["tile"][0], num_chunks),
            "whole": pa.repeat(cells["whole"][0], num_chunks),
            "piece": np.arange(num_chunks, dtype=np.int32),
            **{
                name: pa.ListArray.from_arrays(get_chunk_offsets(array), array)
                for name, array in list_columns.items()
            },
            **{
                name: _to_binary_array(get_chunk_offsets(array), array)
                for name, array in binary_columns.items()
            },
        }
    )


def _to_binary_array(row_offsets: np.ndarray, rows: np.ndarray) -> pa.Array:
    offsets = (row_offsets * rows[0].nbytes).astype(np.int32)
    data = np.ascontiguousarray(rows)
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class _Block:
    """A sparse block reassembled from its chunks. Row and column indices refer to ``users`` and ``movies``."""

    def __init__(self, chunks: pa.Table) -> None:
        order = np.argsort(chunks["piece"].to_numpy())
        self.number = chunks["block"][0]
        self.whole = chunks["whole"][0].as_py()
        self.users, self.sizes, self.movies = (
            np.concatenate([chunks[name][i].values.to_numpy() for i in order])
            for name in ("users", "sizes", "movies")
        )
        self.columns, self.values = (
            np.concatenate(
                [
                    np.frombuffer(chunks[name][i].as_buffer(), stored_dtype)
                    for i in order
                ],
                dtype=dtype,
            )
            for name, stored_dtype, dtype in (
                ("columns", np.int32, np.intp),
                ("values", float, float),
            )
        )
        self.rows, self.starts = (
            np.repeat(np.arange(len(self.users)), self.sizes),
            np.cumsum(self.sizes) - self.sizes,
        )
        self._terms = np.empty(len(self.values))

    def times(self, vector: np.ndarray, transposed: bool = False) -> np.ndarray:
        """Multiply the block by a vector indexed by movie, or its transpose by a vector indexed by user."""
        terms = vector.take(
            self.rows if transposed else self.columns, out=self._terms, mode="clip"
        )
        terms *= self.values
        return (
            np.bincount(self.columns, terms)
            if transposed
            else np.add.reduceat(terms, self.starts)
        )


def _slab_range(slab_idx: int, slabs: int, width: int) -> range:
    return range(-(-slab_idx * width // slabs), -(-(slab_idx + 1) * width // slabs))


def _pack_bundles(
    tiles: np.ndarray, first: int, matrix: np.ndarray, **list_columns: np.ndarray
) -> pa.Table:
    """Group matrix rows and their per-row metadata in ``list_columns`` into one bundle per tile."""
    order = np.argsort(tiles, kind="stable")
    unique_tiles, sizes = np.unique(tiles, return_counts=True)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.table(
        {
            "tile": unique_tiles.astype(np.int32),
            "first": np.full(len(unique_tiles), first, np.int32),
            "values": _to_binary_array(offsets, matrix[order]),
            **{
                name: pa.ListArray.from_arrays(offsets, values[order])
                for name, values in list_columns.items()
            },
        }
    )


def _unpack_bundles(
    bundles: pa.Table, bundle_idx: np.ndarray
) -> list[tuple[slice, np.ndarray]]:
    """Return each bundle's slice of the flattened ids and its matrix. ``bundle_idx`` maps each id to its bundle."""
    return [
        (rows, np.frombuffer(values.as_buffer()).reshape(rows.stop - rows.start, -1))
        for rows, values in zip(iter_group_slices(bundle_idx), bundles["values"])
    ]


def _gather_vectors(
    bundles: pa.Table, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one column vector per id and the number of blocks it is replicated to. Both are 0 for missing ids."""
    (bundle_idx, ids), order = unnest(bundles, "ids"), np.argsort(lookup_ids)
    positions = order[np.searchsorted(lookup_ids[order], ids)]
    unpacked = _unpack_bundles(bundles, bundle_idx)
    coordinates = np.zeros((unpacked[0][1].shape[1], len(lookup_ids)))
    replica_counts = np.zeros(len(lookup_ids))
    replica_counts[positions] = unnest(bundles, "copies")[1]
    for rows, matrix in unpacked:
        coordinates[:, positions[rows]] = matrix.T
    return coordinates, replica_counts


def _pack_partial_bundles(
    block: _Block, ids: np.ndarray, first: int, matrix: np.ndarray, homes: int
) -> pa.Table:
    """Bundle a block's partial sums, hash-partitioned by id across ``homes`` reducer tiles."""
    tiles = ((deterministic_noise(ids, 1)[:, 0] + 1) / 2 * homes).astype(
        np.int32
    ) % homes
    bundles = _pack_bundles(tiles, first, matrix, ids=ids)
    return bundles.append_column("block", pa.repeat(block.number, len(bundles)))


def bundle_vectors(
    batches: Iterator[pa.RecordBatch], slabs: int, rotation: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Optionally rotate each ``vector``, then replicate each slab to its tile in each of the vector's ``blocks``."""
    for batch in batches:
        matrix = to_matrix(batch) if rotation is None else to_matrix(batch) @ rotation
        rows, blocks = unnest(batch, "blocks")
        list_columns = {
            "ids": batch["id"].to_numpy()[rows],
            "copies": np.bincount(rows)[rows],
        }
        for slab_idx in range(slabs):
            if slab := _slab_range(slab_idx, slabs, matrix.shape[1]):
                values = matrix[rows, slab.start : slab.stop]
                yield from _pack_bundles(
                    blocks * slabs + slab_idx, slab.start, values, **list_columns
                ).to_batches()


def random_product(chunks: pa.Table, width: int, slabs: int, homes: int) -> pa.Table:
    """Multiply the transposed block by a slab of a pseudo-random matrix that is independent of the partitioning."""
    block = _Block(chunks)
    slab = _slab_range(chunks["tile"][0].as_py() % slabs, slabs, width)
    sums = np.empty((len(slab), len(block.movies)))
    for row, dim in zip(sums, slab):
        row[:] = block.times(
            deterministic_noise(block.users * width + dim, 1)[:, 0], transposed=True
        )
    return _pack_partial_bundles(block, block.movies, slab.start, sums.T, homes)


def block_product(
    chunks: pa.Table, bundles: pa.Table, transposed: bool, homes: int
) -> pa.Table:
    """Multiply the block, or its transpose, by the given vectors. Cells with no matching vector are ignored."""
    block = _Block(chunks)
    axes = (block.users, block.rows), (block.movies, block.columns)
    (input_ids, input_idx), (output_ids, output_idx) = (
        axes if transposed else axes[::-1]
    )
    coordinates, replica_counts = _gather_vectors(bundles, input_ids)
    matched = np.flatnonzero(np.bincount(output_idx, replica_counts[input_idx]))
    sums = np.empty((len(coordinates), len(matched)))
    for row, coordinate in zip(sums, coordinates):
        row[:] = block.times(coordinate, transposed)[matched]
    return _pack_partial_bundles(
        block, output_ids[matched], bundles["first"][0].as_py(), sums.T, homes
    )


def gram_product(
    chunks: pa.Table, bundles: pa.Table, shift: float, homes: int
) -> pa.Table:
    """Compute the block's partial sum of ``(A'A - shift) X``. A block with partial rows contributes only a shift term.

    The shift is divided evenly among the blocks that a vector is replicated to, whose count is given by ``copies``.
    """
    block = _Block(chunks)
    coordinates, replica_counts = _gather_vectors(bundles, block.movies)
    shift_per_replica = shift / replica_counts
    for coordinate in coordinates:
        product = (
            block.times(block.times(coordinate), transposed=True)
            if block.whole
            else 0.0
        )
        coordinate[:] = product - shift_per_replica * coordinate
    return _pack_partial_bundles(
        block, block.movies, bundles["first"][0].as_py(), coordinates.T, homes
    )


def _batch_rows_by_size(block: _Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, cell indices) for batches of equal-length rows, for batched matrix multiplication."""
    for size in np.unique(block.sizes):
        rows = np.flatnonzero(block.sizes == size)
        for batch in np.array_split(
            rows, min(len(rows), 1 + len(rows) * size // _CELL_BATCH_SIZE)
        ):
            yield batch, block.starts[batch, None] + np.arange(size)


def _solve_normal_equations(equations: np.ndarray, objective: Objective) -> np.ndarray:
    return np.linalg.solve(equations[:, :, :-1] + objective.gram, equations[:, :, -1:])[
        :, :, 0
    ]


def _flatten_list_column(chunks: pa.Table, name: str) -> pa.Array:
    """Concatenate the elements of a list column in chunk order."""
    return pa.concat_arrays(
        [chunks[name][i].values for i in np.argsort(chunks["piece"].to_numpy())]
    )


def least_squares(
    chunks: pa.Table, bundles: pa.Table | None, objective: Objective, homes: int
) -> pa.Table:
    """Solve for each row's factor vector, or return flattened normal equations to sum if the block has partial rows.

    ``chunks`` must include the users' ``routes`` and, if ``bundles`` is None, the movies' flattened ``vectors``.
    """
    block = _Block(chunks)
    if bundles is None:
        fixed_factors = (
            _flatten_list_column(chunks, "vectors")
            .to_numpy()
            .reshape(len(block.movies), -1)
        )
    else:
        fixed_factors = np.ascontiguousarray(
            _gather_vectors(bundles, block.movies)[0].T
        )
    values = block.values
    weights = (
        np.ones(len(values))
        if objective.confidence is None
        else objective.confidence * values
    )
    targets = values if objective.confidence is None else 1 + weights
    width = fixed_factors.shape[1]
    output = np.empty((len(block.users), width if block.whole else width * (width + 1)))
    for rows, cells in _batch_rows_by_size(block):
        factors = fixed_factors[block.columns[cells]]
        equations = factors.mT @ np.dstack(
            [factors * weights[cells, None], targets[cells]]
        )
        equations += (
            objective.regularization * cells.shape[1] * np.eye(width, width + 1)
        )
        output[rows] = (
            _solve_normal_equations(equations, objective)
            if block.whole
            else equations.reshape(len(rows), -1)
        )
    if block.whole:
        routes = _flatten_list_column(chunks, "routes").cast(pa.list_(pa.int32()))
        return pa.table(
            {"id": block.users, "blocks": routes, "vector": to_vectors(output)}
        )
    return _pack_partial_bundles(block, block.users, 0, output, homes)


def solve(
    batches: Iterator[pa.RecordBatch], objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Solve the flattened normal equations in each row."""
    for batch in batches:
        flat = to_matrix(batch)
        solutions = _solve_normal_equations(
            flat.reshape(len(flat), isqrt(flat.shape[1]), -1), objective
        )
        yield pa.record_batch({"id": batch["id"], "vector": to_vectors(solutions)})


def sum_vectors(partials: pa.Table) -> pa.Table:
    """Sum partial bundles into one vector per id and record the source blocks."""
    partials = partials.sort_by([("block", "ascending"), ("first", "ascending")])
    (bundles, ids), blocks, starts = (
        unnest(partials, "ids"),
        partials["block"].to_numpy(),
        partials["first"].to_numpy(),
    )
    (unique_ids, inverse), unpacked = np.unique(
        ids, return_inverse=True
    ), _unpack_bundles(partials, bundles)
    sums = np.zeros((len(unique_ids), starts[-1] + unpacked[-1][1].shape[1]))
    for start, (rows, matrix) in zip(starts, unpacked):
        sums[inverse[rows], start : start + matrix.shape[1]] += matrix
    stride = int(blocks.max()) + 1
    id_idx, source_blocks = np.divmod(
        np.unique((inverse * stride + blocks[bundles])[starts[bundles] == 0]), stride
    )
    offsets = np.searchsorted(id_idx, np.arange(len(unique_ids) + 1)).astype(np.int32)
    routes = pa.ListArray.from_arrays(offsets, source_blocks.astype(np.int32))
    return pa.table({"id": unique_ids, "blocks": routes, "vector": to_vectors(sums)})


def rotate(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Multiply every vector by a small matrix."""
    for batch in batches:
        rotated = to_vectors(to_matrix(batch) @ rotation)
        yield batch.set_column(
            batch.schema.get_field_index("vector"), "vector", rotated
        )


def triangular_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows of R in the QR decomposition of all vectors, computed incrementally over the batches."""
    factor = None
    for batch in batches:
        rows = to_matrix(batch)
        factor = np.linalg.qr(
            rows if factor is None else np.vstack([factor, rows]), mode="r"
        )
    if factor is not None:
        yield pa.record_batch({"vector": to_vectors(factor)})
