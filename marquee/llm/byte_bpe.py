"""Byte-level byte-pair encoding (BPE) and decoding using a merge ranks file."""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marquee.llm.frames import with_computed_columns, sanitize_text
from marquee.llm.pretokenize import slice_boundaries
from marquee.llm.text import (
    lengths_to_offsets,
    class_table,
    to_binary_array,
    encode_slices,
    flatten,
    to_list_array,
)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Uses a heap to stay fast on long pieces.
    """
    get_rank, size = ranks.get, len(piece)
    if (token_id := get_rank(piece)) is not None:
        return [token_id]
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    merges = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(merges)
    while merges:
        _, start, end = heappop(merges)
        middle = next_pos[start]
        if middle == size or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start > 0 and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(merges, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(merges, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer whose token ids equal their merge ranks. Every single byte must be a token."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a file with one Base64 token and its rank per line. Only the driver needs access to the file."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            )
        )

    def _tokens(self) -> list[bytes]:
        """Return the token bytes indexed by id, followed by an empty sentinel. Unused ids are also empty."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)]

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each ``text`` in full, adding or replacing the token ``ids`` and their starting byte ``offsets``.

        The offsets map any range of tokens back to the bytes it decodes to. There are no special tokens. Null and empty
        texts produce empty lists, duplicate rows produce identical lists, and an empty DataFrame produces no rows.
        Does not shuffle.
        """
        lengths = np.array([len(token) for token in self._tokens()])
        # Each Python worker deserializes its own copy of the empty cache and reuses it across tasks.
        state_broadcast = docs.sparkSession.sparkContext.broadcast(
            (dict(self.ranks), lengths, class_table(), {})
        )

        def encode_batch(texts: pa.Array) -> tuple:
            ranks, token_lengths, char_classes, cache = state_broadcast.value

            def tokenize(piece: bytes) -> bytes:
                token_ids = merge_pairs(piece, ranks)
                return struct.pack(f"<{len(token_ids)}I", *token_ids)

            data, text_bounds = flatten(texts)
            splits = slice_boundaries(data, text_bounds, char_classes)
            ids, id_bounds = encode_slices(
                to_binary_array(data, splits),
                cache,
                lambda pieces: map(tokenize, pieces),
            )
            id_bounds = id_bounds[np.searchsorted(splits, text_bounds)]
            offsets = lengths_to_offsets(token_lengths[ids])[:-1] - np.repeat(
                text_bounds[:-1], np.diff(id_bounds)
            )
            return to_list_array(ids.astype(np.int32), id_bounds), to_list_array(
                offsets.astype(np.int32), id_bounds
            )

        return with_computed_columns(
            docs, sanitize_text(), encode_batch, "ids array<int>, offsets array<int>"
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode the token ``ids`` to bytes, adding or replacing the ``decoded`` column.

        The output stays binary because a partial document may end in the middle of a character. An empty list decodes
        to empty bytes. A null list, or one containing a null or unknown id, decodes to null.
        """
        tokens_broadcast = df.sparkSession.sparkContext.broadcast(
            pa.array(self._tokens(), pa.large_binary())
        )

        def decode_batch(id_lists: pa.Array) -> tuple:
            tokens = tokens_broadcast.value
            id_bounds = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            data, offsets = flatten(
                tokens.take(
                    np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids)
                )
            )
            is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
            is_invalid[
                np.searchsorted(
                    id_bounds, np.flatnonzero(np.diff(offsets) == 0), "right"
                )
                - 1
            ] = True
            return (
                pc.if_else(is_invalid, None, to_binary_array(data, offsets[id_bounds])),
            )

        return with_computed_columns(df, col("ids"), decode_batch, "decoded binary")
