"""Shared text utilities that split, hash and encode batches of texts as flat UTF-8 byte arrays."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marquee.kernels.arrays import concat_ranges

OTHER, LETTER, NUMBER, SPACE = range(4)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# These limits cap the encoded-slice cache at roughly 100 MB.
_MEMO_ENTRIES = 690_000
_MAX_MEMOIZED_LENGTH = 48


@cache
def class_table() -> np.ndarray:
    """Return a lookup table from code point to character class, built once and shipped with the tasks.

    The classes come from Arrow because Python's Unicode tables lack letters and digits that tokenizers recognize.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
    ):
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    table[_WHITE_SPACE] = SPACE
    return table


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given element offsets into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at the given offsets into an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert the lengths of consecutive ranges to offsets starting at 0."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def byte_classes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the ``table`` entry for its code point."""
    classes = table[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = table[code_points][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def extract_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the maximal byte runs selected by ``mask`` within each text, and per-text offsets into those runs."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    run_mask = mask[run_offsets[:-1]]
    return to_binary_array(data, run_offsets).filter(run_mask), np.searchsorted(
        run_offsets[:-1][run_mask], offsets
    )


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with per-text offsets."""
    data, offsets = flatten(texts)
    return extract_byte_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def deduplicate_slices(slices: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct slices and each input slice's index into them."""
    dict_encoded = slices.dictionary_encode()
    return (
        dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        dict_encoded.indices.to_numpy(),
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, with per-text offsets."""
    slices, offsets = words(texts)
    distinct, indices = deduplicate_slices(slices)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            indices
        ],
        offsets,
    )


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``width``-word shingle, with per-text offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    lengths = np.diff(offsets)
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    text_lengths = np.repeat(lengths, shingle_counts)
    combined_hashes = np.zeros(len(starts), np.uint64)
    for position in range(width):
        combined_hashes += hashes.take(starts + position, mode="clip") * (
            position < text_lengths
        )
        combined_hashes *= np.uint64(0x9E3779B97F4A7C15)
        combined_hashes ^= combined_hashes >> np.uint64(29)
    return combined_hashes, lengths_to_offsets(shingle_counts)


def encode_slices(
    slices: pa.Array,
    memo: dict[bytes, bytes],
    encode: Callable[[list[bytes]], Iterable[bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs of all slices, with per-slice offsets.

    ``encode`` must pack IDs as little-endian 32-bit integers. It only receives distinct slices that are not cached in
    ``memo``. When the cache is full, its newer half is evicted, since frequent slices tend to appear early.
    """
    distinct, indices = deduplicate_slices(slices)
    encoded = list(map(memo.get, distinct))
    cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
    if len(memo) + len(cache_misses) > _MEMO_ENTRIES:
        for _ in range(len(memo) // 2):
            memo.popitem()
    for index, ids in zip(
        cache_misses, encode([distinct[index] for index in cache_misses]), strict=True
    ):
        encoded[index] = ids
        if len(distinct[index]) <= _MAX_MEMOIZED_LENGTH:
            memo[distinct[index]] = ids
    data, offsets = flatten(pa.array(encoded, pa.large_binary()).take(indices))
    return data.view("<u4"), offsets // 4
