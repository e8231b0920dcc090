"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999)."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence, Sized
from itertools import pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from marquee.kernels.arrays import rank_within_groups
from marquee.llm.frames import (
    columns_except,
    unused_column_names,
    map_batches,
    sanitize_text,
)
from marquee.llm.text import (
    lengths_to_offsets,
    to_binary_array,
    encode_slices,
    flatten,
    words,
)
from marquee.llm.word_merges import WordMerges, extract_word_merges

_PLACEMENT = ("sequence_id", "offset")
_WORDS_PER_CALL = 256


def _load_tokenizer(tokenizer_json: str) -> tuple[Tokenizer, WordMerges | None]:
    """Load the tokenizer with truncation and padding disabled, plus its merges if they can be applied in bulk."""
    # Each task has one core, so a thread pool would only add per-thread cache and heap overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, extract_word_merges(tokenizer)


def _split_words_and_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, then split again before any comma or period that follows an ASCII letter."""
    word_array, bounds = words(texts)
    data, word_offsets = flatten(word_array)
    punct_idx = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lower = data[punct_idx - 1] | 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_offsets] = is_boundary[
        punct_idx[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    ] = True
    split_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, word_offsets[bounds]
    )


def _encode_batch(tokenizer: Tokenizer, strings: list[str]) -> list[bytes]:
    """Return the packed token ids of each string, using a single tokenizer call."""
    encoding = tokenizer.encode(strings, is_pretokenized=True, add_special_tokens=False)
    packed = np.array(encoding.ids, "<u4").tobytes()
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(strings) + 1))
    return [packed[start:end] for start, end in pairwise((4 * offsets).tolist())]


def _encode(
    tokenizer: Tokenizer, merges: WordMerges | None, slices: list[bytes]
) -> list[bytes]:
    strings = [raw.decode() for raw in slices]
    encoded = merges.encode_plain(strings) if merges else {}
    remaining = [string for string in strings if string not in encoded]
    for start in range(0, len(remaining), _WORDS_PER_CALL):
        batch = remaining[start : start + _WORDS_PER_CALL]
        encoded.update(zip(batch, _encode_batch(tokenizer, batch), strict=True))
    return [encoded[string] for string in strings]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split only documents longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``, packed
    as little-endian uint32. The tokenizer adds no special tokens. Set ``by_word`` if the tokenizer drops whitespace
    and splits letters from punctuation. Each distinct word is then tokenized only once, which is several times faster
    and produces the same ids.
    """
    # Each Python worker deserializes its own copy of the two empty caches and reuses them across tasks.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_file).read_text("utf-8"), [], {})
    )

    def tokenize(batch: pa.RecordBatch) -> Iterator[tuple]:
        tokenizer_json, tokenizer_cache, encoding_cache = broadcast.value
        if not tokenizer_cache:
            tokenizer_cache.extend(_load_tokenizer(tokenizer_json))
        texts = batch["text"].cast(pa.large_binary())
        slices, bounds = (
            _split_words_and_punctuation(texts)
            if by_word
            else (texts, np.arange(len(texts) + 1))
        )
        ids, id_bounds = encode_slices(
            slices, encoding_cache, lambda uncached: _encode(*tokenizer_cache, uncached)
        )
        ids = np.insert(ids, id_bounds[bounds[1:]], eos_id)
        doc_lengths = np.diff(id_bounds[bounds]) + 1
        doc_idx = np.repeat(np.arange(len(doc_lengths)), -(-doc_lengths // capacity))
        piece = rank_within_groups(doc_idx)
        lengths = np.minimum(doc_lengths[doc_idx] - piece * capacity, capacity)
        yield batch["doc_id"].take(
            doc_idx
        ), piece, piece * capacity, lengths, to_binary_array(
            ids, lengths_to_offsets(lengths)
        )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def bounded_subset_sum(
    lengths: Sequence[int], items_by_length: Mapping[int, Sized], capacity: int
) -> list[int]:
    """Select the lengths with the largest sum that fits in ``capacity``, using each available item at most once.

    ``reachable`` is a bitset in which bit s is set if the sum s can be formed. ``lengths`` must be sorted ascending.
    They are tried longest first, stopping at an exact fit, which saves short items for later bins.
    """
    reachable = 1
    target_bit = 1 << capacity
    history = []
    mask = 2 * target_bit - 1
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        for _ in range(min(len(items_by_length[length]), capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >= target_bit:
            break
    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> total) & 1:
            selected.append(length)
            total -= length
    return selected


def fill_bins(sizes: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin id and offset within that bin.

    Each bin is seeded with the longest remaining item, so that hard-to-fit items are not left until the end (Fleszar
    and Hindi, 2002), and is then filled with the subset of remaining items that leaves the least slack.
    """
    if not all(size is not None and 0 < size <= capacity for size in sizes):
        raise ValueError(f"every length must be from 1 to {capacity}")
    items_by_length = defaultdict(list)
    for item in reversed(range(len(sizes))):
        items_by_length[sizes[item]].append(item)
    lengths = sorted(items_by_length)
    bins, offsets = np.empty((2, len(sizes)), np.int64)

    def assign_item(length: int, bin_id: int, offset: int) -> int:
        item = items_by_length[length].pop()
        bins[item], offsets[item] = bin_id, offset
        if not items_by_length[length]:
            del lengths[bisect_left(lengths, length)]
        return offset + length

    bin_id = 0
    while lengths:
        filled = assign_item(lengths[-1], bin_id, 0)
        for length in bounded_subset_sum(lengths, items_by_length, capacity - filled):
            filled = assign_item(length, bin_id, filled)
        bin_id += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and its ``offset`` in that sequence. Other columns are preserved.

    Pieces are hash-partitioned into ``shards``, each packed by one task. Regardless of input order, each shard gets a
    representative sample of lengths and leaves about one sequence partially filled.
    """
    (shard_col,) = unused_column_names(pieces, "shard")
    shard_id = pmod(xxhash64("doc_id", "piece", "length"), lit(shards)).cast("int")
    sharded = pieces.select(
        *columns_except(pieces, _PLACEMENT), shard_id.alias(shard_col)
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        # Reorder only the lengths. The token ids stay in their original small batches, which avoids a copy.
        order = pc.sort_indices(
            table, [(name, "ascending") for name in ("doc_id", "piece", "length")]
        ).to_numpy()
        bins, offsets = np.empty((2, len(order)), np.int64)
        bins[order], offsets[order] = fill_bins(
            table["length"].take(order).to_pylist(), capacity
        )
        packed = table.append_column(
            "sequence_id", pa.array(bins * shards + table[shard_col][0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets)).drop_columns(shard_col)

    schema = (
        sharded.drop(shard_col)
        .withColumns(dict.fromkeys(_PLACEMENT, lit(None).cast("long")))
        .schema
    )
    return (
        sharded.repartitionById(shards, shard_col)
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema)
    )


def estimate_shard_count(
    docs: DataFrame, capacity: int, pieces_per_shard: int = 16_384
) -> int:
    """Estimate the shards needed for at most about ``pieces_per_shard`` pieces each, assuming >= 1 byte per token."""
    max_pieces = docs.agg(
        F.sum(floor(zeroifnull(octet_length("text")) / capacity) + 1)
    ).first()[0]
    return ceil((max_pieces or 1) / pieces_per_shard)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 4096,
    eos_id: int = 1,
    by_word: bool = False,
) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces`` contiguously into few sequences of at most ``capacity`` tokens.

    A null or empty text becomes the single token ``eos_id``. Every row is packed, including duplicates and rows with a
    null ``doc_id``. Among pieces of equal length, the lower ``doc_id`` is placed first. Other columns are ignored, and
    an empty input returns no rows. Texts are tokenized once and their token ids are shuffled once.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_file, capacity, eos_id, by_word)
    return pack_pieces(pieces, capacity, estimate_shard_count(docs, capacity))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for the attention mask."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
