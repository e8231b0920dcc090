"""Test sequence packing against direct tokenization and brute-force subset sums, using synthetic texts."""

from __future__ import annotations

import random
from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.packing import (
    assemble_sequences,
    fill_bins,
    bounded_subset_sum,
    pack_documents,
    pack_pieces,
)
from marquee.llm.queries import WORD_VOCABULARY, vocabulary_file
from marquee.runtime import checkpoint
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.rows import collect_records


def collect_sequences(pieces: list[dict], capacity: int) -> dict[int, list[dict]]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences: dict[int, list[dict]] = {}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        preceding = sequences.setdefault(piece["sequence_id"], [])
        assert (
            piece["offset"]
            == sum(other["length"] for other in preceding)
            <= capacity - piece["length"]
        )
        preceding.append(piece)
    return sequences


@pytest.mark.parametrize(
    ("vocabulary", "by_word"), [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_packed_pieces_preserve_document_token_ids(spark, vocabulary, by_word):
    rng = random.Random(0)
    fragments = [*"aZ.,'s1 \n\x00\x1c\xa0İΣé😀中", "é", "<|endoftext|>", "'ll"]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (202, "a " * 255),
        (203, "a " * 256),
        (204, generate_text(0, 20_000)),
    ]
    rows += [(None, "no id"), rows[0]]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "ids", "length", "offset"
    )
    packed = checkpoint(
        pack_documents(docs, vocabulary_file(vocabulary), 256, by_word=by_word)
    )

    tokenizer = Tokenizer.from_file(str(vocabulary_file(vocabulary)))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start // 256, start, ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        )
    pieces = collect_records(packed)
    assert (
        Counter(
            (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in pieces
        )
        == expected
    )
    assert all(len(row["ids"]) == 4 * row["length"] for row in pieces)
    assembled = collect_by_id(assemble_sequences(packed), "sequence_id")
    for sequence_id, parts in collect_sequences(pieces, 256).items():
        assert assembled[sequence_id]["ids"] == b"".join(part["ids"] for part in parts)


def test_packing_wastes_at_most_one_sequence_per_shard_and_ignores_row_order(spark):
    rng = random.Random(1)
    rows = [
        (i, 0, min(ceil(rng.lognormvariate(6.3, 1)), 4096), "mine") for i in range(4000)
    ]
    pieces = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, sequence_id string"
    )
    packed = collect_by_id(pack_pieces(pieces, 4096, shards=3))
    assert (
        len(collect_sequences(list(packed.values()), 4096))
        <= sum(row[2] for row in rows) / 4096 + 3
    )
    assert (
        collect_by_id(pack_pieces(pieces.orderBy("length"), 4096, shards=3)) == packed
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=12), st.integers(0, 100))
def test_bounded_subset_sum_is_optimal(items, capacity):
    counts, sums = Counter(items), {0}
    for item in items:
        sums |= {total + item for total in sums if total + item <= capacity}
    selected = bounded_subset_sum(
        sorted(counts),
        {length: range(count) for length, count in counts.items()},
        capacity,
    )
    assert sum(selected) == max(sums) and Counter(selected) <= counts


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    bins, offsets = fill_bins([4, 4, 3, 3, 3, 3], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 0, 1, 1], [0, 0, 4, 7, 4, 7])


@pytest.mark.parametrize("length", [0, 11, None])
def test_fill_bins_raises_on_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        fill_bins([length], 10)
