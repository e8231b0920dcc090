"""Test byte-level BPE against the pre-tokenization regex and tiktoken, using synthetic random text."""

from __future__ import annotations

import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import text as text_arrays
from marquee.llm.byte_bpe import ByteBpe
from marquee.llm.pretokenize import slice_boundaries
from marquee.llm.queries import BYTE_VOCABULARY, vocabulary_file
from marquee.llm.text import (
    LETTER,
    NUMBER,
    SPACE,
    lengths_to_offsets,
    class_table,
    to_binary_array,
    encode_slices,
    flatten,
)
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"''   strevmldS1²é中😀!.\n\t\x00\x1c\x85\xa0 　́",
    "'ll",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_file(vocabulary_file(BYTE_VOCABULARY))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_pretokenized_slices_match_regex(texts):
    data, bounds = flatten(pa.array(texts, pa.string()))
    slices = to_binary_array(
        data, slice_boundaries(data, bounds, class_table())
    ).to_pylist()
    assert slices == [
        match.encode()
        for text in texts
        for match in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched = set(map(ord, bytes(reference.encode_ordinary(all_chars)).decode()))
    assert len(matched ^ set((class_table() == kind).nonzero()[0].tolist())) == 0


def test_token_ids_match_tiktoken_and_round_trip(spark, codec):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 60))) for _ in range(1500)
    ]
    texts += [
        None,
        generate_text(0, 50_000, "bb"),
        "a" * 20_001,
        "'s" * 9_000,
        "!" + "'ll" * 999,
        " " * 5_000 + "x",
    ]
    docs = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id")]
    )
    actual = collect_by_id(
        codec.decode(codec.encode(with_clashing_columns(docs, "ids", "decoded")))
    )
    reference = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )
    assert len(actual) == len(texts) + 1
    for row in actual.values():
        text = row["text"] or ""
        assert (row["ids"], row["decoded"]) == (
            reference.encode_ordinary(text),
            text.encode(),
        )
        assert (
            row["offsets"]
            == lengths_to_offsets(
                [*map(len, reference.decode_tokens_bytes(row["ids"]))]
            )[:-1].tolist()
        )


def test_decode_returns_null_for_invalid_token_ids(spark, codec):
    a_id = codec.ranks[b"a"]
    lead_byte_id = codec.ranks[b"\xc3"]
    id_lists = [
        [a_id, lead_byte_id],
        None,
        [],
        [a_id, None],
        [-1],
        [a_id, 10**6],
        [a_id],
    ]
    actual = collect_by_id(
        codec.decode(
            spark.createDataFrame(enumerate(id_lists), "doc_id long, ids array<int>")
        )
    )
    assert [actual[i]["decoded"] for i in range(len(id_lists))] == [
        b"a\xc3",
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(text_arrays, "_MEMO_ENTRIES", 8)
    cache, cache_misses = {}, []

    def encode(slices: list[bytes]) -> list[bytes]:
        cache_misses.extend(slices)
        return [piece + bytes(3) for piece in slices]

    for start in range(1, 60, 2):
        batch = [0, start, start + 1, start]
        assert (
            encode_slices(pa.array([bytes([byte]) for byte in batch]), cache, encode)[
                0
            ].tolist()
            == batch
        )
        assert len(cache) <= 8
    assert len(cache_misses) == len(set(cache_misses))


def test_rejects_vocabulary_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        ByteBpe({b"a": 0})
