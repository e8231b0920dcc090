"""Test batched BPE merges against the reference tokenizer on synthetic words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Whitespace

from marquee.llm.queries import WORD_VOCABULARY, vocabulary_file
from marquee.llm.word_merges import extract_word_merges


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(WORD_VOCABULARY)))


def test_encode_plain_matches_tokenizer_ids(tokenizer):
    rng = random.Random(0)
    alphabets = ("a", "ha", "etaoinshrdluETA", "aeßéñøǅÖ", "ΣσςαοΟΐ", "абвеноПЁ")
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 32)))
        for letters in alphabets
        for _ in range(1000)
    ]
    packed_ids = extract_word_merges(tokenizer).encode_plain(words)
    actual = {
        word: np.frombuffer(ids, "<u4").tolist() for word, ids in packed_ids.items()
    }
    assert actual == {
        word: tokenizer.encode(word, add_special_tokens=False).ids for word in words
    }


def test_encode_plain_skips_unsupported_strings(tokenizer):
    merges = extract_word_merges(tokenizer)
    unsupported = ["", "it's", "a1", "İz", "中文", "a" * 33, "<|endoftext|>"]
    assert merges.encode_plain([]) == merges.encode_plain(unsupported) == {}
    assert list(merges.encode_plain([*unsupported, "word"])) == ["word"]


def test_extract_word_merges_returns_none_for_unsupported_tokenizers(tokenizer):
    assert (
        extract_word_merges(
            Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
        )
        is None
    )
    extended_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    extended_tokenizer.add_tokens(["zork"])
    tokenizer.pre_tokenizer = Whitespace()
    assert (
        extract_word_merges(extended_tokenizer) is None
        and extract_word_merges(tokenizer) is None
    )
