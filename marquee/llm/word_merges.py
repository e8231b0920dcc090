"""Vectorized BPE merges for batches of short alphabetic words, several times faster than encoding word by word."""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marquee.llm.text import to_binary_array, flatten

# Lower code points cover the Latin, Greek and Cyrillic letters, which are stable across recent Unicode versions.
_FIRST_UNSUPPORTED_CHAR = chr(0x530)
_MAX_WORD_LENGTH = 32


def _is_plain(word: str) -> bool:
    return (
        len(word) <= _MAX_WORD_LENGTH
        and word.isalpha()
        and (word.isascii() or max(word) < _FIRST_UNSUPPORTED_CHAR)
    )


class WordMerges(NamedTuple):
    """BPE lookup tables: word-internal and word-final byte token IDs, merge pairs in rank order, and merged IDs."""

    tokenizer: Tokenizer
    inner_ids: np.ndarray
    final_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray

    def encode_plain(self, strings: list[str]) -> dict[str, bytes]:
        """Return packed token IDs for strings that are short words of supported letters before and after normalization."""
        words = list(filter(_is_plain, strings))
        normalizer = self.tokenizer.normalizer
        normalized = (
            normalizer.normalize_str(" ".join(words)).split(" ")
            if normalizer is not None
            else words
        )
        normalized_by_word = {
            word: form
            for word, form in zip(words, normalized)
            if form == word or _is_plain(form)
        }
        if len(normalized) != len(words) or not normalized_by_word:
            return {}
        ids = self._merge(pa.array(list(normalized_by_word.values()), pa.string()))
        return dict(
            zip(normalized_by_word, ids.to_numpy(zero_copy_only=False), strict=True)
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges and return each word's packed token IDs.

        Words with the same token count form the rows of a matrix. Each row merges its best-ranked pair and moves to
        the next narrower matrix, until no merge applies.
        """
        data, offsets = flatten(words)
        token_ids = self.inner_ids[data]
        lengths = np.diff(offsets)
        ends = offsets[1:] - 1
        token_ids[ends] = self.final_ids[data[ends]]
        rows, word_indices, results, result_indices = (
            np.empty((0, lengths.max()), np.int64),
            np.empty(0, np.int64),
            [],
            [],
        )
        for width in range(lengths.max(), 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            rows = np.vstack(
                [rows, token_ids[offsets[new_indices, None] + np.arange(width)]]
            )
            word_indices = np.append(word_indices, new_indices)
            ranks = np.full(rows.shape, -1, np.int64)
            keys = _pair_keys(rows[:, :-1], rows[:, 1:])
            ranks[:, :-1] = self.pairs.get_indexer(keys.ravel()).reshape(keys.shape)
            # Pairs without a merge have rank -1, which sorts last when viewed as unsigned.
            positions = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), positions]
            done = best_ranks < 0
            results.append(
                to_binary_array(
                    rows[done].astype("<u4").ravel(), np.arange(done.sum() + 1) * width
                )
            )
            result_indices.append(word_indices[done])
            rows, word_indices, positions, best_ranks = (
                values[~done] for values in (rows, word_indices, positions, best_ranks)
            )
            rows[np.arange(len(rows)), positions] = self.merged_ids[best_ranks]
            rows = rows[np.arange(width) != positions[:, None] + 1].reshape(
                len(rows), width - 1
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(result_indices))
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * 2_654_435_761 + right


def _byte_characters() -> list[str]:
    """Return each byte's byte-level BPE character: printable bytes map to themselves, the rest to U+0100 onwards."""
    alphabet = set(ByteLevel.alphabet())
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte) in alphabet else next(fallback_chars)
        for byte in range(256)
    ]


def extract_word_merges(tokenizer: Tokenizer) -> WordMerges | None:
    """Return the merges of a byte-level BPE tokenizer with an end-of-word suffix, or ``None`` if it is unsupported.

    The merges are first validated against the tokenizer's own output on every supported letter, alone and in words.
    """
    model = json.loads(tokenizer.to_str())["model"]
    vocabulary = model["vocab"]
    word_suffix = model.get("end_of_word_suffix")
    has_unsupported_options = any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    if (
        not word_suffix
        or has_unsupported_options
        or any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        return None
    inner_ids, final_ids = (
        np.array([vocabulary.get(char + suffix, -1) for char in _byte_characters()])
        for suffix in ("", word_suffix)
    )
    merge_rules = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in model["merges"]
    ]
    left, right, merged_ids = np.array(merge_rules, np.int64).reshape(-1, 3).T
    merges = WordMerges(
        tokenizer, inner_ids, final_ids, pd.Index(_pair_keys(left, right)), merged_ids
    )
    if min(inner_ids.min(), final_ids.min()) < 0 or not merges.pairs.is_unique:
        return None

    letters = "".join(
        filter(str.isalpha, map(chr, range(ord(_FIRST_UNSUPPORTED_CHAR))))
    )
    actual = merges.encode_plain(
        [
            letters[start : start + size]
            for start in range(len(letters))
            for size in (1, 7)
        ]
    )
    expected = tokenizer.encode_batch_fast(list(actual), add_special_tokens=False)
    return (
        merges
        if list(actual.values())
        == [np.array(encoding.ids, "<u4").tobytes() for encoding in expected]
        else None
    )
