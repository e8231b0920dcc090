r"""Vectorized pre-tokenization for byte-level BPE, applied to a whole batch without a regular expression.

BPE merges within slices (pre-tokens), which are the matches of the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each byte is mapped to a symbol that encodes the pattern's lookahead, and each symbol defines a transition function of
a small finite automaton. Function composition is associative, so a doubling prefix scan computes the state after every
byte in a few array operations. The state and the next symbol together determine whether a new slice starts.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.text import LETTER, OTHER, SPACE, byte_classes

# Symbols in addition to the four character classes: the last whitespace before non-whitespace (a literal space or any
# other kind), an apostrophe starting a one- or two-letter contraction, and continuation bytes of multi-byte whitespace.
_LAST_BLANK, _LAST_SPACE, _CONTRACTION_1, _CONTRACTION_2, _SPACE_TAIL = range(4, 9)
_NUM_SYMBOLS = 9

# States in addition to the four that represent a run of one character class.
_FRESH, _AFTER_BLANK, _OWED_1, _OWED_2 = range(4, 8)
_NUM_STATES = 8

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new slice."""
    if symbol == _SPACE_TAIL:
        return state, False
    if symbol in (_LAST_BLANK, _LAST_SPACE):
        return (_AFTER_BLANK if symbol == _LAST_BLANK else _FRESH), True
    if symbol in (_CONTRACTION_1, _CONTRACTION_2):
        if state in (OTHER, _AFTER_BLANK):
            return OTHER, False
        return (_OWED_1 if symbol == _CONTRACTION_1 else _OWED_2), True
    if symbol == LETTER and state in (_OWED_1, _OWED_2):
        return (_FRESH if state == _OWED_1 else _OWED_1), False
    return symbol, state not in (symbol, _AFTER_BLANK)


def _transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Return the transition functions of all symbol strings, single symbols first, and their composition table."""
    functions = [
        tuple(_transition(state, symbol)[0] for state in range(_NUM_STATES))
        for symbol in range(_NUM_SYMBOLS)
    ]
    functions += [(state,) * _NUM_STATES for state in range(_NUM_STATES)]
    for first in functions:
        for second in functions[:_NUM_SYMBOLS]:
            if (composed := tuple(second[state] for state in first)) not in functions:
                functions.append(composed)
    table = [
        [
            functions.index(tuple(second[state] for state in first))
            for second in functions
        ]
        for first in functions
    ]
    return np.array(functions, np.uint8), np.array(table, np.uint8)


_FUNCTIONS, _COMPOSED = _transition_monoid()
_DEPENDS_ON_STATE = (_FUNCTIONS != _FUNCTIONS[:, :1]).any(axis=1)
_RESET = _NUM_SYMBOLS + _FRESH
_STARTS_SLICE = np.array(
    [
        [_transition(state, symbol)[1] for symbol in range(_NUM_SYMBOLS)]
        for state in range(_NUM_STATES)
    ]
)


def _lookup(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel()[rows * np.uint16(table.shape[1]) + columns]


def _to_symbols(
    data: np.ndarray, bounds: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    symbols = byte_classes(data, class_table)
    is_text_end = np.zeros(len(data) + 3, bool)
    is_text_end[bounds] = True

    space_idx = np.flatnonzero(symbols == SPACE)
    space_bytes = data[space_idx]
    next_idx = space_idx + 1 + (space_bytes >= 0xC0) + (space_bytes >= 0xE0)
    is_last = ~is_text_end[next_idx] & (symbols.take(next_idx, mode="clip") != SPACE)
    symbols[space_idx[is_last]] = np.where(
        space_bytes[is_last] == ord(" "), _LAST_BLANK, _LAST_SPACE
    )
    symbols[space_idx[space_bytes & 0xC0 == 0x80]] = _SPACE_TAIL

    apostrophes = np.flatnonzero(data == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                ~is_text_end[matches + offset]
                & (data.take(matches + offset, mode="clip") == letter)
            ]
        symbols[matches] = _CONTRACTION_1 if len(suffix) == 1 else _CONTRACTION_2
    return symbols


def _scan_states(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state after each byte, composing transitions over a doubling window until the result is constant."""
    functions = symbols.copy()
    functions[text_starts] = _COMPOSED[_RESET, symbols[text_starts]]
    window = 1
    # Nearly every position inside a word is unresolved at first, so whole-array operations are cheaper than indexing.
    while window < 4:
        functions[window:] = _lookup(_COMPOSED, functions[:-window], functions[window:])
        window *= 2
    unresolved = np.flatnonzero(_DEPENDS_ON_STATE[functions])
    while len(unresolved):
        functions[unresolved] = _lookup(
            _COMPOSED, functions[unresolved - window], functions[unresolved]
        )
        unresolved = unresolved[_DEPENDS_ON_STATE[functions[unresolved]]]
        window *= 2
    return _FUNCTIONS[:, _FRESH][functions]


def slice_boundaries(
    data: np.ndarray, bounds: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all slice boundaries in ``data``, including the text boundaries in ``bounds``."""
    symbols = _to_symbols(data, bounds, class_table)
    states = _scan_states(symbols, bounds[bounds < len(data)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _lookup(_STARTS_SLICE, states[:-1], symbols[1:])
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
