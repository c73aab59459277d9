r"""Executor-side pre-tokenisation: split texts into the pre-tokens that byte-level BPE merges independently.

The pre-tokens are the matches of the standard pattern,
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, found without a regular
expression. Each character has a class, and each class has a state transition function.
Function composition is associative, so a parallel prefix scan yields the state at every character.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from quillvec.llm.arrays import from_flat, to_flat
from quillvec.llm.texts import code_points, map_characters

# Character classes. The last whitespace before non-whitespace is a LAST_BLANK, or a LEADING_SPACE if it is a space.
# An apostrophe is a SHORT_QUOTE before s, t, m or d, and a LONG_QUOTE before re, ve or ll.
(
    _LETTER,
    _NUMBER,
    _SYMBOL,
    _BLANK,
    _LAST_BLANK,
    _LEADING_SPACE,
    _SHORT_QUOTE,
    _LONG_QUOTE,
) = _CLASSES = range(8)
# A state is the effective class of the open pre-token's last character. After a LAST_BLANK, no pre-token is open.
_CLOSED = _LAST_BLANK

# Letters and numbers added in Unicode 16.0, which Python only supports from version 3.14.
_NEWER_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E "
    "11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
)
_NEWER_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
_NEWER = [
    (range(int(bounds[0], 16), int(bounds[-1], 16) + 1), char_class)
    for char_class, spans in ((_LETTER, _NEWER_LETTERS), (_NUMBER, _NEWER_NUMBERS))
    for bounds in (span.split("-") for span in spans.split())
]


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cn":
        return next(
            (char_class for span, char_class in _NEWER if ord(character) in span),
            _SYMBOL,
        )
    if character in "\t\n\v\f\r\x85":
        return _BLANK
    return {"L": _LETTER, "N": _NUMBER, "Z": _BLANK}.get(category[0], _SYMBOL)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character of this class, and whether the character starts a new pre-token."""
    if state in (_LONG_QUOTE, _SHORT_QUOTE) and char_class == _LETTER:
        return (_SHORT_QUOTE if state == _LONG_QUOTE else _CLOSED), False
    base_class = _SYMBOL if char_class in (_SHORT_QUOTE, _LONG_QUOTE) else char_class
    if base_class in (_LETTER, _NUMBER, _SYMBOL, _BLANK) and state in (
        base_class,
        _LEADING_SPACE,
    ):
        return base_class, False
    return char_class, True


def _transition_functions() -> list[tuple[int, ...]]:
    """Return the transition function of each class, then their start-of-text variants, then all their compositions."""
    functions = [
        tuple(_transition(state, char_class)[0] for state in _CLASSES)
        for char_class in _CLASSES
    ]
    functions += [(char_class,) * len(_CLASSES) for char_class in _CLASSES]
    for first in functions:
        composed = {
            tuple(second[state] for state in first)
            for second in functions[: len(_CLASSES)]
        }
        functions += sorted(composed.difference(functions))
    return functions


_TRANSITIONS = _transition_functions()
_COMPOSITION_TABLE = np.array(
    [
        _TRANSITIONS.index(tuple(second[state] for state in first))
        for first in _TRANSITIONS
        for second in _TRANSITIONS
    ],
    np.uint16,
)
_STARTS_SLICE = np.array(
    [
        _transition(prefix[_CLOSED], char_class)[1]
        for prefix in _TRANSITIONS
        for char_class in _CLASSES
    ]
)


def _scan(functions: np.ndarray) -> np.ndarray:
    """Return the composition of every prefix of ``functions``, using O(n) work and O(log n) steps."""
    if len(functions) < 2:
        return functions
    odd_prefixes = _scan(
        _COMPOSITION_TABLE.take(functions[:-1:2] * len(_TRANSITIONS) + functions[1::2])
    )
    prefixes = np.empty_like(functions)
    prefixes[0], prefixes[1::2] = functions[0], odd_prefixes
    prefixes[2::2] = _COMPOSITION_TABLE.take(
        prefixes[1:-1:2] * len(_TRANSITIONS) + functions[2::2]
    )
    return prefixes


def _classify_characters(codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = map_characters(codepoints, _character_class, np.uint8)
    is_last_blank = np.append((classes[:-1] == _BLANK) & (classes[1:] != _BLANK), False)
    is_last_blank[offsets - 1] = False
    is_leading_space = is_last_blank & (codepoints == ord(" "))
    classes += is_last_blank * np.uint8(
        _LAST_BLANK - _BLANK
    ) + is_leading_space * np.uint8(_LEADING_SPACE - _LAST_BLANK)

    quotes = np.flatnonzero(codepoints == ord("'"))
    n_remaining = offsets[offsets.searchsorted(quotes, "right")] - quotes
    lookahead = [
        np.where(
            n_remaining > distance, codepoints.take(quotes + distance, mode="clip"), 0
        )
        for distance in (1, 2)
    ]
    for suffix in ("s", "t", "m", "d", "re", "ve", "ll"):
        has_suffix = np.all(
            [
                next_chars == ord(letter)
                for next_chars, letter in zip(lookahead, suffix)
            ],
            axis=0,
        )
        classes[quotes[has_suffix]] = _SHORT_QUOTE if len(suffix) == 1 else _LONG_QUOTE
    return classes


def pretokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pre-tokens of valid UTF-8 strings as a view of their bytes, and each string's offsets into them."""
    data, byte_offsets = to_flat(texts)
    if not len(data):
        return pa.array([], pa.binary()), byte_offsets
    codepoints, offsets = code_points(texts)
    classes = _classify_characters(codepoints, offsets)
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    functions = classes.astype(np.uint16)
    functions[text_starts] += len(_CLASSES)
    is_boundary = np.ones(len(codepoints) + 1, bool)
    is_boundary[1:-1] = _STARTS_SLICE.take(
        _scan(functions)[:-1] * len(_CLASSES) + classes[1:]
    )
    is_boundary[text_starts] = True
    char_byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
    pretoken_offsets = char_byte_offsets.take(np.flatnonzero(is_boundary))
    return from_flat(data, pretoken_offsets), pretoken_offsets.searchsorted(
        byte_offsets
    )
