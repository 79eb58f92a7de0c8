r"""Byte-level BPE pre-tokenization without a regex engine.

Texts are split into pieces that BPE merges cannot cross, as matched by the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern's lookahead is encoded in each code point's character class, so an eight-state automaton
can find the boundaries. Each class defines a state transition function. Function composition is
associative, so a prefix scan computes the state at every position in a batch with a few array
operations (Hillis and Steele, "Data parallel algorithms").

The scan runs over UTF-8 bytes. Continuation bytes get their code point's base class, without
lookahead, which keeps them in the same piece as the leading byte.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from offerloom.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    utf8_byte_offsets,
    character_classes,
)
from offerloom.llm.segments import from_strings, to_binaries

# Suffixes that form a single piece with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Lookahead classes: the last whitespace character (a space or any other kind) before
# non-whitespace, and an apostrophe before a one- or two-letter contraction suffix.
_LAST_SPACE, _LAST_WHITE, _APOSTROPHE_1, _APOSTROPHE_2 = range(4, 8)
_CLASSES = range(8)

_STATES = range(8)
(
    _DONE,
    _IN_LETTERS,
    _IN_NUMBERS,
    _IN_OTHERS,
    _IN_WHITE,
    _AFTER_SPACE,
    _ONE_LEFT,
    _TWO_LEFT,
) = _STATES

# Class -> next state, for a code point that starts a new piece.
_START_TRANSITIONS = {
    OTHER: _IN_OTHERS,
    LETTER: _IN_LETTERS,
    NUMBER: _IN_NUMBERS,
    WHITE: _IN_WHITE,
    _LAST_SPACE: _AFTER_SPACE,
    _LAST_WHITE: _IN_WHITE,
    _APOSTROPHE_1: _ONE_LEFT,
    _APOSTROPHE_2: _TWO_LEFT,
}
# Class -> {current state: next state}, for a code point that continues the current piece.
_CONTINUE_TRANSITIONS = {
    OTHER: {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS},
    LETTER: {
        _IN_LETTERS: _IN_LETTERS,
        _AFTER_SPACE: _IN_LETTERS,
        _TWO_LEFT: _ONE_LEFT,
        _ONE_LEFT: _DONE,
    },
    NUMBER: {_IN_NUMBERS: _IN_NUMBERS, _AFTER_SPACE: _IN_NUMBERS},
    WHITE: {_IN_WHITE: _IN_WHITE},
    _LAST_SPACE: {},
    _LAST_WHITE: {},
    _APOSTROPHE_1: {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS},
    _APOSTROPHE_2: {_IN_OTHERS: _IN_OTHERS, _AFTER_SPACE: _IN_OTHERS},
}
# Transitions composed at every position before doubling starts; enough to resolve most states.
_TYPICAL_SPAN = 3


class _Automaton:
    """Lookup tables for the transition functions and all their compositions, by one-byte id."""

    def __init__(self) -> None:
        transitions = [
            tuple(
                _CONTINUE_TRANSITIONS[c].get(state, _START_TRANSITIONS[c])
                for state in _STATES
            )
            for c in _CLASSES
        ]
        reset = (_DONE,) * len(_STATES)
        functions = list(dict.fromkeys([reset, *transitions]))
        for first in functions:
            compositions = {self._then(first, second) for second in transitions}
            functions.extend(sorted(compositions.difference(functions)))

        self.of_class = np.array(
            [functions.index(transition) for transition in transitions], np.uint8
        )
        self.reset = functions.index(reset)
        self.composed = np.array(
            [[functions.index(self._then(a, b)) for b in functions] for a in functions],
            np.uint8,
        )
        self.is_constant = np.array([len(set(function)) == 1 for function in functions])
        # Both tables are indexed by (function id, class), which packs into a single byte.
        self.extended = self.composed[:, self.of_class]
        self.opens = np.array(
            [
                [function[_DONE] not in _CONTINUE_TRANSITIONS[c] for c in _CLASSES]
                for function in functions
            ]
        )

    @staticmethod
    def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def boundaries(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a piece."""
        # Entry i is the composition of the ``span`` transitions before position i. A constant
        # function ignores earlier input, so that entry is final. Every text starts with one.
        scan = np.append(np.uint8(self.reset), _translate_bytes(self.of_class, classes))
        scan[offsets] = self.reset
        for _ in range(_TYPICAL_SPAN - 1):
            scan[1:] = _translate_bytes(
                self.extended, scan[:-1] * len(_CLASSES) + classes
            )
            scan[offsets] = self.reset
        pending = np.flatnonzero(_translate_bytes(~self.is_constant, scan))
        span = _TYPICAL_SPAN
        while len(pending):
            doubled = _lookup_2d(
                self.composed, scan.take(pending - span), scan.take(pending)
            )
            scan[pending] = doubled
            pending = pending.compress(~self.is_constant.take(doubled))
            span = 2 * span
        return _translate_bytes(self.opens, scan[:-1] * len(_CLASSES) + classes)


_automaton = cache(_Automaton)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts as UTF-8 byte slices, and each text's offset into them."""
    data, offsets = from_strings(texts)
    is_start = _automaton().boundaries(_classify_characters(data, offsets), offsets)
    starts = np.flatnonzero(np.append(is_start, True))
    return to_binaries(data, starts), np.searchsorted(starts, offsets)


def _classify_characters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = _translate_bytes(character_classes()[:0x80], data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        str(data[non_ascii], "utf-8").encode("utf-32-le"), "<u4"
    )
    byte_offsets = utf8_byte_offsets(data[non_ascii])
    classes[non_ascii] = np.repeat(
        character_classes().take(code_points), np.diff(byte_offsets)
    )

    is_whitespace = classes == WHITE
    is_non_whitespace = np.append(~is_whitespace, False)
    is_non_whitespace[offsets] = False
    is_last = is_whitespace & is_non_whitespace[1:]
    # For multi-byte whitespace, move the flag from the last byte to the leading byte.
    flagged = np.flatnonzero(is_last[non_ascii[byte_offsets[1:] - 1]])
    (
        is_last[non_ascii[byte_offsets[flagged + 1] - 1]],
        is_last[non_ascii[byte_offsets[flagged]]],
    ) = (False, True)
    is_space = data == ord(" ")
    classes += (is_last & is_space) * np.uint8(_LAST_SPACE - WHITE)
    classes += (is_last & ~is_space) * np.uint8(_LAST_WHITE - WHITE)

    apostrophes = np.flatnonzero(data == ord("'"))
    text_ends = offsets[np.searchsorted(offsets, apostrophes, "right")]
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < text_ends]
        for distance, letter in enumerate(suffix, 1):
            matches = matches[data[matches + distance] == ord(letter)]
        classes[matches] = _APOSTROPHE_1 if len(suffix) == 1 else _APOSTROPHE_2
    return classes


def _translate_bytes(table: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Compute ``table.take(indexes)`` for one-byte values and indexes, without upcasting."""
    return np.frombuffer(
        bytearray(indexes).translate(table.tobytes().ljust(256)), table.dtype
    )


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute ``table[rows, columns]`` for byte indexes, using a flat ``take`` for speed."""
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)
