"""Tokenize a batch of texts into case-folded terms and hash them using vectorized operations."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

END_OF_TEXT = 0

_SPACE, _WORD, _PUNCTUATION, _ALONE = range(4)
# Kana and ideographs are written without spaces, so each character is its own term.
_UNSPACED_SCRIPTS = (
    (0x3041, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
_BASIC_PLANE = 0x10000
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Terms:
    """Concatenated terms of several texts. Each text ends with the sentinel hash `END_OF_TEXT`."""

    hashes: np.ndarray
    text_ends: np.ndarray
    _characters: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], punctuation: bool) -> "Terms":
        """Tokenize into runs of letters, digits and marks and, optionally, runs of punctuation."""
        casefolded = [text.decode(errors="replace").casefold() + "\0" for text in texts]
        code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), np.uint32)
        sentinel_offsets = (
            np.cumsum([len(text) for text in casefolded], dtype=np.int64) - 1
        )
        char_classes = _classify_characters(punctuation).take(code_points)
        char_classes[sentinel_offsets] = _ALONE

        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
            char_classes[1:] == _ALONE
        )
        boundaries = np.flatnonzero(is_boundary)
        term_runs = np.flatnonzero(char_classes.take(boundaries[:-1]))
        starts = boundaries.take(term_runs)
        ends = boundaries.take(term_runs + 1)

        hashes = _hash_ranges(code_points, starts, ends)
        text_ends = np.searchsorted(starts, sentinel_offsets)
        hashes[text_ends] = END_OF_TEXT
        return cls(hashes, text_ends, code_points, starts, ends)

    @property
    def text_starts(self) -> np.ndarray:
        return np.concatenate(([0], self.text_ends + 1))[:-1]

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the terms as UTF-32 bytes, for comparisons that cannot risk hash collisions."""
        bounds = zip(self._starts[start:stop].tolist(), self._ends[start:stop].tolist())
        return [
            self._characters[term_start:term_end].tobytes()
            for term_start, term_end in bounds
        ]


@cache
def _classify_characters(punctuation: bool) -> np.ndarray:
    default_class = _PUNCTUATION if punctuation else _SPACE
    char_classes = np.full(sys.maxunicode + 1, default_class, np.uint8)
    char_classes[:_BASIC_PLANE] = [
        (
            _SPACE
            if character.isspace()
            else _WORD if _is_word_character(character) else default_class
        )
        for character in map(chr, range(_BASIC_PLANE))
    ]
    for start, stop in _UNSPACED_SCRIPTS:
        char_classes[start:stop] = _ALONE
    return char_classes


def _is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LNM"


def _hash_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return an odd 32-bit polynomial hash of each range, using prefix sums over all values."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(values))
    hashes = (prefix_sums.take(ends) - prefix_sums.take(starts)) * inverse_powers.take(
        starts
    )
    hashes = (hashes ^ hashes >> 29) * np.uint64(_HASH_BASE)
    return (hashes >> 32).astype(np.uint32) | 1


def _powers(base: int, count: int) -> np.ndarray:
    """Return `base` raised to the powers 1 through `count`, modulo 2^64."""
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
