"""Cutting texts into parts that a tokenizer encodes alike alone and in their text.

Byte-level tokenizers first split a text into words with the space before them, numbers,
punctuation and runs of white space; no token crosses such a border. Parts repeat far more
often than texts, so they are cut out of the raw bytes all at once, and each distinct part is
encoded once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in one of the ranges, ends included."""
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


WHITE = _table((0x09, 0x0D), (0x20, 0x20))
_ALNUM = _table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
#: Without the bar, which special tokens have inside.
_PUNCTUATION = _table((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E))
#: First and last bytes of white space outside ASCII. Spaces between two such characters form one run with them.
_WIDE_WHITE_FIRST, _WIDE_WHITE_LAST = _table((0xC2, 0xC2), (0xE1, 0xE3)), _table((0x80, 0xAF))


@dataclass
class Parts:
    """Parts of several texts in a row."""

    parts: pa.Array  # binary
    ends: np.ndarray  # how many parts there are up to the end of each text


def cut(texts: pa.Array, at_punctuation: bool = False) -> Parts:
    """Cut texts before each single space between words; with ``at_punctuation`` also before
    single line breaks and tabs, and between a letter or digit and the punctuation after it.
    """
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, "<i4")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(texts) else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    border = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        white = WHITE[data]
        space = white if at_punctuation else data == 0x20
        at = np.flatnonzero(space[1:-1] & ~white[:-2] & ~white[2:]) + 1
        at = at[~(_WIDE_WHITE_LAST[data[at - 1]] & _WIDE_WHITE_FIRST[data[at + 1]])]
        border[at] = True
        if at_punctuation:
            border[1:-1] |= _ALNUM[data[:-1]] & _PUNCTUATION[data[1:]]
    border[offsets] = True
    at = np.flatnonzero(border)
    # a space at either end of a text belongs to the part beside it
    parts = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype("<i4")), pa.py_buffer(data)])
    return Parts(parts, np.searchsorted(at, offsets[1:]))


def joinable(parts: list[bytes]) -> np.ndarray:
    """Parts that may stand in a row with each other without changing any border: those that
    begin with one space before a word and don't end in white space."""
    return np.fromiter(
        (len(p) > 1 and p[0] == 0x20 and not WHITE[p[1]] and not _WIDE_WHITE_FIRST[p[1]] and not WHITE[p[-1]] for p in parts), bool, len(parts)
    )


class Lists:
    """Lists of numbers, kept in a row; new ones are added at the end."""

    def __init__(self, kind: type = np.int32) -> None:
        self._values, self._ends, self.n = np.empty(1 << 16, kind), np.zeros(1 << 12, np.int64), 0

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        first, n = self._ends[self.n], len(counts)
        while first + len(values) > len(self._values):
            self._values = np.concatenate([self._values, np.empty_like(self._values)])
        while self.n + n >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.empty_like(self._ends)])
        self._values[first : first + len(values)] = values
        self._ends[self.n + 1 : self.n + n + 1] = first + np.cumsum(counts)
        self.n += n

    def take(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of some lists in a row, and how many each list has."""
        starts = self._ends[index]
        counts = self._ends[index + 1] - starts
        ends = np.cumsum(counts)
        return self._values[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)], counts
