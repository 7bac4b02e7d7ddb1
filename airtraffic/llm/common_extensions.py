"""How far two places of a word sequence go on alike, for many pairs of places at once.

Only suffixes at the places of a difference cover are sorted. For any two places, a shift
below the cover's period brings both onto covered places, so a query compares a few words up
to there, looks up the rest as the smallest value in a range of the sorted suffixes' common
lengths, and compares a few words after it.
"""

from __future__ import annotations

import numpy as np

#: A difference cover: every residue is the difference of two of its members, modulo PERIOD.
PERIOD, COVER = 13, (0, 1, 3, 9)


def _shifts() -> np.ndarray:
    """For each two residues, the smallest shift that brings both into the cover."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    return np.array([[np.flatnonzero(inside[a : a + PERIOD] & inside[b : b + PERIOD])[0] for b in range(PERIOD)] for a in range(PERIOD)])


def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs and in the order of the pairs."""
    return np.unique(first.astype(np.int64) * (int(second.max()) + 2) + second + 1, return_inverse=True)[1]


class CommonExtensions:
    """Answers over a sequence of numbers in which each text ends with a number of its own."""

    def __init__(self, codes: np.ndarray) -> None:
        own = codes.min() - 1 - np.arange(3 * PERIOD) if len(codes) else -np.arange(3 * PERIOD)
        self._codes = codes = np.concatenate([codes, own])
        self._shift = _shifts()
        at = np.arange(len(codes) - PERIOD)
        self._places = places = at[np.isin(at % PERIOD, COVER)]
        self._number = np.full(len(codes), -1, np.int64)
        self._number[places] = np.arange(len(places))
        blocks = np.lib.stride_tricks.sliding_window_view(codes, PERIOD)[places]
        rank = np.unique(np.ascontiguousarray(blocks).view(f"V{PERIOD * codes.itemsize}").ravel(), return_inverse=True)[1]
        ranks, width = [rank], 1
        while rank.max() + 1 < len(places):
            rank = _numbered(rank, self._later(rank, np.arange(len(places)), width))
            ranks.append(rank)
            width *= 2
        self._rank = rank
        order = np.argsort(rank)
        self._table = self._ranges(self._alike(ranks, order[:-1], order[1:]))

    def _later(self, rank: np.ndarray, suffixes: np.ndarray, blocks: int | np.ndarray) -> np.ndarray:
        """Rank of what follows so many blocks after the suffixes' starts; -1 behind the end."""
        at = self._places[suffixes] + blocks * PERIOD
        number = self._number[np.minimum(at, len(self._codes) - 1)]
        return np.where(number >= 0, rank[number], -1)

    def _alike(self, ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many blocks two suffixes have in common at their starts."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = self._later(ranks[level], a, found)
            found += (same == self._later(ranks[level], b, found)) * (same >= 0) << level
        return found

    @staticmethod
    def _ranges(values: np.ndarray) -> list[np.ndarray]:
        """Row k has the smallest of each 2^k values in a row."""
        table, width = [values], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def _smallest(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The smallest value at a to b - 1, for a < b."""
        found = np.empty(len(a), np.int64)
        level = np.frexp((b - a).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._table[k][a[at]], self._table[k][b[at] - (1 << int(k))])
        return found

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from a and b on, up to ``most``, one by one."""
        found, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(going):
            going = going[self._codes[a[going] + found[going]] == self._codes[b[going] + found[going]]]
            found[going] += 1
            going = going[found[going] < most[going]]
        return found

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from place a on equal those from place b on, for places a < b."""
        shift = self._shift[a % PERIOD, b % PERIOD]
        found = self._compare(a, b, shift)
        on = np.flatnonzero(found == shift)
        x, y = a[on] + shift[on], b[on] + shift[on]
        first, second = self._rank[self._number[x]], self._rank[self._number[y]]
        blocks = self._smallest(np.minimum(first, second), np.maximum(first, second)) * PERIOD
        found[on] += blocks + self._compare(x + blocks, y + blocks, np.full(len(on), PERIOD))
        return found
