"""Words of many texts at once, as numbers: for operators that compare words, not letters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes handled at a time, whatever a batch holds; one text may be longer.
SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Words between ASCII white space, of several texts in a row."""

    index: np.ndarray  # of each word, in ``distinct``
    distinct: pa.Array
    n: np.ndarray  # words of each text

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.n)), self.n)

    @property
    def position(self) -> np.ndarray:
        """Each word's place in its text, from 0."""
        return np.arange(len(self.index)) - np.repeat(np.cumsum(self.n) - self.n, self.n)

    def with_letters(self) -> Words:
        """Only the words that have a letter or digit."""
        good = pc.match_substring_regex(self.distinct, r"[\pL\pN]").to_numpy(zero_copy_only=False)[self.index]
        return Words(self.index[good], self.distinct, np.bincount(self.text[good], minlength=len(self.n)))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        found = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))
        return found[self.index] if len(found) else np.empty(0, np.uint64)


def split_words(texts: pa.Array) -> Words:
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
    count = np.concatenate([[0], np.cumsum(real)])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False)[real], coded.dictionary, np.diff(count[ends]))


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most`` bytes, so that memory doesn't follow the batch size.

    Arrow keeps freed memory for later; after the last part it is given back, since the worker may stay idle.
    """
    size = max(1, batch.num_rows * most // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, size):
        yield batch.slice(at, size)
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))
