"""Compact document fingerprints: one-permutation MinHash.

Each word shingle is hashed once; the hash's top bits choose a bin, and each bin keeps its
smallest hash. A bin that stays empty borrows from others, probed in a random order of its
own, until one is filled (optimal densification), and hashes what it finds with its own number,
so that bins with the same source don't agree by accident together. Of each bin only the low 8 bits are kept;
the likeness of two fingerprints corrects for the chance that these agree by accident.

Everything is built-in column functions on a row's own text: no shuffle, no Python.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
#: Bins that an empty bin tries one by one before it compares all that are filled.
PROBES = 12
_LOW = (1 << 56) - 1
_WHITE = " \t\n\x0b\x0c\r"


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _filled(value: Column) -> Column:
    """The bin's smallest hash, or null if it has none but the mark that every bin starts with."""
    return F.when(value.bitwiseAND(F.lit(_LOW)) != F.lit(_LOW), value)


def _borrowed(bins: Column, filled: Column, i: Column) -> Column:
    """What bin i keeps: its own hash, else that of the first filled bin in its random order, hashed with i."""
    shuffled = random.Random(BINS)
    orders = [F.lit([shuffled.randrange(BINS) for _ in range(BINS)]) for _ in range(PROBES)]
    tried = [_filled(F.get(bins, F.get(order, i))) for order in orders]
    rest = F.array_min(F.transform(filled, lambda v: F.struct(F.xxhash64(F.shiftrightunsigned(v, 56), i), v.alias("value"))))["value"]
    return F.coalesce(_filled(F.get(bins, i)), F.xxhash64(F.coalesce(*tried, rest), i))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the fingerprint of ``text``, an array of one byte for each bin.

    Shingles are five words between white space; a shorter text is one shingle. A text
    without words (null, empty, blank) has -128 in every bin.
    """
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(_WHITE))
    words = F.array_remove(F.split(trimmed, r"[ \t-\r]+"), "")
    step = df.select("*", words.alias(f"{name}_words"))
    w = F.col(f"{name}_words")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - (SHINGLE_WORDS - 1)))
    hashes = F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))).otherwise(F.array().cast("array<bigint>"))
    marks = F.lit([_signed(k << 56 | _LOW) for k in range(BINS)])
    step = step.select("*", F.sort_array(F.concat(hashes, marks)).alias(f"{name}_sorted")).drop(f"{name}_words")
    s = F.col(f"{name}_sorted")
    first = F.filter(s, lambda h, i: (i == 0) | (F.shiftrightunsigned(h, 56) != F.shiftrightunsigned(F.get(s, i - 1), 56)))
    step = step.select("*", first.alias(f"{name}_bins")).drop(f"{name}_sorted")
    b = F.col(f"{name}_bins")
    step = step.select("*", F.filter(b, lambda v: _filled(v).isNotNull()).alias(f"{name}_filled"))
    f = F.col(f"{name}_filled")
    low = F.transform(b, lambda _, i: (F.coalesce(_borrowed(b, f, i), F.lit(0)).bitwiseAND(F.lit(255)) - 128).cast("tinyint"))
    return step.select("*", F.when(F.size(f) > 0, low).otherwise(F.array_repeat(F.lit(-128).cast("tinyint"), BINS)).alias(name)).drop(f"{name}_bins", f"{name}_filled")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of shingles that two texts have in common, from 0 to 1."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(BINS)
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as a string of two hex digits for each bin."""
    digits = F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long") + 128), 2, "0"))
    return F.lower(F.array_join(digits, ""))
