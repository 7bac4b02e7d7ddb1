"""Packing tokenised documents into fixed training windows, by non-negative least squares.

Documents longer than a window are cut into full windows and a rest. How the pieces share
windows is decided on their length histogram alone, which has a fixed number of classes
however many documents there are: all combinations of up to three lengths that fill a
window are enumerated, non-negative least squares finds how often to use each so that the
histogram is used up, the counts are rounded down, and what is left is packed greedily.
Each piece then finds its window from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import stored
from .tokens import word_tokenizer
from .words import slices

WINDOW = 2048
#: Tokens by which lengths are told apart when windows are planned; a window's padding is
#: under this many tokens per piece in it, besides the last few windows.
STEP = 8
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, part int, class int, rank long"


def pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, step: int = STEP, end_id: int = END_ID) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``window`` ids.

    Each piece has its ids (little-endian unsigned 32-bit) and, within its task's part, its
    rank among the pieces of its length class.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(window // step + 1, np.int64)
        for rows in (p for batch in batches for p in slices(batch)):
            yield _cut(rows.column(0), *encoder.encode(rows.column(1)), part, seen)

    def _cut(doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray, part: int, seen: np.ndarray) -> pa.RecordBatch:
        n_docs = len(doc_ids)
        tokens = np.diff(starts) + 1
        ids = np.insert(ids, starts[1:], end_id)
        n = -(-tokens // window)
        doc = np.repeat(np.arange(n_docs), n)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * window
        length = np.minimum(tokens[doc] - start, window)
        offsets = np.concatenate([[0], np.cumsum(length)]) * 4
        kind = -(-length // step)
        order = np.argsort(kind, kind="stable")
        ranks = np.empty(len(doc), np.int64)
        counts = np.bincount(kind, minlength=len(seen))
        ranks[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + seen[kind[order]]
        seen += counts
        data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(ids.astype("<u4"))])
        columns = {
            "doc_id": doc_ids.take(pa.array(doc)), "start": start, "length": length, "ids": data,
            "doc_tokens": tokens[doc], "part": np.full(len(doc), part, np.int32), "class": kind.astype(np.int32), "rank": ranks,
        }
        return pa.RecordBatch.from_pydict(columns)

    schema = PIECES.replace("ids_crc32 long, ", "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, schema).withColumn("ids_crc32", F.crc32("ids"))


@dataclass
class Plan:
    """Windows by kind: ``repeats[k]`` windows hold pieces of the classes ``slots[k]``, in this order."""

    slots: list[tuple[int, ...]]
    repeats: list[int]

    def add(self, slots: tuple[int, ...], repeats: int) -> None:
        self.slots.append(slots)
        self.repeats.append(repeats)


def combinations(n: int) -> list[tuple[int, ...]]:
    """All ways to fill a window of ``n`` steps with one, two or three pieces, longest first."""
    found = [(n,)] + [(n - b, b) for b in range(1, n // 2 + 1)]
    return found + [(n - b - c, b, c) for c in range(1, n // 3 + 1) for b in range(c, (n - c) // 2 + 1)]


def least_squares(uses: np.ndarray, wanted: np.ndarray, rounds: int = 600) -> np.ndarray:
    """x >= 0 with uses @ x close to wanted, by accelerated projected gradient steps."""
    gram, target = uses @ uses.T, uses.T @ wanted
    step = 1 / np.linalg.eigvalsh(gram)[-1]
    x = y = np.zeros(uses.shape[1])
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, y - step * (uses.T @ (uses @ y) - target))
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        x, y = new, new + (last - 1) / t * (new - x)
    return x


def plan_windows(counts: np.ndarray) -> Plan:
    """Decide how ``counts[c]`` pieces of each class c, of c steps, share windows of len(counts) - 1 steps."""
    n, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), Plan([], [])
    if not left.sum():
        return plan
    ways = combinations(n)
    uses = np.zeros((n, len(ways)))
    for k, way in enumerate(ways):
        np.add.at(uses[:, k], np.array(way) - 1, 1)
    share = least_squares(uses, left[1:] / left.sum()) * left.sum()
    for k in np.argsort(-share, kind="stable"):
        need = uses[:, k].astype(np.int64)
        used = need > 0
        if (repeats := min(int(share[k]), int((left[1:][used] // need[used]).min()))) > 0:
            plan.add(ways[k], repeats)
            left[1:] -= repeats * need
    while left.any():
        plan.add(*_fullest(left))
    return plan


def _fullest(left: np.ndarray) -> tuple[tuple[int, ...], int]:
    """Fill a window with the longest pieces that still fit; repeat it as often as they last. Takes them from ``left``."""
    room, need = len(left) - 1, np.zeros_like(left)
    while (fits := np.flatnonzero((left > need)[: room + 1])).size:
        c = int(fits[-1])
        k = min(room // c, int(left[c] - need[c]))
        need[c] += k
        room -= k * c
    used = np.flatnonzero(need)
    repeats = int((left[used] // need[used]).min())
    left -= repeats * need
    return tuple(int(c) for c in used[::-1] for _ in range(need[c])), repeats


def _places(plan: Plan, classes: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each class: the first rank of each run of windows, that run's first window, and the slot there."""
    firsts: list[list[tuple[int, int, int]]] = [[] for _ in range(classes)]
    ranks, window = np.zeros(classes, np.int64), 0
    for slots, repeats in zip(plan.slots, plan.repeats, strict=True):
        for slot, c in enumerate(slots):
            firsts[c].append((int(ranks[c]), window, slot))
            ranks[c] += repeats
        window += repeats
    return [tuple(np.array(x, np.int64).reshape(-1, 3).T) for x in firsts]


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, step: int = STEP, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns a row per piece: doc_id, start (the document's ids before it), length, ids,
    ids_crc32 (their checksum), doc_tokens, sequence_id and offset (ids before it in the
    sequence). A null or empty text is its end id alone. Repeated rows are packed each.
    An empty table gives no rows. Other columns are ignored.
    """
    cut = stored(pieces(docs, tokenizer, window, step, end_id), "pieces")
    by_part = cut.groupBy("part", "class").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(by_part.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))), "ranks")
    counts = np.zeros(window // step + 1, np.int64)
    for row in bases.groupBy("class").agg(F.sum("n").alias("n")).collect():  # one row per class: window / step at most
        counts[row["class"]] = row["n"]
    places = _places(plan_windows(counts), len(counts))

    @F.pandas_udf("sequence_id long, slot long")
    def place(kinds: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(kinds)), np.int64)
        for c, at in kinds.groupby(kinds).indices.items():
            first, windows, slots = places[c]
            rank = ranks.to_numpy()[at]
            k = np.searchsorted(first, rank, side="right") - 1
            out[:, at] = windows[k] + rank - first[k], slots[k]
        return pd.DataFrame({"sequence_id": out[0], "slot": out[1]})

    ranked = cut.join(bases.select("part", "class", "base"), ["part", "class"])
    placed = ranked.withColumn("place", place("class", F.col("rank") + F.col("base"))).select("*", "place.*")
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        "doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the stored documents lies in the training sequences."""
    return pack(read_table(spark, root, "documents"), default_tokenizer()).drop("ids")
