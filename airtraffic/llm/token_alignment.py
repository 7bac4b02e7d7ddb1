"""Aligning two tokenizers' tokens over the same texts, and counting which tokens meet.

Tokens of two vocabularies are linked where their bytes overlap. After tokenising with both,
places where tokens of both end and both next tokens begin with a space are anchors: nothing
overlaps across them. They split a text into short windows of token ids, which repeat from
text to text, so each distinct pair of id tuples is aligned once and remembered.

How often two ids are linked in the whole corpus is counted by Spark. Each slice of texts
sends its distinct id pairs once, and gets back the counts of these pairs only, so nothing
that grows with the corpus is gathered in one place.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import stored
from .part_tokens import ByteTokenizer, PieceTokenizer
from .text_cuts import Lists, cut
from .words import slices

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text parts and windows that a worker remembers at most; beyond that it starts afresh.
MAX_PARTS = 150_000
#: Text bytes whose id pairs are sent together.
SLICE_BYTES = 2 << 20
_PAIRS, _WINDOWS, _TEXTS = range(3)
_TOTALS = ("n_a", "n_b", "n_groups", "n_links")


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each list, of lists in a row."""
    ends = np.append(0, np.cumsum(values))[np.append(0, np.cumsum(counts))]
    return np.diff(ends)


class Windows:
    """Alignments of distinct windows, found by their id tuples."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer, max_windows: int = MAX_PARTS) -> None:
        self._first, self._second, self._max = first, second, max_windows
        # ids as text with what follows them: inside a group, at the end of its part, and at a window's end
        self._names = [[np.array([f"{i}{end}" for i in range(t.vocabulary)], object) for end in ends] for t, ends in ((first, ",|"), (second, ",;\n"))]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self.links, self.totals, self.groups = Lists(np.int64), Lists(np.int64), []

    def find(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        """The number of each window, given both tokenizers' ids in a row and how many each window has."""
        if len(self._known) > self._max:
            self._forget()
        tuples = np.empty(len(a) + len(b) + len(n_a), "<i4")  # a window's first ids, -1, its second ids
        window_a, window_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        tuples[np.arange(len(a)) + (before_b + np.arange(len(n_a)))[window_a]] = a
        tuples[before_a + before_b + n_a + np.arange(len(n_a))] = -1
        tuples[np.arange(len(b)) + (before_a + n_a + np.arange(len(n_b)) + 1)[window_b]] = b
        ends = (np.cumsum(n_a + n_b + 1) * 4).tolist()
        data = tuples.tobytes()
        keys = [data[x:y] for x, y in zip([0, *ends], ends)]
        new = np.array([i for i, k in enumerate(keys) if k not in self._known], np.int64)
        if len(new):
            mark = np.zeros(len(n_a), bool)
            mark[new] = True
            self._align(a[mark[window_a]], n_a[new], b[mark[window_b]], n_b[new])
            self._known.update(zip((keys[i] for i in new), range(len(self._known), len(self._known) + len(new)), strict=True))
        return np.fromiter(map(self._known.__getitem__, keys), np.int64, len(keys))

    def _align(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> None:
        end_a, end_b = np.cumsum(self._first.sizes[a]), np.cumsum(self._second.sizes[b])
        ends = np.union1d(end_a, end_b)  # between two ends next to each other lies one token of each
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        window = np.searchsorted(end_a[np.cumsum(n_a) - 1], ends)
        shared = (end_a[at_a] == ends) & (end_b[at_b] == ends)
        n_links = np.bincount(window, minlength=len(n_a))
        self.links.add(a[at_a].astype(np.int64) * self._second.vocabulary + b[at_b], n_links)
        n_groups = np.bincount(window[shared], minlength=len(n_a))
        self.totals.add(np.stack([n_a, n_b, n_groups, n_links], 1).ravel(), np.full(len(n_a), len(_TOTALS)))
        self.groups += self._written(a, b, *(np.searchsorted(ends[shared], e) for e in (end_a, end_b)), np.cumsum(n_b) - 1)

    def _written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, last_b: np.ndarray) -> list[str]:
        """Each window's groups as text, from the ids and the group that each belongs to."""
        (inner_a, end_a), (inner_b, end_b, final_b) = self._names
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = np.where(np.diff(group_a, append=-1) != 0, end_a[a], inner_a[a])
        names = np.where(np.diff(group_b, append=-1) != 0, end_b[b], inner_b[b])
        names[last_b] = final_b[b[last_b]]
        text[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = names
        return "".join(text.tolist()).split("\n")[:-1]


class Aligner:
    """Aligns texts; a space is put before each, as sentence-piece models do themselves."""

    def __init__(self, first: str, second: str, max_parts: int = MAX_PARTS) -> None:
        self.first, self.second = ByteTokenizer(first, True, max_parts), PieceTokenizer(second, max_parts)
        self.windows = Windows(self.first, self.second, max_parts)

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The window numbers of all texts in a row, and how many each text has: none if its tokens don't give back its bytes."""
        found = cut(pc.binary_join_element_wise(pa.scalar(" "), texts, ""))
        coded = found.parts.dictionary_encode()
        parts, index = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy(zero_copy_only=False)
        (a, n_a), (b, n_b) = self.first.ids(parts), self.second.ids(parts)
        sound = self.first.sound(parts) & self.second.sound(parts)
        number = np.full(len(parts), -1)
        number[sound] = self.windows.find(a[np.repeat(sound, n_a)], n_a[sound], b[np.repeat(sound, n_b)], n_b[sound])
        windows, n = number[index], np.diff(found.ends, prepend=0)
        good = (_sums(windows < 0, n) == 0) & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
        return windows[np.repeat(good, n)], n * good


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """This process's aligner for two files; later tasks of the same worker go on using it."""
    return Aligner(first, second)


_ROWS = pa.schema([
    ("slice", pa.int64()), ("kind", pa.int32()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in _TOTALS), ("groups_sha256", pa.string()),
    ("items", pa.binary()), ("counts", pa.binary()), ("pair", pa.int64()), ("n", pa.int64()),
])
_COLUMNS = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.int32(): 'int', pa.string(): 'string', pa.binary(): 'binary'})[f.type]}" for f in _ROWS)


def _batch(number: int, kind: int, length: int, **columns) -> pa.RecordBatch:
    given = {"slice": np.full(length, number), "kind": np.full(length, kind), **columns}
    return pa.RecordBatch.from_arrays([pa.array(given[f.name], f.type) if f.name in given else pa.nulls(length, f.type) for f in _ROWS], schema=_ROWS)


def _aligned(batch: pa.RecordBatch, found: Aligner, number: int) -> Iterator[pa.RecordBatch]:
    """A slice of texts: its distinct id pairs with their counts, its windows' links, and its texts' windows."""
    windows, n = found.align(batch.column(1))
    times = np.bincount(windows)
    used = np.flatnonzero(times)
    times, place = times[used], np.cumsum(times > 0) - 1
    index = place[windows]
    links, n_links = found.windows.links.take(used)
    pairs, link = np.unique(links, return_inverse=True)
    yield _batch(number, _PAIRS, len(pairs), pair=pairs, n=np.bincount(link, np.repeat(times, n_links), len(pairs)).astype(np.int64))
    yield _batch(number, _WINDOWS, 1, items=[link.astype("<i4").tobytes()], counts=[n_links.astype("<i4").tobytes()])
    totals = found.windows.totals.take(windows)[0].reshape(-1, len(_TOTALS))
    groups = [found.windows.groups[w] for w in used.tolist()]
    ends = np.cumsum(n).tolist()
    index = index.astype("<i4")
    texts = [index[x:y] for x, y in zip([0, *ends], ends)]
    yield _batch(
        number, _TEXTS, len(n), doc_id=batch.column(0), **{c: _sums(totals[:, i], n) for i, c in enumerate(_TOTALS)},
        groups_sha256=[hashlib.sha256(";".join([groups[w] for w in t.tolist()]).encode()).hexdigest() if len(t) else "" for t in texts],
        items=[t.tobytes() for t in texts],
    )


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of slice, kind and pair: each text with the sums over its links."""
    last, counts, best, per_window = None, [], [], None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
        borders = np.flatnonzero((np.diff(keys) != 0).any(0)) + 1
        for x, y in zip([0, *borders.tolist()], [*borders.tolist(), batch.num_rows]):
            if x == y:
                continue
            (number, kind), rows = keys[:, x].tolist(), batch.slice(x, y - x)
            if number != last:
                last, counts, best = number, [], []
            if kind == _PAIRS:
                counts.append(rows.column("n").to_numpy(zero_copy_only=False))
                best.append(rows.column("is_best").to_numpy(zero_copy_only=False))
            elif kind == _WINDOWS:
                link, n = (np.frombuffer(rows.column(c)[0].as_py(), "<i4") for c in ("items", "counts"))
                per_window = [_sums(np.concatenate(v).astype(np.int64)[link] if v else link, n) for v in (best, counts)]
            else:
                items = rows.column("items")
                n = pc.binary_length(items).to_numpy(zero_copy_only=False) // 4
                windows = np.frombuffer(b"".join(items.to_pylist()), "<i4")
                sums = [pa.array(_sums(v[windows], n)) for v in per_window]
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in ("doc_id", *_TOTALS, "groups_sha256")] + sums, ["doc_id", *_TOTALS, "groups_sha256", "n_best", "count_sum"])


def _vocabulary(second: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=second).vocab_size()


def align_tokens(docs: DataFrame, first: str, second: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Align the tokens of a byte-level tokenizer file and a sentence-piece model over all texts.

    Returns per row: doc_id; n_a and n_b, the tokens of both; n_groups, the groups into which
    common token ends cut them; n_links, pairs of tokens that share bytes; n_best, the links
    whose pair of ids is the commonest of the corpus for its second id, ties included;
    count_sum, how often the links' pairs of ids occur in the corpus, summed over the links;
    and groups_sha256, a checksum of the groups as ``a1,a2|b1;a3|b2``. Special tokens' strings
    count as text. A null or empty text, or one whose tokens don't give back its bytes, has
    zeros and an empty checksum. Repeated rows count each. Other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, number = aligner(first, second), TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in slices(batch, slice_bytes)):
            yield from _aligned(part, found, number)
            number += 1

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(texts.mapInArrow(align, _COLUMNS), "aligned-texts")
    pairs = rows.where(F.col("kind") == _PAIRS).select("slice", "kind", "pair", "n")
    n_second = _vocabulary(second)
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts").withColumn("second", F.col("pair") % n_second)
    highest = totals.groupBy("second").agg(F.max("n").alias("highest"))  # a row per id of the second vocabulary
    judged = totals.join(F.broadcast(highest), "second").select("pair", "n", (F.col("n") == F.col("highest")).alias("is_best"))
    known = pairs.drop("n").join(judged, "pair")
    dealt = known.unionByName(rows.where(F.col("kind") != _PAIRS).drop("pair", "n"), allowMissingColumns=True)
    names = ["slice", "kind", "pair", "n", "is_best", "doc_id", *_TOTALS, "groups_sha256", "items", "counts"]
    in_order = dealt.select(*names).repartition("slice").sortWithinPartitions("slice", "kind", "pair")
    result = ", ".join(f"{c} long" for c in ("doc_id", *_TOTALS)) + ", groups_sha256 string, n_best long, count_sum long"
    return in_order.mapInArrow(_scored, result)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the two default vocabularies meet in each stored document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, root, "documents"), os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE))
