"""Removing long passages that occur before, in the same document or an earlier one.

Seed and extend: of every window of words, the word group with the smallest hash is its
anchor, so equal windows have equal anchors, and a text has far fewer anchors than words.
Occurrences are joined on anchors; each carries the windows that extend its anchor to the
left and right as far as it stays their smallest. Equal windows are repeats, and repeats
that overlap or touch form one maximal passage.

A passage in very many documents doesn't gather them in one task: what repeats within a
task's own slice of texts is settled there, and each slice sends a window once at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import mix, slices, split_words

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _groups(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` words in a row; the last size - 1 places wrap round."""
    total, factor, at, power, width = np.zeros_like(hashes), np.uint64(1), 0, hashes, 1
    step = _BASE
    while size:
        if size & 1:
            total = total + factor * np.roll(power, -at)
            at, factor = at + width, factor * step
        power, width, size = power + step * np.roll(power, -width), 2 * width, size >> 1
        step = step * step
    return total


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row; the last places wrap round."""
    low, width = values, 1
    while 2 * width <= size:
        low, width = np.minimum(low, np.roll(low, -width)), 2 * width
    return np.minimum(low, np.roll(low, width - size))


def _runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true ``flags``; a run also ends before each true ``breaks``."""
    before, after = np.append(False, flags[:-1]), np.append(flags[1:], False)
    return np.flatnonzero(flags & (~before | breaks)), np.flatnonzero(flags & (~after | np.append(breaks[1:], True))) + 1


def _seeds(batch: pa.RecordBatch, window: int, anchor_words: int) -> pd.DataFrame:
    """A slice's windows by anchor, each distinct window once; and the repeats within the slice."""
    order = np.argsort(batch.column(0).to_numpy(zero_copy_only=False), kind="stable")
    batch = batch.take(pa.array(order))
    words = split_words(batch.column(1))
    doc, start = batch.column(0).to_numpy(zero_copy_only=False)[words.text], words.position
    real = start + window <= np.repeat(words.n, words.n)
    with np.errstate(over="ignore"):
        hashes = words.hashes()
        whole = mix(_groups(hashes, window))[real]
        anchors = _smallest(mix(_groups(hashes, anchor_words)), window - anchor_words + 1)[real]
    doc, start = doc[real], start[real]
    if not len(whole):
        return pd.DataFrame({"anchor": [], "doc_id": [], "start": [], "n": [], "windows": []})
    by_hash = np.argsort(whole, kind="stable")
    new = np.append(True, whole[by_hash][1:] != whole[by_hash][:-1])
    first = np.empty(len(whole), np.int64)
    first[by_hash] = by_hash[np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = (doc != doc[first]) | (start != start[first])
    apart = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))
    a, b = _runs(repeated, apart)
    c, d = _runs(~repeated & (first == np.arange(len(first))), apart | np.append(True, anchors[1:] != anchors[:-1]))
    packed = whole.astype("<u8").tobytes()
    with np.errstate(over="ignore"):
        spread = mix(whole[a] + start[a].astype(np.uint64) * _BASE)  # these only pass through
    return pd.DataFrame({
        "anchor": np.concatenate([spread, anchors[c]]).view(np.int64),
        "doc_id": doc[np.concatenate([a, c])],
        "start": start[np.concatenate([a, c])],
        "n": np.concatenate([b - a, d - c]),
        "windows": [None] * len(a) + [packed[8 * i : 8 * j] for i, j in zip(c.tolist(), d.tolist(), strict=True)],
    })


def _extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows in order of anchor, document and start: the windows that an earlier row has too."""
    last, seen = None, np.empty(0, np.uint64)
    for rows in batches:
        known = rows["windows"].isna().to_numpy()
        yield rows.loc[known, ["doc_id", "start", "n"]]
        rows = rows[~known].drop_duplicates(["anchor", "doc_id", "start"])
        if rows.empty:
            continue
        keys = rows["anchor"].to_numpy()
        final = keys[-1]
        shared = (keys == last) | (keys == final) | rows["anchor"].duplicated(keep=False).to_numpy()
        rows, keys = rows[shared], keys[shared]
        n = rows["n"].to_numpy()
        row = np.repeat(np.arange(len(rows)), n)
        code = np.frombuffer(b"".join(rows["windows"]), "<u8")  # equal windows have equal anchors
        repeated = np.ones(len(code), bool)
        repeated[np.unique(code, return_index=True)[1]] = False
        repeated |= (keys[row] == last) & np.isin(code, seen)
        of_final = code[keys[row] == final]
        last, seen = final, np.unique(np.concatenate([seen, of_final]) if final == last else of_final)
        a, b = _runs(repeated, np.append(True, row[1:] != row[:-1]))
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[a]], "start": rows["start"].to_numpy()[row[a]] + offset[a], "n": b - a})


def repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of repeated windows: (doc_id, start, n), for windows that start at the words start to start + n - 1.

    A window is ``window`` words in a row of one document; it is a repeat if its words also
    start earlier, in a document with a smaller doc_id or before in the same one.
    """
    columns = "anchor long, doc_id long, start long, n long, windows binary"

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.binary() if c == "windows" else pa.int64()) for c in ("anchor", "doc_id", "start", "n", "windows")])
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pandas(_seeds(part, window, anchor_words), schema, preserve_index=False)

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.mapInArrow(seeds, columns).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return dealt.mapInPandas(_extend, "doc_id long, start long, n long")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Remove every word that a repeated window covers.

    Returns (doc_id, n_words, n_removed, text): the text is the words left, with one space
    between them. Null, empty and short texts have no window and lose nothing; a null text
    counts as empty. Rows that repeat a doc_id count as the same document. Other columns
    are ignored.
    """

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = [_without(text, a, n, window) for text, a, n in zip(texts, starts, counts, strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    spans = repeats(docs, window, anchor_words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(spans, "doc_id", "left")
    return joined.select("doc_id", cut("text", "spans.start", "spans.n").alias("cut")).select("doc_id", "cut.*")


def _without(text: str, starts: np.ndarray | None, counts: np.ndarray | None, window: int) -> tuple[int, int, str]:
    words = text.encode().split()
    if starts is None:
        return len(words), 0, b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.asarray(starts) + counts + window - 1, -1)
    left = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return len(words), len(words) - len(left), b" ".join([words[i] for i in left]).decode()


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What the stored documents lose as repeated passages, with a checksum of what they keep."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
