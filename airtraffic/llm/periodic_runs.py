"""Finding and collapsing stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: words that far apart are equal. A run with period
q that repeats often enough covers a point of any grid that is fine enough for q, with equal
words after it. So for each period the grid's points are compared with the words one period
on; the grids get coarser as periods grow, which gives about n log n comparisons. Around each
point that passes, common extensions to both sides give the run's exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common_extensions import CommonExtensions
from .words import slices, split_words

MIN_WORDS = 24
MIN_REPEATS = 3
#: Words compared at a grid point before a run is looked for there.
_FIRST_LOOK = 8


def _points(codes: np.ndarray, ends: np.ndarray, lengths: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points with equal words one period on, and the periods. Texts come longest first."""
    found = [(np.empty(0, np.int64), 0)]
    for q in range(1, int(lengths[0]) // repeats + 1 if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -max(least, repeats * q), side="right"))
        if not n:
            break
        end, step = int(ends[n - 1]), (max(least, repeats * q) - q) // 2
        at = np.flatnonzero(codes[: end - q : step] == codes[q:end:step]) * step
        for k in range(1, min(step, _FIRST_LOOK)):
            at = at[at + q + k < end]
            at = at[codes[at + k] == codes[at + q + k]]
        if len(at):
            found.append((at, q))
    return np.concatenate([a for a, _ in found]), np.concatenate([np.full(len(a), q) for a, q in found])


def find_runs(codes: np.ndarray, n: np.ndarray, least: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> pd.DataFrame:
    """All runs of several texts: (text, start, length, period), in this order.

    ``codes`` has a number >= 0 for each word of the texts in a row, ``n`` the words of each. A run has
    at least ``least`` words and ``repeats`` periods, its smallest period counts, and no word
    beside it continues it.
    """
    if repeats < 2 or least < 2 * _FIRST_LOOK:
        raise ValueError(f"runs have at least 2 periods and {2 * _FIRST_LOOK} words")
    n = np.asarray(n, np.int64)
    order = np.argsort(-n, kind="stable")
    order = order[n[order] >= least]
    place = np.concatenate([np.zeros(1, np.int64), np.cumsum(n[order] + 1)]) + 1  # each text has a number of its own before it
    rows = np.repeat((np.cumsum(n) - n)[order] - place[:-1], n[order])
    spread = np.empty(place[-1], np.int32)
    spread[place - 1] = -1 - np.arange(len(place))
    inside = np.delete(np.arange(place[-1]), place - 1)
    spread[inside] = codes[inside + rows]
    at, period = _points(spread, place[1:] - 1, n[order], least, repeats)
    text = np.searchsorted(place, at, side="right") - 1
    kept = np.unique(text[text >= 0])  # only these texts' suffixes are sorted
    at, period, text = at[text >= 0], period[text >= 0], text[text >= 0]
    pieces = [spread[place[t] - 1 : place[t + 1] - 1] for t in kept]
    part = np.concatenate([*pieces, np.array([-1 - len(place)], np.int32)])
    first = np.cumsum([1, *map(len, pieces)])[:-1]
    x = at - place[text] + first[np.searchsorted(kept, text)]
    inner = x + period < len(part)
    x, period, text = x[inner], period[inner], text[inner]
    last = len(part) - 1
    right = CommonExtensions(part).length(x, x + period)
    left = CommonExtensions(part[::-1].copy()).length(last - (x + period - 1), last - (x - 1))
    runs = pd.DataFrame({"text": order[text], "start": x - left - first[np.searchsorted(kept, text)], "length": left + right + period, "period": period})
    runs = runs[runs["length"] >= np.maximum(least, repeats * runs["period"])]
    return runs.sort_values(["text", "start", "length", "period"]).drop_duplicates(["text", "start", "length"]).sort_values(["text", "start", "period"], ignore_index=True)


def _without(text: str | None, runs: pd.DataFrame | None) -> bytes:
    words = (text or "").encode().split()
    if runs is not None:
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs["start"] + runs["period"], 1)
        np.add.at(change, runs["start"] + runs["length"], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, least: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """Keep only the first period of each run of repeated words.

    Returns (doc_id, runs, text): the runs as a list of (start, length, period) in words from
    0, by start, then period; and the words left, with one space between them. Words lie
    between ASCII white space. A null or empty text has no run and becomes an empty text.
    Each row counts for itself, whatever its doc_id. Other columns are ignored.
    """
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            words = split_words(batch.column(1))
            found = find_runs(words.index, words.n, least, repeats)
            by_text = dict(list(found.groupby("text")))
            texts = [_without(t, by_text.get(i)) for i, t in enumerate(batch.column(1).to_pylist())]
            ends = np.searchsorted(found["text"], np.arange(batch.num_rows + 1))
            values = pa.StructArray.from_arrays([pa.array(found[c], pa.int64()) for c in ("start", "length", "period")], fields=list(run))
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run that repeats most often, and checksums of all runs and of the text left."""
    rows = collapse_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return rows.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
