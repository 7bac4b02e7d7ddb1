"""Quality classifier for graded ratings: ordinal regression with cumulative links.

All grades share one set of weights over a text's hashed words and word shapes; ordered
thresholds cut the score into grades. So a text gets an expected grade, and for each grade
the probability that it is reached, which is what selection uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import mix, slices, split_words

BUCKETS = 1 << 20
#: Rated documents that must share a word before it counts.
MIN_SHARED = 4
#: Rated documents that the weights are fitted on, at most; scoring covers every document.
MAX_RATED = 8_000
GOOD_GRADE = 2
MIN_PROBABILITY = 0.5
#: Word shapes: symbols only, symbols within, capitals only, digits within.
SHAPES = (r"^[^\pL\pN]+$", r"[#*$%&|<>!]", r"^\p{Lu}{2,}[^\p{Ll}]*$", r"[0-9]")


def features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each feature that isn't 0: hashed words, shapes, and repetition.

    Words are lower-case, without the marks around them, and count once per text; a text's
    word features have length 1. Shapes and repetition are shares of its words. If ``known``
    is given, only the words whose buckets it marks are features.
    """
    words = split_words(texts)
    n, text = len(words.n), words.text
    distinct = pc.utf8_trim(pc.utf8_lower(words.distinct), characters=".,;:!?\"'()|*#$%&<>")
    plain = split_words(distinct.cast(pa.string()))
    hashes = np.zeros(len(distinct), np.uint64)
    hashes[plain.text[plain.position == 0]] = plain.hashes()[plain.position == 0]
    bucket = (mix(hashes) % np.uint64(BUCKETS)).astype(np.int64)[words.index]
    once = np.unique(text * BUCKETS + bucket)
    row, column = once // BUCKETS, once % BUCKETS
    repeated = 1 - np.bincount(row, minlength=n) / np.maximum(words.n, 1)
    if known is not None:
        row, column = row[known[column]], column[known[column]]
    size = np.bincount(row, minlength=n)
    shapes = [pc.match_substring_regex(words.distinct, s).to_numpy(zero_copy_only=False)[words.index] for s in SHAPES]
    total = np.maximum(words.n, 1)
    shares = [np.bincount(text[s], minlength=n) / total for s in shapes] + [repeated]
    rows = [row] + [np.arange(n)] * len(shares)
    columns = [column] + [np.full(n, BUCKETS + k) for k in range(len(shares))]
    return np.concatenate(rows), np.concatenate(columns), np.concatenate([1 / np.sqrt(size[row]), *shares])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    """Weights of the features, and ascending thresholds between the grades."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probabilities of grade 1 or more, 2 or more, and so on."""
        row, column, value = features(texts, self.known)
        score = np.bincount(row, value * self.weights[column], len(texts))
        return _sigmoid(score[:, None] - self.thresholds[None, :])

    @classmethod
    def fit(cls, texts: pa.Array, grades: np.ndarray, top: int = 1, rounds: int = 400, rate: float = 0.3, decay: float = 1e-5) -> OrdinalModel:
        """Maximum likelihood by gradient steps of adaptive size; grades are 0, 1, 2 and so on, up to ``top`` at least."""
        _, column, _ = features(texts)
        known = np.bincount(column, minlength=BUCKETS)[:BUCKETS] >= MIN_SHARED
        row, column, value = features(texts, known)
        used, column = np.unique(column, return_inverse=True)
        top, n = int(grades.max(initial=top)), len(grades)
        share = np.array([(grades < k).mean() for k in range(1, top + 1)]).clip(0.01, 0.99)
        cuts = np.log(share / (1 - share))
        x = np.concatenate([np.zeros(len(used)), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.1))])
        k = len(x) - top
        mean, square = np.zeros_like(x), np.zeros_like(x)
        for t in range(1, rounds + 1):
            score = np.bincount(row, value * x[column], n)
            steps = np.exp(x[k + 1 :])
            cuts = np.concatenate([[-np.inf], x[k] + np.concatenate([[0], np.cumsum(steps)]), [np.inf]])
            upper, lower = _sigmoid(cuts[grades + 1] - score), _sigmoid(cuts[grades] - score)
            likely = np.maximum(upper - lower, 1e-12)
            up, low = upper * (1 - upper) / likely, lower * (1 - lower) / likely
            by_cut = np.bincount(grades, low, top + 1)[1:] - np.bincount(grades, up, top + 1)[:-1]
            after = np.cumsum(by_cut[::-1])[::-1]
            slope = np.concatenate([np.bincount(column, value * (up - low)[row], k) / n + decay * x[:k], after[:1] / n, after[1:] * steps / n])
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            x = x - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8) / (1 + t / 100)
        weights = np.zeros(BUCKETS + len(SHAPES) + 1, np.float32)
        weights[used] = x[:k]
        return cls(known, weights, x[k] + np.concatenate([[0], np.cumsum(np.exp(x[k + 1 :]))]))


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED, top: int = GOOD_GRADE) -> OrdinalModel:
    """Fit on rated documents, at most ``max_rated`` of them, chosen by hash.

    ``ratings`` has doc_id and grade (0 or more); null grades are left out. Grades go up to
    ``top``, whether or not a rated document has it. Without any rated document all grades are
    equally likely to be reached, by a chance of one half, and every document is kept.
    """
    chosen = ratings.where("doc_id is not null and grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen.select("doc_id", "grade")), "doc_id")
    rated = rows.select("text", F.col("grade").cast("int")).toArrow().combine_chunks()
    if not rated.num_rows:
        return OrdinalModel(np.zeros(BUCKETS, bool), np.zeros(BUCKETS + len(SHAPES) + 1), np.zeros(top))
    texts = rated.column("text")
    return OrdinalModel.fit(pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts, rated.column("grade").to_numpy(), top)


def grade(docs: DataFrame, model: OrdinalModel, good: int = GOOD_GRADE, least: float = MIN_PROBABILITY) -> DataFrame:
    """(doc_id, expected_grade, p_good, kept) for every whole text.

    p_good is the probability of grade ``good`` or more; documents with at least ``least`` are
    kept. A null text counts as empty; it has no features and gets the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            reach = shared.value.reach(part.column(1))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "expected_grade": reach.sum(axis=1), "p_good": reach[:, good - 1]})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    scored = texts.mapInArrow(score, "doc_id long, expected_grade double, p_good double")
    return scored.withColumn("kept", F.col("p_good") >= least)


def grade_of_labels(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Grades from two yes-or-no labels: 0 toxic, 1 of low quality, 2 good."""
    return F.when(F.col(toxic) == 1, 0).when(F.col(quality) == 0, 1).when(F.col(quality) == 1, 2)


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and selection of each stored document, learnt from the stored labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return grade(docs, fit_grades(docs, labels.select("doc_id", grade_of_labels().alias("grade"))))
