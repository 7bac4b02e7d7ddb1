"""Runs of repeated words against a plain search of every period."""

import hashlib

import numpy as np
import pytest

from airtraffic.llm.common_extensions import CommonExtensions
from airtraffic.llm.periodic_runs import collapse_runs, find_runs, run_summary


def plain_runs(words, least=24, repeats=3):
    """Every maximal stretch, by trying each period at each place."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, repeats * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = max(j, i) + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def texts():
    """Word lists made up for these tests, with runs of many kinds: nested, touching, at either end, cut short."""
    rng = np.random.default_rng(4)
    found = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 500, list("ab") * 12, list("abc") * 8 + ["a"]]
    for _ in range(250):
        words = []
        for _ in range(rng.integers(1, 5)):
            few = rng.integers(2, 40)
            words += [str(x) for x in rng.integers(0, few, rng.integers(0, 30))]
            block = [str(x) for x in rng.integers(0, few, rng.integers(1, 15))]
            if rng.random() < 0.3:
                block = block * 3 + ["x"]
            words += (block * 60)[: rng.integers(1, 12 * len(block) + 1)]
        found.append(words)
    return found


def test_runs_are_those_of_a_plain_search():
    words = texts()
    number = {w: i for i, w in enumerate(sorted({w for t in words for w in t}))}
    found = find_runs(np.array([number[w] for t in words for w in t]), [len(t) for t in words])
    got = {i: [] for i in range(len(words))}
    for row in found.itertuples():
        got[row.text].append((row.start, row.length, row.period))
    expected = {i: sorted(plain_runs(t), key=lambda r: (r[0], r[2])) for i, t in enumerate(words)}
    assert got == expected
    assert sum(map(len, expected.values())) > 300


def test_common_extensions_are_those_of_a_plain_comparison():
    rng = np.random.default_rng(6)
    codes = np.concatenate([np.append(np.tile(rng.integers(0, 3, rng.integers(1, 40)), 5), -1 - i) for i in range(20)])
    a, b = np.sort(rng.integers(0, len(codes), (2, 3000)), axis=0)
    a, b = a[a < b], b[a < b]
    expected = []
    for x, y in zip(a, b):
        n = 0
        while y + n < len(codes) and codes[x + n] == codes[y + n]:
            n += 1
        expected.append(n)
    assert CommonExtensions(codes).length(a, b).tolist() == expected


def test_fewer_repeats_are_found_too():
    words = np.array(list(range(20)) * 2 + [99, 98])
    assert find_runs(words, [42], 24, 2)[["start", "length", "period"]].values.tolist() == [[0, 40, 20]]
    with pytest.raises(ValueError):
        find_runs(words, [42], 4, 2)


def test_documents_keep_the_first_of_each_repeat(spark):
    words = [None, *(" \n".join(t) for t in texts()[:80]), "spam eggs " * 300 + "the end", "x " * 50_000]
    rows = [(i if i % 9 else None, t, "a", 1) for i, t in enumerate(words)] + [(3, "dup " * 30, "b", 2)]  # some without an id, one id twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)

    def summary(doc, text):
        split = (text or "").encode().split()
        runs = sorted(plain_runs(split), key=lambda r: (r[0], r[2])) if len(split) < 20_000 else [(0, len(split), 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        left = b" ".join(w for i, w in enumerate(split) if i not in gone)
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()
        times = 1000 * most[1] // most[2] if runs else None
        return (doc, len(runs), *most, times, hashlib.sha256(lines).hexdigest(), hashlib.sha256(left).hexdigest())

    assert sorted(map(tuple, run_summary(docs).collect()), key=repr) == sorted((summary(*r[:2]) for r in rows), key=repr)
    assert collapse_runs(docs.limit(0)).count() == 0
