"""Exact nearest-rank quantiles against sorting each group in plain Python."""

import math
import random

from airtraffic.operators.quantiles import nearest_rank_quantiles


def test_matches_sorted_groups(spark):
    rng = random.Random(5)
    rows = []
    # One hot group with most rows, several small ones, many ties, and NULLs.
    for g, n in (("hot", 3000), ("a", 17), ("b", 1), ("c", 250)):
        for _ in range(n):
            rows.append((g, float(rng.randint(0, 40)) if rng.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.01, 0.5, 0.95, 0.999, 1.0]
    got = {(r.g, round(r.q, 6)): (r.value, r.n) for r in nearest_rank_quantiles(df, ["g"], "v", probs, accuracy=50).collect()}
    for g in ("hot", "a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for q in probs:
            r = max(math.ceil(q * len(vals) - 1e-9), 1)
            assert got[(g, round(q, 6))] == (vals[r - 1], len(vals))


def test_global_group(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 4, 2, 3, 3]], "v double")
    got = nearest_rank_quantiles(df, [], "v", [0.5]).first()
    assert got.value == 3.0 and got.n == 6


def test_null_key_is_its_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "g string, v double")
    got = {r.g: r.value for r in nearest_rank_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {None: 1.0, "a": 2.0}
