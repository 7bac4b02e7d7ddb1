"""Exact nearest-rank quantiles without gathering a group into one task.

The q-quantile of a group of n values is the smallest value with at least q of the
values at or below it, the value at rank r = max(ceil(q * n), 1). Sorting a group
to find it would put a hot group (one run holding a third of all rows, or one
global group) into a single task. Instead:

1. Mergeable sketches (``percentile_approx``, rank error at most n / accuracy)
   give per group a lower bound at q - 2/accuracy and an upper bound at
   q + 2/accuracy. The value at rank r lies between them.
2. A partially aggregated count gives how many values lie below the lower bound.
3. Only the values between the bounds (about 4n / accuracy per group) are ranked
   exactly, and the one at rank r minus that count is the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import checkpoint_root

_ONE = "_all"


def _has_checkpoint_dir(df: DataFrame) -> bool:
    sc = df.sparkSession.sparkContext
    return bool(sc.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None))


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL as equal to NULL (a NULL key is its own group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def nearest_rank_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Per group of ``keys``: n and the exact nearest-rank quantile for each of ``probs``.

    Returns ``keys``, ``q`` and ``value`` (one row per group and probability),
    plus ``n``. NULL values are ignored; a group without values has no rows.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    if not keys:
        rows = rows.withColumn(_ONE, F.lit(0))
        group = [_ONE]
    else:
        group = keys
    step = 2.0 / accuracy
    lows = [max(q - step, 0.0) for q in probs]
    highs = [min(q + step, 1.0) for q in probs]
    stats = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"),
    )
    per_q = stats.select(
        *group,
        "n",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"), "_lo", "_hi")).alias("_i", "_b"),
    ).select(*group, "n", F.col("_b.q").alias("q"), F.col("_b._lo").alias("lo"), F.col("_b._hi").alias("hi"))
    per_q = per_q.withColumn(
        "r", F.greatest(F.ceil(F.col("q") * F.col("n") - F.lit(1e-9)), F.lit(1)).cast("long")
    )
    # One bounds row per group and probability. Spark sends them to all tasks while they
    # are small, and else splits the rows of a hot group, which share one key.
    if _has_checkpoint_dir(df):
        checkpoint_root(df.sparkSession)
        per_q = per_q.checkpoint(eager=True)
    else:
        per_q = per_q.cache()
    bounds = per_q.select(*group, "q", "lo", "hi")
    bounded = join_null_safe(rows, bounds, group)
    below = bounded.groupBy(*group, "q").agg(F.count(F.when(F.col("_v") < F.col("lo"), 1)).alias("below"))
    cands = bounded.where(F.col("_v").between(F.col("lo"), F.col("hi"))).select(*group, "q", "_v")
    w = Window.partitionBy(*group, "q").orderBy("_v")
    ranked = cands.withColumn("_k", F.row_number().over(w))
    target = join_null_safe(per_q, below, [*group, "q"]).select(
        *group, "q", "n", (F.col("r") - F.col("below")).alias("_k")
    )
    out = join_null_safe(ranked, target, [*group, "q", "_k"]).select(*group, "n", "q", F.col("_v").alias("value"))
    return out.drop(_ONE) if not keys else out


def quantile_columns(long: DataFrame, keys: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Turn (keys, n, q, value) rows into one row per group with a column per quantile."""
    return long.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.abs(F.col("q") - q) < 1e-12, F.col("value"))).alias(name) for q, name in names.items()],
    )

