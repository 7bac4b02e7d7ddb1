"""Mixing sources to target weights, by temperature.

A source's weight is its share of all tokens, raised to an exponent and made to sum to 1: at 1
sources keep their shares, towards 0 they become equal. The exponent is found by bisection:
the largest with which the weights reach a wanted entropy, but none with which a source
repeats more often than a limit allows. Every document is used at least once; sources
with a raised weight go round again.

A source's documents are dealt into blocks by hash. Each time round, the blocks come in
another pseudo-random order, and the last time only as many as the source's budget allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trim_white
from ..sources.tables import read_table
from .common import UNKNOWN, free_name, stored

#: Wanted entropy, as a share of that of equal weights.
EVENNESS = 0.98
MAX_REPEATS = 2.0
#: Tokens of a block, on average: how exactly budgets are met.
BLOCK_TOKENS = 100_000
_UNIT = float(1 << 32)


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def weights_at(shares: list[float], exponent: float) -> list[float]:
    powers = [s**exponent for s in shares]
    return [p / sum(powers) for p in powers]


def repeats_at(shares: list[float], exponent: float) -> list[float]:
    """How often each source is used if the one with the lowest raise is used once."""
    raised = [w / s for w, s in zip(weights_at(shares, exponent), shares, strict=True)]
    return [r / min(raised) for r in raised]


def find_exponent(shares: list[float], evenness: float = EVENNESS, max_repeats: float = MAX_REPEATS) -> float:
    """The largest exponent up to 1 that reaches the entropy, or the smallest within the limit on repeats."""

    def bisect(good_above) -> float:
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if good_above(middle) else (middle, high)
        return high

    if len(shares) < 2:
        return 1.0
    wanted = evenness * math.log(len(shares))
    too_uneven = bisect(lambda x: entropy(weights_at(shares, x)) < wanted)
    within_limit = bisect(lambda x: max(repeats_at(shares, x)) <= max_repeats)
    return max(too_uneven, within_limit)


def _block(blocks, *keys):
    """A pseudo-random number from 0 up to ``blocks``, from the keys."""
    return F.pmod(F.xxhash64(*keys), blocks)


def _turn(source, block, time):
    """Where in its source's order, from 0 to 1, a block comes at the given time round."""
    return F.pmod(F.xxhash64(source, block, time, F.lit("order")), F.lit(1 << 32)) / F.lit(_UNIT)


def token_count(text: str) -> Column:
    """Words between white space; one at least."""
    return F.greatest(F.lit(1), F.size(F.split(trim_white(F.coalesce(text, F.lit(""))), r"\s+"))).cast("long")


def mix_sources(docs: DataFrame, evenness: float = EVENNESS, max_repeats: float = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The documents as often as their sources' weights ask, each at least once.

    All columns stay; added are time_round (1 for the first use), block, and position from 0
    to 1: ordered by it, every stretch has all sources by weight. (An underscore follows a
    name that the table already has.) Tokens are words between white space; a text counts
    one at least, and a null source is a source of its own. An empty table gives no rows.
    """
    source = F.coalesce("source", F.lit(UNKNOWN))
    sized = stored(docs.select(source.alias("source"), "doc_id", token_count("text").alias("tokens")), "document-tokens")
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()  # a row per source
    whole = sum(r.tokens for r in totals)
    shares = [r.tokens / whole for r in totals]
    repeats = repeats_at(shares, find_exponent(shares, evenness, max_repeats)) if shares else []
    plan = [(r.source, r.tokens, float(x), max(1, round(r.tokens / block_tokens))) for r, x in zip(totals, repeats, strict=True)]
    plans = docs.sparkSession.createDataFrame(plan, "source string, source_tokens long, repeats double, blocks long")

    last = F.floor("repeats") + 1
    block = _block(F.col("blocks"), "doc_id").alias("block")
    blocks = sized.join(plans, "source").groupBy("source", block, "repeats", "source_tokens").agg(F.sum("tokens").alias("tokens"))
    turned = blocks.withColumn("turn", _turn(F.col("source"), F.col("block"), last))
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("turn", "block"))
    budget = (F.col("repeats") - F.floor("repeats")) * F.col("source_tokens")
    used = turned.withColumn("so_far", so_far).where(F.col("so_far") - F.col("tokens") / 2 <= budget)
    ends = used.groupBy("source").agg(F.max("turn").alias("last_turn"))
    plans = stored(plans.join(ends, "source", "left").na.fill(-1.0, ["last_turn"]), "source-plans")

    plan_of, time, number, position = (free_name(docs, x) for x in ("plan", "time_round", "block", "position"))
    joined = docs.join(plans.select(F.struct("*").alias(plan_of)), source == F.col(f"{plan_of}.source"))
    p = F.col(plan_of)
    joined = joined.withColumn(number, _block(p["blocks"], "doc_id"))
    full = F.floor(p["repeats"])
    again = (_turn(p["source"], F.col(number), full + 1) <= p["last_turn"]).cast("long")
    joined = joined.withColumn(time, F.explode(F.sequence(F.lit(1).cast("long"), full + again)))
    at = (F.col(time) - 1 + _turn(p["source"], F.col(number), F.col(time))) / F.ceil(p["repeats"])
    return joined.withColumn(position, at).select(*docs.columns, time, number, position)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """When each stored document comes in the mixture of sources, and how often."""
    docs = read_table(spark, root, "documents")
    return mix_sources(docs).select("doc_id", "source", "time_round", "block", "position")
