"""Personal data in texts, by weak supervision.

Emails, internet addresses, card and phone numbers are found by pattern and always count.
Other writings of personal data (phone numbers without a country, bank accounts, social
security numbers, spelled-out emails, names after a title, passwords and access tokens) are only
candidates. Three labelers vote on each span: its form, a gazetteer, and the words before it,
with announcing words that the corpus itself shows. Expectation maximisation estimates from the votes alone how reliable each labeler is; its verdicts
then train a span classifier over form, length and votes, which decides on the candidates.

All work on texts and spans is built-in column functions. Only counts of vote patterns,
whose number is fixed, reach Spark's driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import stored

#: Kinds that always count, in the order in which spans with the same start are listed. The
#: patterns never go back over a run of letters or digits, so long ones cost no more than short ones.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds of which the classifier decides.
CANDIDATES = {
    "local_phone": r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "social_security": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "bank_account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])",
    "spelled_email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z]{2,10}",
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z0-9_+/-]*?[0-9][A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}",
    "name": r"(?<!\w)(?:Mr|Mrs|Ms|Dr|Prof)\.?\x20\p{Lu}\p{Ll}{1,30}(?:\x20\p{Lu}\p{Ll}{1,30})?",
}
#: Text that a match must have somewhere, so that most texts are passed over quickly.
_NEEDS = {"email": "@", "ip": ".", "phone": "+", "social_security": "-"}
#: What a span of each kind looks like if it is real; others may be part numbers, versions or file names.
FORMS = {
    "email": r"\.[A-Za-z]{2,10}$",
    "ip": r"^[1-9][0-9]*(?:\.(?:0|[1-9][0-9]*)){3}$",
    "card": r"^[3-6]",
    "phone": r"^\+[1-9]",
    "local_phone": r"^\(?[2-9]",
    "social_security": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "bank_account": r"^[A-Z]{2}(?:\x20?[A-Z0-9]){13,32}$",
    "spelled_email": r"dot",
    "secret": r"(?:[0-9]+[A-Za-z]+){4}",
    "name": r"\.",
}
#: Signs that a span is what it seems: mail hosts, country codes of accounts, issuers' marks on keys, first names.
GAZETTEER = r"(?i)mail|^(?:akia|ghp_|sk_live|sk-|xox[bp]-|eyj)|\.(?:com|org|net|edu|de|fr|es)$|^(?:DE|FR|ES|GB|IT|NL)[0-9]|\b(?:anna|carlos|david|hans|james|jean|john|maria|marie|mary|peter|thomas)\b"
#: Words that announce personal data.
CONTEXT = r"(?i)\b(?:e-?mail|mail|phone|tel|telefon|call|mobile|fax|card|iban|account|konto|ssn|social security|name|contact|write to|address|password|secret|token|api.?key)\b[^.]{0,12}$"
_BEFORE = 40
#: A word announces a kind if it stands before this share of the kind's different spans, and far more rarely before others.
CUE_SHARE, CUE_LIFT, CUE_SPANS = 0.1, 3.0, 5
_LABELERS = ("by_form", "by_gazetteer", "by_context")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of card numbers."""
    each = F.transform(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", n.between(12, 19) & _luhn(F.when(n.between(12, 19), digits)))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(F.lit(True))
    )


def _matches(kind: str, pattern: str) -> Column:
    """A text's matches of one kind, each with the length of the text since the one before and its last letters."""
    gaps = F.split("text", pattern, -1)
    found = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"), gaps.alias("gap"))
    each = F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), F.length(x["gap"]).alias("gap"), F.right(x["gap"], F.lit(_BEFORE)).alias("before"), x["match"].alias("match")))
    here = F.col("text").rlike("[0-9][A-Za-z]" if kind == "secret" else "[0-9]") if kind not in ("email", "name", "spelled_email") else F.lit(True)
    if kind in _NEEDS:
        here &= F.contains("text", F.lit(_NEEDS[kind]))
    return F.when(here & F.col("text").rlike(pattern), each)


def matches(docs: DataFrame) -> DataFrame:
    """(doc_id, version, kind, start, end, match, before) of all valid matches, in code points from 0; end is exclusive."""
    texts = docs.select("doc_id", text_version().alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = F.array(*[_matches(k, p) for k, p in (BASE | CANDIDATES).items()])
    each = texts.select("doc_id", "version", F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("of_kind"))
    each = each.select("doc_id", "version", F.posexplode("of_kind").alias("at", "x")).select("doc_id", "version", "at", "x.*").where("match is not null")
    in_text = Window.partitionBy("doc_id", "version", "kind").orderBy("at")
    each = each.withColumn("again", F.coalesce(F.lag("at").over(in_text) == F.col("at"), F.lit(False)))  # from a row that repeats
    length = F.when(F.col("again"), 0).otherwise(F.col("gap") + F.length("match"))
    end = F.sum(length).over(in_text.rowsBetween(Window.unboundedPreceding, 0))
    found = each.withColumn("end", end).where("not again").withColumn("start", F.col("end") - F.length("match"))
    return found.where(_valid(F.col("kind"), F.col("match"))).select("doc_id", "version", "kind", "start", "end", "match", "before")


def text_version() -> Column:
    """Tells texts with one doc_id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _word_before() -> Column:
    return F.lower(F.regexp_extract("before", r"([\p{L}_]{3,})[^\p{L}0-9.]{0,6}$", 1))


def announcing_words(spans: DataFrame) -> list[tuple[str, str]]:
    """(kind, word): words that often stand right before spans of a kind, and hardly before others.

    Copies of a span count once. A kind has at most 1 / CUE_SHARE such words, however large the corpus is.
    """
    different = spans.select("kind", _word_before().alias("word"), F.xxhash64("match").alias("match")).distinct()
    counted = different.groupBy("kind", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("kind").agg(F.sum("n").alias("of_kind"))
    words = counted.where("word != ''").groupBy("word").agg(F.sum("n").alias("of_word"))
    spans_of_all = counted.agg(F.sum("n")).first()[0] or 0
    frequent = counted.join(totals, "kind").where((F.col("n") >= CUE_SPANS) & (F.col("n") >= CUE_SHARE * F.col("of_kind")))
    share = F.col("n") / F.col("of_kind")
    elsewhere = (F.col("of_word") - F.col("n")) / F.greatest(F.lit(spans_of_all) - F.col("of_kind"), F.lit(1))
    found = frequent.join(words, "word").where(share >= CUE_LIFT * elsewhere)
    return sorted((r.kind, r.word) for r in found.select("kind", "word").collect())


def votes(spans: DataFrame, announcing: list[tuple[str, str]] = ()) -> DataFrame:
    """Each span with its labelers' votes (0 or 1) and its length class."""
    strict = reduce(lambda c, k: c.when(F.col("kind") == k, F.col("match").rlike(FORMS[k])), FORMS, F.when(F.lit(False), True))
    announced = F.concat_ws(":", "kind", _word_before()).isin([f"{k}:{w}" for k, w in announcing])
    return spans.select(
        "*", strict.cast("int").alias("by_form"), F.col("match").rlike(GAZETTEER).cast("int").alias("by_gazetteer"),
        (F.col("before").rlike(CONTEXT) | announced).cast("int").alias("by_context"), F.least(F.floor(F.length("match") / 8), F.lit(4)).cast("int").alias("size"),
    )


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation maximisation over vote patterns and their counts: each pattern's probability to be personal data.

    Labelers err independently; each has its own rates of right and false alarms.
    """
    share, hit, alarm = 0.5, [0.8, 0.6, 0.6], [0.3, 0.1, 0.1]
    belief = {}
    for _ in range(rounds):
        for votes_ in patterns:
            yes, no = share, 1 - share
            for v, h, a in zip(votes_, hit, alarm, strict=True):
                yes, no = yes * (h if v else 1 - h), no * (a if v else 1 - a)
            belief[votes_] = yes / (yes + no)
        mass = sum(n * belief[v] for v, n in patterns.items())
        rest = sum(patterns.values()) - mass
        share = (mass + 1) / (mass + rest + 2)
        hit = [(sum(n * belief[v] for v, n in patterns.items() if v[j]) + 4) / (mass + 5) for j in range(3)]  # a labeler is right more often than not
        alarm = [(sum(n * (1 - belief[v]) for v, n in patterns.items() if v[j]) + 1) / (rest + 5) for j in range(3)]
    return belief


def classifier(spans: DataFrame) -> Column:
    """Whether a candidate is personal data: log odds of its features, learnt from the estimated labels."""
    features = ("size", *_LABELERS)
    counts = spans.groupBy(*features).agg(F.count(F.lit(1)).alias("n")).collect()  # at most 5 * 2 ** 3 rows
    patterns: dict[tuple[int, ...], int] = {}
    for r in counts:
        key = tuple(r[x] for x in _LABELERS)
        patterns[key] = patterns.get(key, 0) + r.n
    belief = estimate(patterns)
    yes, no = (sum(r.n * abs(flip - belief[tuple(r[x] for x in _LABELERS)]) for r in counts) for flip in (0, 1))
    score = F.lit(math.log((yes + 1) / (no + 1)))
    for feature in features:
        for value in sorted({r[feature] for r in counts}):
            own = [(r.n, belief[tuple(r[x] for x in _LABELERS)]) for r in counts if r[feature] == value]
            odds = (sum(n * b for n, b in own) + 1) / (yes + 2) / ((sum(n * (1 - b) for n, b in own) + 1) / (no + 2))
            score += F.when(F.col(feature) == value, math.log(odds)).otherwise(0.0)
    return score > 0


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, version, kind, start, end, base) of all personal data in the whole texts.

    Base kinds always count. Null, empty and clean texts give no rows. Candidates that overlap
    a base span are left out. Rows equal in doc_id and text count once; different texts with
    one doc_id, or with none, are told apart by ``version``.
    """
    found = stored(matches(docs).withColumn("base", F.col("kind").isin(*BASE)), "personal-data-matches")
    before = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    reached = F.max(F.when(F.col("base"), F.col("end"))).over(before.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(F.col("base"), F.col("start"))).over(before.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(ahead, F.col("end")) >= F.col("end"))
    spans = votes(found.withColumn("free", free).where("base or free"), announcing_words(found))
    spans = stored(spans, "personal-data-votes")
    judged = spans.where(F.col("base") | classifier(spans.where("not base")))
    return judged.select("doc_id", "version", "kind", "start", "end", "base")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then by kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every stored document: counts by base kind, a checksum of the base spans, and all spans."""
    docs = read_table(spark, root, "documents")
    order = reduce(lambda c, k: c.when(F.col("kind") == k[1], k[0]), enumerate(BASE | CANDIDATES), F.when(F.lit(False), 0))
    span = F.struct("start", order.alias("order"), "kind", "end")
    counts = [F.count_if((F.col("kind") == k) & F.col("base")).alias(f"n_{k}") for k in BASE]
    lists = [F.collect_list(F.when(F.col("base"), span)).alias("base"), F.collect_list(span).alias("spans")]
    found = personal_spans(docs).groupBy("doc_id", "version").agg(*counts, *lists)
    found = found.withColumn("base", _listed(F.col("base"))).withColumn("spans", _listed(F.col("spans")))
    return docs.select("doc_id", text_version().alias("version")).join(found, ["doc_id", "version"], "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )
