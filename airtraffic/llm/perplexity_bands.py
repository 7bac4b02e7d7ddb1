"""Quality rules: a few counts of a text, and how surprising its words are in its language.

A modified Kneser-Ney model of word pairs is counted by Spark over all documents. Pairs are
split by hash into parts that grow in number with the corpus. Each slice of texts sends every
part the sorted pairs that belong there, and the part counts them: first to learn how many
different words each word has before and after it, then to give each text the cost of its
pairs. Texts whose perplexity lies outside their language's usual band, above or below, are
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import UNKNOWN, free_name, stored
from .words import Words, mix, slices, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Half the width of a language's band, in median absolute deviations of log perplexity.
BAND_WIDTH = 6.0
SYMBOLS = "[#*$%&|<>]"

#: Words are told apart by so many bits of their hash; beyond two million, rare words share a number.
_BITS = 21
_WORDS = 1 << _BITS
#: Text bytes whose word pairs are counted at a time.
_PART_BYTES = 8 << 20
#: Word pairs that are gathered before they are sent to be counted; many sorted at once take less room.
_GATHERED = 1 << 22
#: Words whose frequency is looked up before pairs are sent. This changes how much room the pairs take, not the result.
COMMON_WORDS = 1 << 17
#: Words are summed up in blocks of so many.
_BLOCK = 1 << 16
_PLACES = np.uint64(0x9E3779B97F4A7C15)


def _word_pairs(words: Words, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the one before it, as one number, and the text they are in; a text's edges count as a word.

    The same word in another language is another word.
    """
    coded = langs.dictionary_encode()
    lang = np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]
    n = words.n + (words.n > 0)
    text, starts = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
    with np.errstate(over="ignore"):
        number = mix(mix(words.hashes() + lang[words.text])) >> np.uint64(64 - _BITS)
        before = (mix(mix(lang + _PLACES)) >> np.uint64(64 - _BITS))[text]
    after, at = before.copy(), starts[words.text] + words.position
    after[at], before[at + 1] = number, number
    return before << np.uint64(_BITS) | after, text


def _packed(values: np.ndarray) -> bytes:
    """Numbers as the sizes of their byte planes, then each plane compressed by itself; planes of zeros take no room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    found = [pa.compress(x.tobytes(), codec="zstd", asbytes=True) if x.any() else b"" for x in planes]
    return np.array([len(x) for x in found], np.uint32).tobytes() + b"".join(found)


def _unpacked(data: bytes, kind: type, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes, at = np.zeros((n, size), np.uint8), 4 * size
    for k, length in enumerate(np.frombuffer(data, np.uint32, size).tolist()):
        if length:
            planes[:, k] = np.frombuffer(pa.decompress(data[at : at + length], n, codec="zstd", asbytes=True), np.uint8)
        at += length
    return planes.view(kind)[:, 0]


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(n, 1).tolist()
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def _about_words(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each word, from distinct pairs: how often it comes first, with how many words once, twice and more often; and after how many words it comes."""
    first, second = (pairs >> np.uint64(_BITS)).astype(np.int64), (pairs & np.uint64(_WORDS - 1)).astype(np.int64)
    about = np.empty((5, _WORDS), np.int32)
    about[0] = np.bincount(first, counts, _WORDS)
    for k, found in enumerate((counts == 1, counts == 2, counts > 2), 1):
        about[k] = np.bincount(first[found], minlength=_WORDS)
    about[4] = np.bincount(second, minlength=_WORDS)
    return about


@dataclass
class WordModel:
    """What the probability of a word after another takes beside the pair's own count."""

    off: np.ndarray  # discounts of pair counts
    total: np.ndarray  # of each word, the pairs it begins
    left: np.ndarray  # share of them left to words not seen after it
    alone: np.ndarray  # of each word, its probability after an unknown one

    @classmethod
    def fit(cls, words: np.ndarray, n: np.ndarray) -> WordModel:
        """From :func:`_about_words` of all pairs, and how many pairs occur 1, 2, 3 and 4 times."""
        off, (total, once, twice, more, before) = _discounts(n), words
        left = np.where(total > 0, (off[1] * once + off[2] * twice + off[3] * more) / np.maximum(total, 1), 1)
        less = _discounts(np.bincount(np.minimum(before, 5), minlength=6)[1:5])[np.minimum(before, 3)]
        alone = (before - less + less.sum() / _WORDS) / max(1, before.sum())
        return cls(off, np.maximum(total, 1).astype(np.float32), left.astype(np.float32), alone.astype(np.float32))

    def probability(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of each pair's second word after its first, if the pair was seen ``counts`` times."""
        first, second = pairs >> np.uint64(_BITS), pairs & np.uint64(_WORDS - 1)
        return (counts - self.off[np.minimum(counts, 3)]) / self.total[first] + self.left[first] * self.alone[second]


_DEALT = "task int, part int, slice long, n int, pairs binary, texts binary"
_DEALT_SCHEMA = pa.schema([("task", pa.int32()), ("part", pa.int32()), ("slice", pa.int64()), ("n", pa.int32()), ("pairs", pa.binary()), ("texts", pa.binary())])


def _common_first(texts: DataFrame) -> np.ndarray:
    """A new number for each word: the most common words of a sixteenth of the texts get the smallest ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            pairs, _ = _word_pairs(split_words(part.column(0)), part.column(1))
            word, n = np.unique(pairs & np.uint64(_WORDS - 1), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word[n > 1].astype(np.int32), "n": n[n > 1]})

    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(16)) == 0).select("text", "lang")
    counted = some.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = counted.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word").toArrow()["word"].to_numpy()
    rare = np.ones(_WORDS, bool)
    rare[common] = False
    numbers = np.empty(_WORDS, np.uint32)
    numbers[np.concatenate([common, np.flatnonzero(rare)])] = np.arange(_WORDS, dtype=np.uint32)
    return numbers


def _gathered(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The arrays joined to some of at least ``_GATHERED`` numbers, and the rest; each joined one can be changed."""
    held: list[np.ndarray] = []
    for x in arrays:
        held.append(x)
        if sum(map(len, held)) >= _GATHERED:
            joined, held = np.concatenate(held), []
            yield joined
    if held:
        yield np.concatenate(held)


def _keys(pairs: np.ndarray, bits: int, numbers: np.ndarray) -> np.ndarray:
    """Word pairs by the words' new ``numbers``, with the one of 2 ** bits parts they belong to in front.

    Common words have small numbers, so that most steps between sorted keys are short. The last
    bits of the second word's number, moved on by a distance that depends on the first word, name
    the part: so the pairs of a common word spread over all parts.
    """
    first, second = (numbers[x].astype(np.uint64) for x in (pairs >> np.uint64(_BITS), pairs & np.uint64(_WORDS - 1)))
    part = second + mix(first) & np.uint64((1 << bits) - 1)
    return part << np.uint64(2 * _BITS) | first << np.uint64(_BITS) | second >> np.uint64(bits)


def _dealt_pairs(pairs: np.ndarray, text: np.ndarray, bits: int, numbers: np.ndarray) -> Iterator[dict]:
    """The sorted word pairs for each of 2 ** bits parts, and the text of each pair."""
    keys = _keys(pairs, bits, numbers)
    order = np.argsort(keys)
    yield from _dealt_keys(keys[order], text[order], bits)


def _dealt_keys(keys: np.ndarray, text: np.ndarray | None, bits: int) -> Iterator[dict]:
    """The sorted keys of each part, as steps from pair to pair, and the text of each if given."""
    ends = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(2 * _BITS))
    for part in np.flatnonzero(np.diff(ends)).tolist():
        a, b = ends[part], ends[part + 1]
        first, rest = keys[a:b] >> np.uint64(_BITS) & np.uint64(_WORDS - 1), keys[a:b] & np.uint64(_WORDS - 1)
        step = np.diff(first, prepend=np.uint64(0))
        rest[1:] -= np.where(step[1:] == 0, rest[:-1], np.uint64(0))
        texts = None if text is None else _packed(text[a:b].astype(np.uint32))
        yield {"part": part, "n": int(b - a), "pairs": _packed(step << np.uint64(24) | rest), "texts": texts}


def _all_pairs(batches: Iterator[pa.RecordBatch], bits: int, numbers: np.ndarray) -> Iterator[dict]:
    """The word pairs of many texts for each part; only their keys are held, and sorted in place."""
    keys = (_keys(_word_pairs(split_words(p.column(0)), p.column(1))[0], bits, numbers) for batch in batches for p in slices(batch))
    for gathered in _gathered(keys):
        gathered.sort()
        yield from _dealt_keys(gathered, None, bits)


def _pairs_of(rows: list[dict], bits: int) -> np.ndarray:
    """The word pairs in rows of one part, by the words' new numbers."""
    found = []
    for r in rows:
        steps = _unpacked(r["pairs"], np.uint64, r["n"])
        step, rest = steps >> np.uint64(24), steps & np.uint64((1 << 24) - 1)
        starts = np.flatnonzero(np.append(True, step[1:] > 0))
        total = np.cumsum(rest, dtype=np.uint64)
        rest = total - np.repeat(total[starts] - rest[starts], np.diff(np.append(starts, r["n"])))
        found.append(np.cumsum(step, dtype=np.uint64) << np.uint64(_BITS) | rest << np.uint64(bits))
    pairs = np.concatenate(found)
    return pairs | np.uint64(rows[0]["part"]) - mix(pairs >> np.uint64(_BITS)) & np.uint64((1 << bits) - 1)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each part, which follow each other."""
    rows: list[dict] = []
    for row in (x for batch in batches for k in range(batch.num_rows) for x in batch.slice(k, 1).to_pylist()):
        if rows and rows[0]["part"] != row["part"]:
            yield rows
            rows = []
        rows.append(row)
    if rows:
        yield rows


def _sizes(texts: DataFrame) -> tuple[int, int]:
    """Into how many parts the word pairs are split, as a power of two, and how many tasks share them."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(_BITS, (size // _PART_BYTES).bit_length())
    return bits, max(min(1 << bits, 16), (1 << bits) // 8)


def word_model(texts: DataFrame, bits: int, tasks: int, numbers: Broadcast) -> WordModel:
    """The model of all word pairs of ``texts`` (text, lang), by the words' new ``numbers``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _all_pairs(batches, bits, numbers.value):
            yield pa.RecordBatch.from_pylist([row | {"task": row["part"] % tasks, "slice": 0}], _DEALT_SCHEMA)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = np.zeros((5, _WORDS), np.int32), np.zeros(4, np.int64)
        for rows in _by_part(batches):
            pairs, counts = np.unique(_pairs_of(rows, bits), return_counts=True)
            words += _about_words(pairs, counts)
            n += np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        if n.any():
            blocks = [_packed(words[:, a : a + _BLOCK].astype(np.int64).ravel()) for a in range(0, _WORDS, _BLOCK)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(-1, len(blocks)), pa.int32()), "counts": [_packed(n), *blocks]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        size = 4 if rows["block"].iloc[0] < 0 else 5 * _BLOCK
        return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [_packed(sum(_unpacked(x, np.int64, size) for x in rows["counts"]))]})

    dealt = texts.select("text", "lang").mapInArrow(deal, _DEALT).repartitionById(tasks, "task").sortWithinPartitions("part")
    counted = dealt.mapInArrow(count, "block int, counts binary").groupBy("block").applyInPandas(add, "block int, counts binary")
    found = {r.block: r.counts for r in counted.collect()}
    if not found:
        return WordModel.fit(np.zeros((5, _WORDS), np.int64), np.zeros(4, np.int64))
    words = np.concatenate([_unpacked(found[k], np.int64, 5 * _BLOCK).reshape(5, _BLOCK) for k in range(_WORDS // _BLOCK)], axis=1)
    return WordModel.fit(words, _unpacked(found[-1], np.int64, 4))


def _repeated(words: Words) -> np.ndarray:
    """Of each text, the words that lie in a group of three words found twice or more in it."""
    text, n = words.text, len(words.index)
    covered = np.zeros(n + 2, bool)
    if n >= 3:
        x = words.index.astype(np.uint64)
        with np.errstate(over="ignore"):
            code = mix(mix(mix(x[:-2] + _PLACES) + x[1:-1]) + x[2:]) + text[:-2].astype(np.uint64) * _PLACES
        at = np.flatnonzero(text[:-2] == text[2:])
        order = at[np.argsort(code[at], kind="stable")]
        same = code[order][1:] == code[order][:-1]
        again = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        for k in range(3):
            covered[again + k] = True
    return np.bincount(text[covered[:n]], minlength=len(words.n))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Of each text, the lines with a word that equal an earlier line of it."""
    split = pc.split_pattern(texts, "\n")
    n = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    lines = split.flatten().dictionary_encode()
    text, code = np.repeat(np.arange(len(n)), n), lines.indices.to_numpy(zero_copy_only=False)
    real = pc.match_substring_regex(lines.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)[code]
    text, code = text[real], code[real].astype(np.int64)
    once = np.unique(text * (len(lines.dictionary) + 1) + code) // (len(lines.dictionary) + 1)
    return np.bincount(text, minlength=len(n)) - np.bincount(once, minlength=len(n))


def _row_hash() -> Column:
    """Tells rows apart that share a doc_id or have none; rows that are equal in all that is judged share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit(UNKNOWN)), F.coalesce("text", F.lit("")))


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"


def _counts(part: pa.RecordBatch, words: Words) -> pa.RecordBatch:
    """What is counted of each text, beside its doc_id, lang and row_hash."""
    texts = part.column(0)
    chars = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)[words.index]
    symbols = pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy(zero_copy_only=False)[words.index]
    columns = {
        "doc_id": part.column(2), "lang": part.column(1), "row_hash": part.column(3), "n_words": words.n.astype(np.int64),
        "word_chars": np.bincount(words.text, chars, len(texts)).astype(np.int64),
        "n_symbols": np.bincount(words.text, symbols, len(texts)).astype(np.int64),
        "n_dup_lines": _repeated_lines(texts), "n_repeat_words": _repeated(words),
    }
    return pa.RecordBatch.from_pydict(columns)


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, row_hash) and each text's counts and log perplexity: the mean cost of its word pairs."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("doc_id").cast("long"), _row_hash().alias("row_hash"))
    bits, tasks = _sizes(texts)
    share = docs.sparkSession.sparkContext.broadcast
    numbers = share(_common_first(texts))
    model = share(word_model(texts, bits, tasks, numbers))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, part in enumerate(p for batch in batches for p in slices(batch)):
            words = split_words(part.column(0))
            counted = pa.BufferOutputStream()
            with pa.ipc.new_stream(counted, (found := _counts(part, words)).schema) as out:
                out.write_batch(found)
            own = {"task": k % tasks, "part": -1, "slice": first + k, "n": part.num_rows, "texts": counted.getvalue().to_pybytes()}
            yield pa.RecordBatch.from_pylist([own], _DEALT_SCHEMA)
            for row in _dealt_pairs(*_word_pairs(words, part.column(1)), bits, numbers.value):
                yield pa.RecordBatch.from_pylist([row | {"task": row["part"] % tasks, "slice": first + k}], _DEALT_SCHEMA)

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs: dict[int, np.ndarray] = {}
        for rows in _by_part(batches):
            if rows[0]["part"] < 0:
                yield pa.RecordBatch.from_pydict({"slice": [r["slice"] for r in rows], "counted": [r["texts"] for r in rows], "costs": pa.nulls(len(rows), pa.binary())})
                continue
            pairs, place, counts = np.unique(_pairs_of(rows, bits), return_inverse=True, return_counts=True)
            each, at = -np.log(model.value.probability(pairs, counts))[place], 0
            for r in rows:
                found = np.bincount(_unpacked(r["texts"], np.uint32, r["n"]), each[at : at + r["n"]]).astype(np.float32)
                known = costs.get(r["slice"], found[:0])
                short, long = sorted((known, found), key=len)
                long[: len(short)] += short
                costs[r["slice"]] = long
                at += r["n"]
        if costs:
            yield pa.RecordBatch.from_pydict({"slice": list(costs), "counted": pa.nulls(len(costs), pa.binary()), "costs": [x.tobytes() for x in costs.values()]})

    def finish(rows: pa.Table) -> pa.Table:
        found = pa.ipc.open_stream(next(x for x in rows["counted"].to_pylist() if x is not None)).read_all()
        total = np.zeros(len(found))
        for x in rows["costs"].drop_null().to_pylist():
            part = np.frombuffer(x, np.float32)
            total[: len(part)] += part
        n = found["n_words"].to_numpy()
        return found.append_column("log_perplexity", pa.array(total / (n + 1)))

    dealt = texts.mapInArrow(deal, _DEALT).repartitionById(tasks, "task").sortWithinPartitions("part", "slice")
    costs = dealt.mapInArrow(cost, "slice long, counted binary, costs binary")
    return costs.groupBy("slice").applyInArrow(finish, "doc_id long, lang string, row_hash long, " + MEASURES)


def judge(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Each document's measures, whether the counts fail it (base_failed), and whether it is kept.

    The counts fail texts of under 50 words and texts of which over half lies in repeated
    groups of three words. Of the others, those are kept whose log perplexity is within
    ``band_width`` median absolute deviations of their language's median. Null and empty
    texts have no words and fail; a null language is a language of its own.
    """
    found = stored(measures(docs), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    passed = found.where(~F.col("base_failed"))
    middle = stored(passed.groupBy("lang").agg(F.percentile_approx("log_perplexity", 0.5).alias("middle")), "medians")
    away = F.abs(F.col("log_perplexity") - F.col("middle"))
    spread = passed.join(middle, "lang").groupBy("lang").agg(F.first("middle").alias("middle"), F.percentile_approx(away, 0.5).alias("spread"))
    bands = stored(spread, "perplexity-bands")
    usual = F.coalesce(away <= band_width * F.greatest("spread", F.lit(0.005)), F.lit(False))
    return found.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & usual).drop("middle", "spread")


def keep_good(docs: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns; each row by its own verdict, whatever its doc_id."""
    row = free_name(docs, "row_hash")
    kept = judge(docs, band_width).where("kept").select(F.col("row_hash").alias(row)).distinct()
    return docs.withColumn(row, _row_hash()).join(kept, row, "left_semi").select(*docs.columns)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for each stored document."""
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")
    return judge(read_table(spark, root, "documents")).select("doc_id", *columns)
