"""Near-duplicate documents by SimHash and BK-trees.

A document's fingerprint has 64 bits, each set if over half of its word shingles' hashes
have it. Documents whose fingerprints differ in few bits are near-duplicates, and so are
all that such links connect.

BK-trees find the links: a node's children are keyed by their Hamming distance to it, so a
search follows only the edges that can lead within the radius. One tree over all documents
would not fit anywhere, so the distinct fingerprints are dealt into shards that agree on
some bits, in such a way that each pair within the radius meets in one shard at least. A
shard's tree is built where its searches run; no tree is broadcast, since they grow with
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ascii_lower_words, free_name, stored, utf8
from .components import connected_groups

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 for a text without words.

    Words lie between ASCII white space, A-Z in lower case; a text of fewer words than a
    shingle has one shingle of all its words. Repeated shingles count each time.
    """
    words = ascii_lower_words(data)
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, _CHUNK):
        end = min(start + _CHUNK, last)
        columns = [words[start + k : end + k] for k in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in zip(*columns, strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a long) of every whole text; a null text counts as empty."""

    @F.pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda data: fingerprint(data, shingle_words)).astype("int64")

    return docs.select("doc_id", sketch(utf8()).alias("fingerprint"))


class BKTree:
    """Numbers under Hamming distance; each child is keyed by its distance to its parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, label: int) -> None:
        if self.root is None:
            self.root = (value, label, {})
            return
        node = self.root
        while True:
            d = (node[0] ^ value).bit_count()
            if d not in node[2]:
                node[2][d] = (value, label, {})
                return
            node = node[2][d]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Labels of the numbers at most ``radius`` bits away."""
        todo = [self.root] if self.root else []
        while todo:
            at, label, children = todo.pop()
            d = (at ^ value).bit_count()
            if d <= radius:
                yield label
            todo += [c for k, c in children.items() if d - radius <= k <= d + radius]


def _bits(positions: range) -> int:
    return sum(1 << p for p in positions)


def _parts(positions: list[int], n: int) -> list[list[int]]:
    return [positions[i * len(positions) // n : (i + 1) * len(positions) // n] for i in range(n)]


def shard_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks such that two numbers within ``max_bits`` bits agree under one at least.

    Of max_bits + 1 parts one is equal; of as many parts of the remaining bits, again one is.
    """
    n, everything = max_bits + 1, list(range(64))
    return [
        _bits(part) | _bits(again)
        for part in _parts(everything, n)
        for again in _parts([p for p in everything if p not in part], n)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _tree_links(values: np.ndarray, labels: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all of a shard's numbers within the radius, one per merge of two groups."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value, label in zip(values.view(np.uint64).tolist(), labels.tolist(), strict=True):
        for other in tree.within(value, radius):
            if top(other) != top(label):
                parent[top(label)] = top(other)
                yield label, other
        tree.add(value, label)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all labels whose fingerprints differ in up to ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint, with a long ``label``.
    """
    masks = shard_masks(max_bits)
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)]))
    dealt = prints.select(shards.alias("shard"), "fingerprint", "label").select("shard.*", "fingerprint", "label")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (rows["mask"].diff().fillna(1) != 0) | (rows["bits"] != rows["bits"].shift())
            starts = np.flatnonzero(new.to_numpy())
            yield found(rows, starts, np.append(starts[1:], starts[-1]))  # the last shard may go on in the next batch
            rest = rows.iloc[starts[-1] :]
        if rest is not None:
            yield found(rest, np.array([0]), np.array([len(rest)]))

    def found(rows: pd.DataFrame, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
        values, labels = rows["fingerprint"].to_numpy(), rows["label"].to_numpy()
        shared = np.flatnonzero(ends - starts > 1)
        links = [x for k in shared for x in _tree_links(values[starts[k] : ends[k]], labels[starts[k] : ends[k]], max_bits)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.repartition("mask", "bits").sortWithinPartitions("mask", "bits").mapInPandas(search, "a long, b long")


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate groups: (doc_id, fingerprint as a long, component_id).

    component_id is the smallest doc_id that links of up to ``max_bits`` differing bits reach,
    the document itself included. Texts without words (null, empty, blank) have fingerprint 0
    and link like any other. Other columns are ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("label")), "distinct-fingerprints")
    groups = connected_groups(near_links(distinct, max_bits))
    named = distinct.join(groups, F.col("label") == F.col("node"), "left")
    named = stored(named.select("fingerprint", F.coalesce("component", "label").alias("component_id")), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents left when each near-duplicate group keeps the one with the smallest doc_id.

    One row of a group stays, also where rows share a doc_id; one without a doc_id stays if no
    row of its group has any. The rows are numbered and written first, so that the numbers hold.
    """
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = near_groups(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_bits)
    groups = groups.select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def hex16(c: str) -> Column:
    return F.lower(F.lpad(F.hex(c), 16, "0"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, with fingerprints as 16 hex digits."""
    groups = near_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", hex16("fingerprint"))
