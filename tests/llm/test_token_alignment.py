"""Token alignment against a plain one, token by token, over whole texts."""

import hashlib
import os
from collections import Counter

import pytest

from airtraffic.llm.part_tokens import byte_values
from airtraffic.llm.token_alignment import FIRST_FILE, SECOND_FILE, align_tokens

from .test_token_files import scraps


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (FIRST_FILE, SECOND_FILE))


def spans(tokens):
    at, found = 0, []
    for token_id, data in tokens:
        found.append((at, at + len(data), token_id))
        at += len(data)
    return found


def plain(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, of = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), byte_values()
    first.encode_special_tokens = True

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    links, groups = [], []
    for text in texts:
        a = [(i, bytes(of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        a, b = spans(a), spans(b)
        links.append([(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]])
        ends = sorted({x[1] for x in a} & {y[1] for y in b})
        groups.append(";".join(
            "|".join(",".join(str(i) for _, e, i in side if start < e <= end) for side in (a, b)) for start, end in zip([0, *ends], ends)
        ))
        groups[-1] = (len(a), len(b), len(ends), groups[-1])
    count = Counter(pair for found in links for pair in found)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return [
        (*sizes, len(found), sum(count[p] == best[p[1]] for p in found), sum(count[p] for p in found), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for (*sizes, g), found in zip(groups, links, strict=True)
    ]


def rows_of(result):
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return sorted((tuple(r[c] for c in columns) for r in result.collect()), key=repr)


def test_alignment_is_that_of_all_token_pairs(spark, files):
    texts = [None, "", " ", "▁ marks a space", *scraps(8, 200), "the same words again " * 40, "the same words again"]
    rows = [(i if i % 17 else None, t, "x", 1) for i, t in enumerate(texts)] + [(5, "the same", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, slice int").repartition(4)
    expected = sorted(((r[0], *x) for r, x in zip(rows, plain([r[1] for r in rows], files), strict=True)), key=repr)
    assert rows_of(align_tokens(docs, *files, slice_bytes=2000)) == expected
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_stored_documents(spark, data_dir, files):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) < 1500")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = sorted(((r[0], *x) for r, x in zip(rows, plain([r[1] for r in rows], files), strict=True)), key=repr)
    assert rows_of(align_tokens(docs, *files)) == expected
