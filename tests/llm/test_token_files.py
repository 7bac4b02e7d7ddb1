"""Token files against a plain encoding of every text."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from airtraffic.llm import token_files
from airtraffic.llm.part_tokens import ByteTokenizer

# made-up scraps that meet at every kind of border between tokens
SCRAPS = [
    "a", "word", "THE", "don't", "It's", "'s", " ", "  ", "\n", "\t", "\r\n", " ", "　", " ", "\u0085", "é", "«", "中", "Ж",
    "!!", ".", "12", "<|endoftext|>", "<|", "_", "\x1c", "\x00", "😀", "İ",
]


def scraps(seed, n, longest=25):
    rng = random.Random(seed)
    return ["".join(rng.choice(SCRAPS) for _ in range(rng.randrange(longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer_file():
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def plain(path, texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    return [e.ids for e in t.encode_batch(texts, add_special_tokens=False)]


def test_parts_are_encoded_as_in_their_text(tokenizer_file):
    encoder = ByteTokenizer(tokenizer_file, max_parts=1500)  # forgets on the way
    for seed in range(20):
        texts = scraps(seed, 300)
        ids, ends = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == plain(tokenizer_file, texts)


def test_files_hold_every_document_in_order(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "_IDS_AT_ONCE", 500)
    texts = [None, "", *scraps(1, 150), " ".join(scraps(2, 3000, 8)), "twice", "twice"]
    doc_ids = [*range(0, 3 * len(texts) - 12, 3), None, 7, 7, 7]  # one missing, one three times
    rows = list(zip(doc_ids, texts, strict=True))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, path string, part int").repartition(5)
    files = token_files.write_token_files(docs, tokenizer_file)
    got = token_files.read_token_files(files).collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    expected, start = [], 0
    for (doc, _), ids in zip(rows, plain(tokenizer_file, [t or "" for _, t in rows]), strict=True):
        data = np.array([*ids, 0], "<u4").tobytes()
        expected.append((doc, start, len(ids) + 1, zlib.crc32(data)))
        start += len(ids) + 1
    assert sorted((r.start, r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in got) == [(s, d, n, c) for d, s, n, c in expected]
    assert sum(f.n_tokens for f in files.collect()) == start


def test_no_documents_give_no_files(spark, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(none, tokenizer_file)
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0


def test_every_stored_document_comes_back(spark, data_dir, tokenizer_file):
    root = f"{data_dir}/odd"
    texts = [r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = token_files.tokenised_documents(spark, root)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(r.n_tokens - 1 for r in got.collect()) == sorted(map(len, plain(tokenizer_file, texts)))
