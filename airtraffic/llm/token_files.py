"""Tokenised corpora as flat binary files that training jobs map into memory.

A dataset is a folder of files in the corpus's order, ascending by doc_id. ``<name>.ids``
holds token ids one after the other as unsigned 16-bit integers, or 32-bit ones if the
vocabulary needs them; ``<name>.docs`` holds the doc_ids as signed 64-bit integers; and
``<name>.offsets`` holds, as unsigned 64-bit integers, how many ids of the whole corpus come
before each of its documents, and before the next file. All are little-endian. Each task
writes one file without knowing the others; the offsets follow from the prefix sums of the
tasks' counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table, work_dir
from .part_tokens import byte_tokenizer
from .common import stored
from .web_archives import open_store
from .words import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Stands in the files for a missing doc_id.
NO_ID = -(1 << 63)
_IDS_AT_ONCE = 2 << 20


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = END_ID, folder: str | None = None) -> DataFrame:
    """Write all documents' token ids, with ``end_id`` after each document's, as a dataset of files.

    Returns a row per file: path (without suffix), n_docs, n_tokens, first_token (ids of the
    files before it) and id_bytes. A null or empty text is its end id alone. Repeated rows are
    written each; rows with one doc_id follow each other in the order of their texts, and those
    without one come first. An empty table gives no file. Other columns are ignored. A task
    that fails leaves a file that no returned row names.
    """
    folder = folder or work_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        encoder, name = byte_tokenizer(tokenizer), uuid.uuid4().hex
        kind = np.dtype("<u2" if encoder.vocabulary <= 1 << 16 else "<u4")
        doc_ids, lengths = [], []
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in (part for batch in batches for part in slices(batch)):
                ids, ends = encoder.encode(batch.column(1))
                out.write(np.insert(ids, ends, end_id).astype(kind))
                lengths.append(np.diff(ends, prepend=0) + 1)
                doc_ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
        if not lengths:
            return
        with store.open_output_stream(f"{root}/{name}.docs") as out:
            out.write(np.concatenate(doc_ids).astype("<i8"))
        n = np.concatenate(lengths)
        yield pa.RecordBatch.from_pydict({
            "part": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "n_docs": [len(n)], "n_tokens": [int(n.sum())],
            "id_bytes": [kind.itemsize], "lengths": [n.astype("<u4").tobytes()],
        })

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                ends = np.cumsum(np.frombuffer(row["lengths"], "<u4"), dtype=np.uint64)
                with store.open_output_stream(f"{path}.offsets") as out:
                    out.write((np.append(np.uint64(0), ends) + np.uint64(row["first_token"])).astype("<u8"))
            yield batch.select(["path", "n_docs", "n_tokens", "first_token", "id_bytes"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(dealt.mapInArrow(write, "part long, path string, n_docs long, n_tokens long, id_bytes long, lengths binary"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    bases = files.select("part", "n_tokens").select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"))
    placed = files.join(F.broadcast(bases), "part").select("path", "n_docs", "n_tokens", "first_token", "id_bytes", "lengths")
    return stored(placed.mapInArrow(finish, "path string, n_docs long, n_tokens long, first_token long, id_bytes long"), "token-file-list")


def _mapped(path: str) -> pa.Buffer:
    """A whole file as memory: mapped where the store is a local or mounted folder, read otherwise."""
    store, path = open_store(path)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer() if os.path.getsize(path) else pa.py_buffer(b"")
    with store.open_input_file(path) as file:
        return file.read_buffer()


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of a dataset's files, named in ``path`` with their ``id_bytes``.

    Returns (doc_id, start, n_tokens, ids): the ids of the corpus before the document, how
    many it has with its end id, and these as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(_mapped(f"{row['path']}.ids"), f"<u{row['id_bytes']}")
            doc_ids = np.frombuffer(_mapped(f"{row['path']}.docs"), "<i8")
            offsets = np.frombuffer(_mapped(f"{row['path']}.offsets"), "<u8").astype(np.int64)
            at = 0
            while at < len(doc_ids):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _IDS_AT_ONCE, side="right")) - 1)
                ends = offsets[at : to + 1] - offsets[0]
                data = ids[ends[0] : ends[-1]].astype("<u4")
                binary = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(((ends - ends[0]) * 4).astype("<i4")), pa.py_buffer(data)])
                docs = pa.array(doc_ids[at:to], mask=doc_ids[at:to] == NO_ID)
                yield pa.RecordBatch.from_arrays([docs, pa.array(offsets[at:to]), pa.array(np.diff(ends)), binary], ["doc_id", "start", "n_tokens", "ids"])
                at = to

    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "id_bytes").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def tokenised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored documents as token files, and read back where each lies, with a checksum of its ids."""
    files = write_token_files(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
