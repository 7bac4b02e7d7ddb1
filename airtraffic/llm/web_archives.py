"""Web archives packed in ZIP files, read without unpacking them.

A package holds stored (not deflated) members: WARC archives whose records are gzip members
of their own, and an index with each record's place. The reader takes a package's end, parses
the central directory and its ZIP64 parts, finds where the members lie, reads the index, and
then fetches ranges of records only, spread over the cluster.

Packages lie in a folder that all executors reach, on any file system that pyarrow opens.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import work_dir
from .common import stored

#: Payloads of at least so many bytes are stored once; equal ones refer to it.
MIN_SHARED_BYTES = 1000
PACKAGE_BYTES = 32 << 20
SPAN_BYTES = 2 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_RECORD_URN = "urn:page:"
_DATE = "1970-01-01T00:00:00Z"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


# Writing


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20]", "", url or "") or "about:blank"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_RECORD_URN}{page_id}>",
        f"WARC-Target-URI: {target}", f"WARC-Date: {_DATE}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_RECORD_URN}{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _package(records: list[bytes]) -> bytes:
    places, at = [], 0
    for r in records:
        places.append(f"{at} {len(r)}\n")
        at += len(r)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        for name, data in ((ARCHIVE, b"".join(records)), (INDEX, "".join(places).encode())):
            with z.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.write(data)
    return out.getvalue()


def write_packages(pages: DataFrame, folder: str | None = None, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record for each page, and return the packages written: (package, n_records).

    ``pages`` has page_id, url and html; the payload is the html in UTF-8, empty where it is
    null. Of pages with equal payloads of at least 1000 bytes, that with the largest page_id
    is a response and the others revisit it. ``folder`` must be open to all executors; by
    default it is a new one in the cluster's shared folder. Only packages in the returned
    table count: a task that is lost or repeated may leave files of its own behind.
    """
    folder = folder or work_dir(pages.sparkSession, "packages")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    large = pages.where(F.octet_length(payload) >= MIN_SHARED_BYTES).select("page_id", F.sha1(payload).alias("digest"))
    large = stored(large, "payload-digests")
    shared = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(shared.select("digest", "refers_to"), "shared-payloads")
    revisits = large.join(shared, "digest").where("page_id != refers_to").select("page_id", "refers_to")
    rows = pages.select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)

        def finished(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(_package(records))
            return pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "n_records": [len(records)]})

        records, size = [], 0
        for batch in batches:
            for page_id, url, data, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records.append(_record(page_id, url, data, hashlib.sha1(data).hexdigest(), refers_to))
                size += len(records[-1])
                if size >= package_bytes:
                    yield finished(records)
                    records, size = [], 0
        if records:
            yield finished(records)

    return stored(rows.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "package string, n_records long"), "package-list")


# Reading


@dataclass
class Member:
    """A member of a ZIP file: its name, compression method, and where its data lies."""

    name: str
    method: int
    size: int
    header: int


def members(file, length: int) -> list[Member]:
    """The central directory of a ZIP file that can be read at any place (``file.read_at(size, offset)``)."""
    tail_at = max(0, length - 22 - 0xFFFF)
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)  # the mark may occur in the comment
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut short")
    count, size, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        locator = file.read_at(20, tail_at + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("no locator of the ZIP64 end of central directory")
        count, size, start = struct.unpack("<QQQ", file.read_at(56, int.from_bytes(locator[8:16], "little"))[32:56])
    directory, found, at = file.read_at(size, start), [], 0
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_comment, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:  # 64-bit values, for those fields only that are full
                wide = list(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        found.append(Member(name, method, packed, header))
        at += 46 + n_name + n_extra + n_comment
    return found


def data_offset(file, member: Member) -> int:
    """Where a member's data begins, behind its local header."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; records can be read from stored members only")
    n_name, n_extra = struct.unpack("<HH", file.read_at(4, member.header + 26))
    return member.header + 30 + n_name + n_extra


def _spans(package: str) -> Iterator[tuple[str, int, int]]:
    store, path = open_store(package)
    with store.open_input_file(path) as file:
        by_name = {m.name: m for m in members(file, file.size())}
        start, index = data_offset(file, by_name[ARCHIVE]), by_name[INDEX]
        places = [tuple(map(int, line.split())) for line in file.read_at(index.size, data_offset(file, index)).splitlines()]
    first, length = None, 0
    for at, n in places:
        first = at if first is None else first
        length += n
        if length >= SPAN_BYTES:
            yield package, start + first, length
            first, length = None, 0
    if length:
        yield package, start + first, length


def _records(data: bytes) -> Iterator[tuple]:
    while data:
        member = zlib.decompressobj(31)
        record = member.decompress(data)
        data = member.unused_data
        head, _, block = record.partition(b"\r\n\r\n")
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
        http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
        number = re.compile(rf"<{_RECORD_URN}(-?\d+)>")
        page, refers_to = (int(number.fullmatch(fields[f])[1]) if f in fields else None for f in ("warc-record-id", "warc-refers-to"))
        kind, size = fields["warc-type"], int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
        yield page, fields["warc-target-uri"], kind, refers_to, size, digest, payload if kind == "response" else None


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages named in column ``package``.

    Returns (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload). A
    revisit has the size and digest of the payload that it refers to, and a null payload.
    Damaged packages and records raise an error.
    """
    columns = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    names = [c.split()[0] for c in columns.split(", ")]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (p for batch in batches for p in batch.column(0).to_pylist()):
            spans = list(_spans(package))
            yield pa.RecordBatch.from_pydict({k: [s[i] for s in spans] for i, k in enumerate(("package", "start", "length"))})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (s for batch in batches for s in batch.to_pylist()):
            store, path = open_store(span["package"])
            with store.open_input_file(path) as file:
                rows = list(_records(file.read_at(span["length"], span["start"])))
            kinds = [pa.binary() if c == "payload" else pa.string() if c in ("url", "record_type", "payload_digest") else pa.int64() for c in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    tasks = packages.sparkSession.sparkContext.defaultParallelism
    spans = packages.select("package").repartition(tasks).mapInArrow(locate, "package string, start long, length long")
    return stored(spans, "record-spans").repartition(4 * tasks).mapInArrow(read, columns)
