"""Web archives: an exact round trip, and the ZIP directory against Python's own reader."""

import io
import zipfile

import pytest

from airtraffic.llm import web_archives


def test_pages_come_back_unchanged(spark):
    long = "<p>é long page</p>" * 100
    rows = [(1, "http://a.example/x y", long), (2, None, long), (9, "http://b.example/", long), (4, "", "<p>short</p>"), (5, "u", "<p>short</p>"), (6, "u", None), (7, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = web_archives.write_packages(pages, package_bytes=200)
    assert packages.agg({"n_records": "sum"}).first()[0] == len(rows)
    got = {r.page_id: r for r in web_archives.read_packages(packages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None), 7: ("response", None),
    }
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload == (None if i in (1, 2) else data)
    assert got[1].payload_digest == got[9].payload_digest


def test_no_pages_give_no_records(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.read_packages(web_archives.write_packages(pages)).count() == 0


class Bytes:
    """A file in memory that is read at given places."""

    def __init__(self, data):
        self.data = data

    def read_at(self, n, at):
        return self.data[at : at + n]


@pytest.mark.parametrize("comment", [b"", b"a comment with PK\x05\x06 in it, and more than 22 bytes after the mark"])
@pytest.mark.parametrize("wide", [False, True])
def test_directory_is_that_of_the_standard_reader(comment, wide):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.comment = comment
        for name in ("a.txt", "folder/é.txt"):
            with z.open(zipfile.ZipInfo(name), "w", force_zip64=wide) as f:
                f.write(name.encode() * 3)
    file = Bytes(out.getvalue())
    found = web_archives.members(file, len(file.data))
    assert [m.name for m in found] == ["a.txt", "folder/é.txt"]
    for m in found:
        assert file.read_at(m.size, web_archives.data_offset(file, m)) == m.name.encode() * 3
    with pytest.raises(ValueError):
        web_archives.members(Bytes(out.getvalue()[:40]), 40)


def test_counts_beyond_the_old_limit_use_the_wide_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for i in range(66000):
            z.writestr(zipfile.ZipInfo(str(i)), b"")
    found = web_archives.members(Bytes(out.getvalue()), len(out.getvalue()))
    assert len(found) == 66000 and found[-1].name == "65999"
    assert not any(m.size for m in found)
