"""Web archives written and read back; all pages are made up."""

import gzip
import hashlib
import os
import zipfile
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from dealscope.llm import archives
from dealscope.session import saved, scratch_path

PAGES = "page_id long, url string, html string, payload string, share int"
LONG = "<p>ü</p>" * 20


@pytest.fixture(scope="module")
def pages():
    html = [LONG, "short", "short", LONG, None, "", LONG + "x", "a\r\n\r\nb" * 50, "a\r\n\r\nb" * 50, "WARC/1.1\r\n" * 4000]
    rows = [(20 - i, f"http://a.example/{i} x\r\ny", h, "x", 1) for i, h in enumerate(html)]
    rows += [(100 + i, None, LONG, "", 0) for i in range(300)]
    return [*rows, (None, "http://b.example/", LONG, "", 0)]


def round_trip(spark, rows):
    packages = archives.written(spark.createDataFrame(rows, PAGES).repartition(3), scratch_path(spark, "archives"))
    packages = saved(packages, "packages")
    return packages, archives.records(packages)


def test_records_come_back_and_copies_point_to_the_first(spark, pages):
    packages, found = round_trip(spark, pages)
    assert packages.agg(F.sum("records")).first()[0] == len(pages)
    want = {}
    for key, url, html, *_ in pages:
        payload = (html or "").encode()
        first = min(k for k, _, h, *_ in pages if h == html and k is not None)
        first = None if key is None or len(payload) < 100 or key == first else first
        want[key] = ("revisit" if first else "response", str(first) if first else None, len(payload),
                     hashlib.sha256(payload).hexdigest(), b"" if first else payload,
                     url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"))
    rows = found.collect()
    assert len(rows) == len(pages)
    for r in rows:
        assert want[r["key"] and int(r["key"])] == (r["record_type"], r["refers_to"], r["payload_bytes"],
                                                    r["payload_digest"], bytes(r["payload"]), r["url"])


def test_packages_open_as_zip_files(spark, pages):
    packages, _ = round_trip(spark, pages)
    paths = [r["path"] for r in packages.collect()]
    types = []
    for path in paths:
        with zipfile.ZipFile(path.removeprefix("file:")) as package:
            assert package.testzip() is None
            types += [line for line in gzip.decompress(package.read(f"archive/{archives.DATA}")).split(b"\r\n")
                      if line.startswith(b"WARC-Type")]
    assert len(types) == len(pages)


def test_an_empty_table_gives_no_records(spark):
    assert round_trip(spark, [])[1].count() == 0


def test_full_packages_are_followed_by_others(spark, pages, monkeypatch, tmp_path):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 500)
    rest, sizes = iter([(str(i), None, os.urandom(300), "", None) for i in range(5)]), []
    while sum(sizes) < 5:
        with open(tmp_path / str(len(sizes)), "wb") as out:
            sizes.append(archives.package(rest, out, ""))
    assert sizes == [1] * 5 or sizes == [2, 2, 1]


def zip64(path, comment):
    """A package whose directory needs ZIP64 fields, made by raising the sizes at which they are used."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", 10)
        patch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as package:
            package.comment = comment
            for name in ("first", "archive/ä", "last"):
                package.writestr(name, name * 9)
            package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("comment", [b"", b"any comment" * 500])
def test_zip64_directories(tmp_path, comment):
    path = str(tmp_path / "large.zip")
    zip64(path, comment)
    with archives.opened(path) as file:
        members = archives.directory(file)
        assert {n: file.read_at(m.size, m.offset).decode() for n, m in members.items()} == {
            name: name * 9 for name in ("first", "archive/ä", "last")}


def test_uncompressed_archives_and_other_records(tmp_path):
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
    page = archives.record("7", None, b"<p>", "", None, "")
    with zipfile.ZipFile(path := str(tmp_path / "plain.wacz"), "w") as package:
        package.writestr("archive/a.warc", info + page)
        package.writestr(archives.INDEX, f'z 1 {{"filename": "a.warc", "offset": "{len(info)}", "length": "{len(page)}"}}\n'
                         f'a 1 {{"filename": "a.warc", "offset": "0", "length": "{len(info)}"}}\n')
    (compressed, offset, length), = archives.blocks(path)
    assert (compressed, length) == (False, len(info + page))
    with archives.opened(path) as file:
        found = [*archives.parsed(BytesIO(file.read_at(length, offset)))]
    assert [(f[0], f[1], f[4]) for f in found] == [("warcinfo", None, b"a: b\n"), ("response", "7", b"<p>")]
