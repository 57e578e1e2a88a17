"""Web archives: WARC records in ZIP packages, written and read in place.

A package holds ``archive/data.warc.gz``, in which every record is a gzip member
of its own, and ``indexes/index.cdxj``, which says where each record lies. Both
are stored in the ZIP file as they are. So a reader needs the central directory
at the end of the file (its ZIP64 form where a package has over 4 GB), then the
index, and reads the bytes of the records it wants; nothing is unpacked. Members
that are compressed cannot be read in place and raise an error.

Records whose payload equals an earlier one only point to it ("revisit").

Packages lie in any folder that all executors see and pyarrow can open (local or
shared paths, hdfs, s3, gs, abfs). Each attempt of a task writes files of its own;
those of attempts that failed are in no result and are never read. Null and empty
payloads have no bytes; null keys and addresses are left out of a record and read
as null. An empty table gives no packages, and no records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import saved

DATA, INDEX = "data.warc.gz", "indexes/index.cdxj"
#: Bytes of a package after which a task starts the next one, and of records read at once.
PACKAGE_BYTES, READ_BYTES = 256 << 20, 8 << 20
#: Shortest payload that another record may point to, in bytes.
LEAST_SHARED = 100
#: Tasks that the copies of one payload are dealt to at most.
SHARES = 64
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP, KEY = "application/http", "urn:x-page:"
CONTENT_LENGTH = re.compile(rb"^content-length: *(\d+)", re.IGNORECASE | re.MULTILINE)
#: What may not stand in a header or an index as it is.
CONTROLS = re.compile(r"[\x00-\x20\x7f]")
PLACES = ["path", "compressed", "offset", "length"]
RECORDS = ("record_type string, key string, url string, refers_to string, payload binary, payload_bytes long, "
           "payload_digest string")
NAMES = [column.split()[0] for column in RECORDS.split(", ")]
TYPES = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]


class Member(NamedTuple):
    """Where a stored file lies in a package."""
    offset: int
    size: int


def opened(path: str, write: bool = False) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_output_stream(name) if write else system.open_input_file(name)


# Writing

def record(key: str | None, url: str | None, payload: bytes, digest: str, first: str | None, when: str) -> bytes:
    """A WARC record; with ``first`` it points to that record instead of holding the payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = answer.encode() + (b"" if first else payload)
    name = f"urn:uuid:{uuid.uuid4()}" if key is None else KEY + key
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {when}", f"Content-Type: {HTTP}; msgtype=response", f"Content-Length: {len(block)}",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {url}")
    if first:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{KEY}{first}>"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def package(records: Iterator[tuple], out: BinaryIO, when: str) -> int:
    """Write records until the package is full; returns how many."""
    index, size = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
        with packed.open(f"archive/{DATA}", "w", force_zip64=True) as data:
            for key, url, payload, digest, first in records:
                address = url and CONTROLS.sub(lambda m: f"%{ord(m[0]):02X}", url)
                written = data.write(gzip.compress(record(key, address, payload, digest, first, when), 4, mtime=0))
                place = json.dumps({"filename": DATA, "offset": size, "length": written, "digest": f"sha256:{digest}"})
                index.append(f"{address or '-'} {when} {place}\n")
                size += written
                if size >= PACKAGE_BYTES:
                    break
        packed.writestr(INDEX, "".join(index))
    return len(index)


def with_first(pages: DataFrame) -> DataFrame:
    """Mark rows whose payload another row with a smaller key has.

    Copies of one payload are dealt to shares by their keys, and what all shares
    together say goes back to each share, so no task gets all copies.
    """
    share = F.pmod(F.xxhash64("key"), F.lit(SHARES))
    pages = pages.withColumn("share", share)
    parts = (pages.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest", "share")
             .agg(F.min("key").alias("first"), F.count("*").alias("copies")))
    shared = (parts.groupBy("digest").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"),
                                          F.collect_set("share").alias("share"))
              .where("copies > 1").select("digest", "first", F.explode("share").alias("share")))
    return (pages.join(shared, ["digest", "share"], "left")
            .withColumn("first", F.when(F.col("key") > F.col("first"), F.col("first"))).drop("share"))


def written(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
            when: datetime | None = None) -> DataFrame:
    """Write a record for every row to packages in a new folder; path and number of records of each package.

    Write or collect the result once: every time it is computed, it writes the
    packages again under new names. Rows without a key point to no other row.
    Of rows that repeat the smallest key of a payload, each holds the payload.
    """
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name)
    moment = (when or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = with_first(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), content.alias("payload"),
                                   F.sha2(content, 256).alias("digest")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for b in batches for r in zip(*((x.as_py() for x in c) for c in b.columns), strict=True))
        for following in records:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            with opened(path, write=True) as out:
                count = package(chain([following], records), out, moment)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return (rows.select(F.col("key").cast("string"), "url", "payload", "digest", F.col("first").cast("string"))
            .mapInArrow(write, "path string, records long"))


# Reading

def directory(file: pa.NativeFile) -> dict[str, Member]:
    """Stored files of a ZIP archive by name, from the central directory at its end."""
    size = file.size()
    start = max(0, size - 65557)  # a comment of 65535 bytes may follow the 22 bytes of the end record
    tail = file.read_at(size - start, start)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP directory")
    length, offset = struct.unpack_from("<II", tail, at + 12)
    locator = at - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\6\7":
        end = file.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        length, offset = struct.unpack_from("<QQ", end, 40)
    entries, found, at = file.read_at(length, offset), {}, 0
    while entries[at:at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, whole, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", entries, at + 20)
        header, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46:at + 46 + n_name].decode()
        extra = entries[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the numbers that did not fit above, in this order
                large = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                whole, packed, header = (next(large) if x == 0xFFFFFFFF else x for x in (whole, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            # The local header repeats name and extra fields, whose lengths may differ.
            n_name_here, n_extra_here = struct.unpack("<HH", file.read_at(4, header + 26))
            found[name] = Member(header + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def blocks(path: str) -> Iterator[tuple[bool, int, int]]:
    """Runs of neighbouring records in a package: whether compressed, offset and length."""
    with opened(path) as file:
        members = directory(file)
        if INDEX not in members:
            raise ValueError(f"{path} holds no {INDEX} stored without compression")
        file.seek(members[INDEX].offset)
        places = []
        for line in file.read(members[INDEX].size).splitlines():
            place = json.loads(line[line.index(b" {"):])
            places.append((place["filename"], int(place["offset"]), int(place["length"])))
    run, start, end = "", 0, 0
    for name, offset, length in [*sorted(places), ("", 0, 0)]:
        if (name, offset) != (run, end) or end - start >= READ_BYTES:
            if run:
                yield run.endswith(".gz"), members[f"archive/{run}"].offset + start, end - start
            run, start = name, offset
        end = offset + length


def parsed(stream: BinaryIO) -> Iterator[tuple]:
    """Records of a WARC stream, as columns of RECORDS."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        payload, answer = stream.read(int(fields["content-length"])), b""
        if fields.get("content-type", "").startswith(HTTP):
            answer, _, payload = payload.partition(b"\r\n\r\n")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if fields["warc-type"] == "revisit":
            said = CONTENT_LENGTH.search(answer)
            size, digest = said and int(said[1]), fields.get("warc-payload-digest", "").removeprefix("sha256:")
        key, first = (fields.get(f, "").strip("<>") for f in ("warc-record-id", "warc-refers-to"))
        yield (fields["warc-type"], key.removeprefix(KEY) if key.startswith(KEY) else None, fields.get("warc-target-uri"),
               first.removeprefix(KEY) or None, payload, size, digest)


def records(packages: DataFrame) -> DataFrame:
    """Records of packages (column path), read in place in shares of about READ_BYTES.

    Columns: record_type, key, url, refers_to (the key of the record that holds
    the payload), payload, and the length and SHA-256 of the full payload.
    """
    spark = packages.sparkSession

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = [(path, *block) for block in blocks(path)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], PLACES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, compressed, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with opened(path) as file:
                    content = BytesIO(file.read_at(length, offset))
                rows, size = [], 0
                for row in parsed(gzip.GzipFile(fileobj=content) if compressed else content):
                    rows.append(row)
                    size += len(row[4])
                    if size >= READ_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    places = saved(packages.select("path").mapInArrow(located, "path string, compressed boolean, offset long, length long"),
                   "places")
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // (8 * READ_BYTES))
    return places.repartition(tasks).mapInArrow(read, RECORDS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES, strict=True)], NAMES)
