"""Web archives: WARC records inside ZIP packages, read by ranges.

Each package holds ``archive/data.warc.gz``, one gzip member per record, and
``indexes/index.tsv`` with the offset and length of every record. Both are
stored without further compression, so a reader finds them through the ZIP
directory and fetches single records without unpacking anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from lineqa.llm.files import create, random_access
from lineqa.llm.tables import stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.tsv"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name[len("<urn:page:"):-1]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: tuple[int | None] | None, date: str) -> bytes:
    """One WARC record. A revisit (``refers_to`` is given) keeps the HTTP headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: {_name(page_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to:
        lines += [f"WARC-Refers-To: {_name(refers_to[0])}", f"WARC-Profile: {_PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload (None in a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
            "payload": None if revisit else payload}


class Package:
    """A ZIP package behind a random-access file; only its directory is read at first."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        tail_at = max(0, size - 65557)
        tail = file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP package, or not complete")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        if 0xFFFF == count or 0xFFFFFFFF in (length, start):
            at = struct.unpack("<Q", file.read_at(8, tail_at + end - 12))[0]
            length, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
        directory, at = file.read_at(length, start), 0
        self.members: dict[str, tuple[int, int]] = {}
        while at < len(directory):
            method, packed, full, name, extra, comment, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
            own = directory[at + 46:at + 46 + name].decode()
            more = directory[at + 46 + name:at + 46 + name + extra]
            wide = [full, packed, header]
            while len(more) >= 4:
                kind, n = struct.unpack_from("<HH", more)
                if kind == 1:
                    values = iter(struct.unpack_from(f"<{n // 8}Q", more, 4))
                    wide = [next(values) if x == 0xFFFFFFFF else x for x in wide]
                more = more[4 + n:]
            if method == 0:
                self.members[own] = (wide[2], wide[0])
            at += 46 + name + extra + comment

    def start(self, member: str) -> int:
        """Where the content of a stored member begins in the package."""
        header = self.members[member][0]
        return header + 30 + sum(struct.unpack("<HH", self.file.read_at(4, header + 26)))

    def read(self, member: str) -> bytes:
        return self.file.read_at(self.members[member][1], self.start(member))


def _write_package(uri: str, records: Iterator[bytes]) -> int:
    index, at = io.StringIO(), 0
    with create(uri) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as out:
            for record in records:
                packed = gzip.compress(record, 4, mtime=0)
                out.write(packed)
                index.write(f"{at}\t{len(packed)}\n")
                at += len(packed)
        package.writestr(INDEX, index.getvalue())
    return at


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive every page (page_id, url, html; null html counts as empty).

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest page_id keeps the payload, and the others refer to it. Returns the
    paths of complete packages, one per task; a repeated task leaves an
    unlisted file at most.
    """
    run, date = uuid.uuid4().hex, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("body"))
    pages = pages.withColumn("digest", F.sha1("body"))
    keys = pages.groupBy("page_id", "digest").agg(F.max(F.octet_length("body")).alias("size"))
    first = keys.groupBy("digest").agg(F.max("page_id").alias("original"))
    choice = keys.join(first, "digest").select(F.col("page_id").alias("id"), F.col("digest").alias("of"), "size", "original")
    rows = pages.join(choice.hint("merge"), (F.col("digest") == F.col("of")) & F.col("page_id").eqNullSafe(F.col("id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, kept = TaskContext.get(), set()

        def records() -> Iterator[bytes]:
            for batch in chain([first_batch], batches):
                for page_id, url, body, digest, size, original in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    whole = size < least_bytes or page_id == original and digest not in kept
                    if page_id == original and size >= least_bytes:
                        kept.add(digest)
                    yield warc_record(page_id, url, body, None if whole else (original,), date)

        first_batch = next((x for x in batches if len(x)), None)
        if first_batch is not None:
            path = f"{folder}/{run}-{task.partitionId():06d}-{task.taskAttemptId()}.wacz"
            _write_package(path, records())
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(rows.select("page_id", "url", "body", "digest", "size", "original").mapInArrow(write, "path string"), "archives")


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages (path), each fetched by its range."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with random_access(path) as file:
                    package, rows, held = Package(file), [], 0
                    start = package.start(RECORDS)
                    for line in package.read(INDEX).decode().splitlines():
                        at, length = map(int, line.split("\t"))
                        rows.append(parse_record(gzip.decompress(file.read_at(length, start + at))))
                        held += rows[-1]["payload_bytes"]
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    listed = packages.repartition(max(1, packages.count()), "path")
    return listed.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
                                   "payload_bytes long, payload binary")
