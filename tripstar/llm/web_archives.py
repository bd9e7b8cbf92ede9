"""Web pages as WARC records in ZIP packages, read back by range.

A package holds one WARC file, each record compressed on its own, and an index
of where each record starts.  Both are stored without further compression, so
a reader finds them through the package's central directory (with its 64-bit
form for large packages) and reads single records without unpacking anything.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.files import new_folder, open_input, open_output
from tripstar.sources.store import materialize

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.json"
END, END64, LOCATE64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"    # ZIP directory signatures
READ_AHEAD = 8 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    """One record.  A revisit keeps the HTTP headers and leaves out the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile",
                   "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = http if revisit else http + payload
    fields += [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
               ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers of a record and of the HTTP response in it, and the payload."""
    def fields(head: bytes) -> dict:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return {"warc": warc, "http": fields(http), "payload": payload}


class Package:
    """Stored members of a ZIP package, found through its central directory."""

    def __init__(self, uri: str):
        self.source = open_input(uri)
        size = self.source.size()
        tail_at = max(0, size - 65_557)     # an end record with the longest comment
        tail = self.source.read_at(size - tail_at, tail_at)
        end = tail.rfind(END)
        if end < 0:
            raise ValueError(f"{uri} is not a ZIP package")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        locator = end - 20
        if locator >= 0 and tail[locator:locator + 4] == LOCATE64:
            at, = struct.unpack_from("<Q", tail, locator + 8)
            found = self.source.read_at(56, at)
            if found[:4] != END64:
                raise ValueError(f"{uri}: no 64-bit directory where it should be")
            count, length, start = struct.unpack_from("<QQQ", found, 32)
        self.members = dict(self._entries(self.source.read_at(length, start), count))

    @staticmethod
    def _entries(directory: bytes, count: int) -> Iterator[tuple[str, tuple[int, int]]]:
        at = 0
        for _ in range(count):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, size, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + n_name].decode()
            extra, stop = at + 46 + n_name, at + 46 + n_name + n_extra
            while extra + 4 <= stop:        # values too large for 32 bits follow in this order
                kind, n = struct.unpack_from("<HH", directory, extra)
                if kind == 1:
                    large = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                    size = next(large) if size == 0xFFFFFFFF else size
                    packed = next(large) if packed == 0xFFFFFFFF else packed
                    header = next(large) if header == 0xFFFFFFFF else header
                extra += 4 + n
            if method == 0:
                yield name, (header, packed)
            at = stop + n_note

    def span(self, name: str) -> tuple[int, int]:
        """Where a stored member's bytes start in the package, and how many there are."""
        header, size = self.members[name]
        n_name, n_extra = struct.unpack("<HH", self.source.read_at(4, header + 26))
        return header + 30 + n_name + n_extra, size

    def records(self) -> Iterator[dict]:
        """All records in order, by ranges of several records."""
        start, size = self.span(INDEX)
        first, _ = self.span(RECORDS)
        ranges = [json.loads(x) for x in self.source.read_at(size, start).splitlines()]
        held, held_at = b"", 0
        for entry in ranges:
            at, length = entry["offset"], entry["length"]
            if at < held_at or at + length > held_at + len(held):
                held, held_at = self.source.read_at(max(length, READ_AHEAD), first + at), at
            yield parse_record(gzip.decompress(held[at - held_at:at - held_at + length]))


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0,
                   date: dt.datetime | None = None) -> DataFrame:
    """Write each row of ``pages`` (``page_id, url, html``) as a WARC record.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest ``page_id`` is a response and the others revisit it; a
    repeated row of that page is a response too.  A null html is an empty
    payload, and a page without an id is never referred to.  Returns one row
    for each package: ``path, n_records``.
    """
    folder = new_folder(pages.sparkSession, "web-archives")
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1("html")
    # Only payloads that repeat are looked up, so unique pages are not shuffled by digest.
    repeated = materialize(
        pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy(digest.alias("_digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("_digest", "first"), "repeated-payloads")
    linked = pages.join(repeated, digest == F.col("_digest"), "left").select(
        "page_id", "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, index, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        if row is None:
            return
        with open_output(path) as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while row is not None:
                    record = gzip.compress(warc_record(
                        row["page_id"], row["url"], row["html"].encode(), row["refers_to"], when),
                        compresslevel=4, mtime=0)
                    member.write(record)
                    index.append(json.dumps({"page_id": row["page_id"], "offset": at,
                                             "length": len(record)}))
                    at += len(record)
                    row = next(rows, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [len(index)]})

    return materialize(linked.mapInArrow(write, "path string, n_records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read packages: one row for each record.  A response's payload is
    measured; a revisit tells its payload's size and digest in its headers."""

    def number(urn: str | None) -> int | None:
        text = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            rows = []
            for record in Package(path).records():
                warc, kind = record["warc"], record["warc"]["WARC-Type"]
                whole = kind == "response"
                rows.append({
                    "page_id": number(warc["WARC-Record-ID"]),
                    "payload_bytes": len(record["payload"]) if whole
                    else int(record["http"]["Content-Length"]),
                    "payload_digest": payload_digest(record["payload"]) if whole
                    else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "record_type": kind, "refers_to": number(warc.get("WARC-Refers-To"))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()), ("record_type", pa.string()),
                ("refers_to", pa.int64())]))

    return archives.repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and report what the archives hold."""
    return read_archives(write_archives(spark.read.parquet(f"{source_dir}/pages.parquet")))
