"""Web archives: writing pages as WARC records, and reading archives of any size in parallel.

Each record is a gzip member of its own, so an archive can be read from any point on: a task scans its
range of bytes for gzip's first bytes, takes a place for a record only if what follows decodes to a
WARC header, and reads the records that start inside its range, the last one beyond its end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 8 << 20
#: Tasks that the ranges of very large archives are dealt out to.
MOST_TASKS = 20_000
BLOCK_BYTES = 256 << 10
#: The first bytes of a gzip member that holds deflated data.
GZIP_START = b"\x1f\x8b\x08"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 31  # zlib's window setting for gzip members


class Record(NamedTuple):
    headers: dict[str, str]  # names in small letters
    http: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location with or without a scheme (``file:``, ``hdfs:``, ``s3:``)."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location[5:].lstrip("/")
    return fs.FileSystem.from_uri(location)


# ----- writing ----------------------------------------------------------------------------------
def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record. A revisit keeps its HTTP header, and so the payload's length, alone."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {IDENTICAL_PAYLOAD}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def earlier_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a page with a smaller id has, too.

    Only digests are grouped, and they combine before the shuffle, however common a payload is.
    """
    digests = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes")).where(F.col("bytes") >= least_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives (path, bytes, records).

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest page_id is a response and the others revisit it.
    Each task writes an archive under a name of its own. Only the archives in the returned table are
    complete, so it must be computed once and kept; what a lost executor began stays unlisted.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    copies = earlier_copies(pages, least_bytes)
    joined = pages.withColumn("digest", F.sha1("html")).join(copies, ["page_id", "digest"], "left")
    # As text: pandas turns numbers beside nulls into floats, which can't tell large ids apart.
    joined = joined.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, path, name, size, records = None, "", f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                if target is None:
                    system, path = open_location(name)
                    system.create_dir(path.rpartition("/")[0])
                    target = system.open_output_stream(path, compression=None)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                size += target.write(encode_record(page_id, row.url, row.html.encode(), refers_to))
                records += 1
        if target is not None:
            target.close()
            yield pd.DataFrame({"path": [name], "bytes": [size], "records": [records]})

    return joined.mapInPandas(write, "path string, bytes long, records long")


# ----- reading ----------------------------------------------------------------------------------
def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name.strip()}


def parse_record(data: bytes) -> Record | None:
    """A decompressed record, or None if it is broken."""
    head, found, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    length = headers.get("content-length", "")
    if not data.startswith(b"WARC/") or not found or not length.isdigit() or len(rest) < int(length):
        return None
    block = rest[: int(length)]
    if "application/http" not in headers.get("content-type", ""):
        return Record(headers, {}, block)
    http, _, payload = block.partition(b"\r\n\r\n")
    return Record(headers, _headers(http), payload)


def _member(source: BinaryIO, at: int) -> tuple[bytes, int] | None:
    """The data of the member that starts at a byte, and where it ends; None if no record starts there."""
    source.seek(at)
    unpack, parts, checked = zlib.decompressobj(_GZIP), [], False
    while not unpack.eof:
        block = source.read(BLOCK_BYTES)
        if not block:
            return None
        at += len(block)
        try:
            parts.append(unpack.decompress(block))
        except zlib.error:
            return None
        if not checked and sum(map(len, parts)) >= 5:
            if not b"".join(parts).startswith(b"WARC/"):
                return None
            checked = True
    return b"".join(parts), at - len(unpack.unused_data)


def records_between(source: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """The records that start from ``start`` up to ``end``. Broken ones are passed over."""
    at = start
    while at < end:
        source.seek(at)
        block = source.read(min(BLOCK_BYTES, end - at) + len(GZIP_START) - 1)
        found = block.find(GZIP_START)
        if found < 0:
            at += max(len(block) - len(GZIP_START) + 1, 1)
            continue
        at += found
        member = _member(source, at)
        record = parse_record(member[0]) if member else None
        if record:
            yield record
        at = member[1] if member else at + 1


def read_warc(archives: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of ``archives`` (path, bytes), read by ranges of bytes:

    record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes and, unless
    ``payloads`` is off, payload. Digest and length are those of the payload read; of a revisit, which
    has none, those that its headers give. Broken records are left out.
    """
    ranges = archives.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "bytes").alias("end"))
    columns = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long" + ", payload binary" * payloads

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in columns.split(", ")]
        for frame in frames:
            for row in frame.itertuples(index=False):
                out, held = [], 0
                system, path = open_location(row.path)
                with system.open_input_file(path) as source:
                    for record in records_between(source, int(row.start), int(row.end)):
                        kind = record.headers.get("warc-type")
                        digest, size = payload_digest(record.payload), len(record.payload)
                        if kind == "revisit":
                            digest = record.headers.get("warc-payload-digest", "").removeprefix("sha1:")
                            size = int(record.http.get("content-length", 0))
                        out.append((record.headers.get("warc-record-id"), kind, record.headers.get("warc-target-uri"), record.headers.get("warc-refers-to"), digest, size, record.payload)[: len(names)])
                        held += len(record.payload) if payloads else 100
                        if held > 8 << 20:
                            yield pd.DataFrame(out, columns=names)
                            out, held = [], 0
                yield pd.DataFrame(out, columns=names)

    # A range is a few bytes here and megabytes in its archive, so the number of tasks can't follow from these rows' size.
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS))).mapInPandas(read, columns)

