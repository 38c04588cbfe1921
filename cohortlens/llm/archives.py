"""Web archives packaged as ZIP files: written from pages, and read record by record in place.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, one gzip member per WARC
record, and ``indexes/index.cdx``, one line per record with its offset and length.  The reader parses the
ZIP's central directory (ZIP64 included), finds both members and reads single records by their range;
nothing is unpacked.  Files are opened through Arrow's file systems, so any shared store that Arrow
reaches (local mounts, HDFS, S3, GCS) will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.blocks import arrow_schema, stored
from cohortlens.plans.tables import table
from cohortlens.storage import new_output_dir

#: Uncompressed bytes after which a writer starts the next package.
PACKAGE_BYTES = 32_000_000
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """Where a stored ZIP member's bytes lie in the package."""

    offset: int
    size: int


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a Hadoop-style address."""
    if "://" not in uri:
        uri = uri.replace("file:", "", 1) if uri.startswith("file:") else uri
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_at(file, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def zip_members(file, size: int) -> dict[str, Member]:
    """Stored members of a ZIP file by name, from its central directory; compressed members are left out."""
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = _read_at(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if (count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF) and tail_at + end >= 20:
        locator = _read_at(file, tail_at + end - 20, 20)
        if locator[:4] == b"PK\x06\x07":
            wide = _read_at(file, struct.unpack_from("<Q", locator, 8)[0], 56)
            count, length, start = struct.unpack_from("<QQQ", wide, 32)
    directory, at, found = _read_at(file, start, length), 0, {}
    for _ in range(count):
        method, packed, full, name_len, extra_len, comment_len, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_len].decode()
        extra, pos = directory[at + 46 + name_len : at + 46 + name_len + extra_len], 0
        while pos + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, pos)
            if kind == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, pos + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            pos += 4 + n
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", _read_at(file, local + 26, 4))
            found[name] = Member(local + 30 + own_name + own_extra, packed)
        at += 46 + name_len + extra_len + comment_len
    return found


def warc_record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"WARC/1.1\r\nWARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A WARC record's headers (lower-case names) and its block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    return headers, rest[: int(headers["content-length"])]


def _page_urn(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _page_of(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a WARC record per page (page_id, url, html) and return the packages (path, size, records).

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal payloads of at least
    ``min_bytes`` bytes, the one with the smallest page_id is stored whole and the others as revisits to it.
    A task writes files under names of its own; only files of finished tasks are in the returned table,
    so repeated or lost attempts leave nothing that is read.
    """
    page = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("sha1", F.sha1("payload"))
    first = page.where(F.length("payload") >= min_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    page = page.join(first.drop("n"), "sha1", "left").select("page_id", "url", "payload", F.col("first"))

    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")  # one date for the whole job, whatever tasks are repeated

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        data, index, count = BytesIO(), [], 0

        def close() -> pa.RecordBatch:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
                z.writestr(DATA, data.getbuffer())
                z.writestr(INDEX, "".join(index))
            done = {"path": [f"{folder}/{path.rpartition('/')[2]}"], "size": [store.get_file_info(path).size], "records": [len(index)]}
            data.seek(0)
            data.truncate()
            index.clear()
            return pa.RecordBatch.from_pydict(done)

        for batch in batches:
            for row in zip(*batch.columns, strict=True):  # one payload at a time leaves Arrow's memory
                page_id, url, payload, first_id = (x.as_py() for x in row)
                http = HTTP.format(len(payload)).encode()
                headers = {
                    "WARC-Record-ID": _page_urn(page_id), "WARC-Date": written, "WARC-Target-URI": "".join(url.split()),
                    "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
                }
                if first_id is None or first_id == page_id:
                    record = warc_record("response", headers, http + payload)
                else:
                    record = warc_record("revisit", headers | {"WARC-Profile": REVISIT, "WARC-Refers-To": _page_urn(first_id)}, http)
                packed, at = gzip.compress(record, 5, mtime=0), data.tell()
                data.write(packed)
                index.append(f"{page_id} {at} {len(packed)}\n")
                count += len(record)
                if count >= PACKAGE_BYTES:
                    yield close()
                    count = 0
        if index:
            yield close()

    return stored(page.mapInArrow(write, "path string, size long, records long"), "archive-packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """One row per WARC record of the packages (path, size).

    Gives page_id, url, record_type, refers_to, payload (null for revisits, which store none), payload_bytes
    and payload_digest; the last two describe the full payload, also for revisits.  A stored payload that
    does not match its recorded digest raises ValueError.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    out = arrow_schema(schema)

    def rows(path: str, size: int) -> Iterator[dict]:
        store, name = open_store(path)
        with store.open_input_file(name) as file:
            members = zip_members(file, size)
            data, index = members[DATA], members[INDEX]
            for line in _read_at(file, *index).splitlines():
                _, offset, length = line.split()
                headers, block = parse_record(gzip.decompress(_read_at(file, data.offset + int(offset), int(length))))
                http, _, payload = block.partition(b"\r\n\r\n")
                kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response" and payload_digest(payload) != digest:
                    raise ValueError(f"{path}: the payload of {headers['warc-record-id']} does not match its digest")
                refers = headers.get("warc-refers-to")
                yield {
                    "page_id": _page_of(headers["warc-record-id"]), "url": headers["warc-target-uri"], "record_type": kind,
                    "refers_to": _page_of(refers) if refers else None, "payload": payload if kind == "response" else None,
                    "payload_bytes": int(http.lower().partition(b"content-length:")[2].split()[0]), "payload_digest": digest,
                }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part, held = [], 0
                for row in rows(path, size):
                    part.append(row)
                    held += len(row["payload"] or b"")
                    if held > 4_000_000 or len(part) == 1000:
                        yield pa.RecordBatch.from_pylist(part, schema=out)
                        part, held = [], 0
                if part:
                    yield pa.RecordBatch.from_pylist(part, schema=out)

    # Paths are tiny rows: deal them out by the bytes behind them, or all would be read by one task.
    tasks = (packages.agg(F.sum("size")).first()[0] or 0) // PACKAGE_BYTES + packages.sparkSession.sparkContext.defaultParallelism
    return packages.select("path", "size").repartition(tasks, "path").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold: size, digest and kind of every page's record."""
    packages = write_archives(table(spark, data_dir, "pages"), new_output_dir(spark, "web-archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
