"""WARC archives of web pages: one gzip member per record, written and read inside Spark tasks.

Writing: of pages with equal payloads of at least ``REVISIT_BYTES`` bytes only the one
with the smallest page_id is stored as a ``response``; the others become ``revisit``
records that name it. Every task writes its own archive files under unique names, and
a manifest table, written by Spark, lists the files of the attempts that counted.
Archives of failed or repeated attempts are therefore never read.

Reading: an archive is read in order with incremental decompression. Each record is
framed by its Content-Length, and its digests are compared with its content; a record
that breaks off or does not match raises an error that names the file and offset.

Null html is an empty payload. Pages repeated with the same page_id are all stored as
responses, or all revisit the same page. Pages without a page_id are never referred to.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.tables import run_dir

from .shared_tables import stored

REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def _headers(first: str, fields: list[tuple[str, object]]) -> bytes:
    """A header block; line breaks in values are percent-encoded, nulls left out."""
    lines = [first, *(f"{k}: {str(v).replace('\r', '%0D').replace('\n', '%0A')}" for k, v in fields if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _page_uri(page_id: int | None) -> str | None:
    return None if page_id is None else f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers, payload length included, without the payload."""
    block = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block += b"" if revisit else payload
    head = _headers("WARC/1.1", [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _page_uri(page_id) or f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Target-URI", url), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Profile", PROFILE if revisit else None),
        ("WARC-Refers-To", _page_uri(refers_to)), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(source: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """The content of each gzip member with its offset, decompressed chunk by chunk."""
    offset, pending = 0, source.read(CHUNK)
    while pending:
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if not pending:
                raise ValueError(f"record at offset {offset} breaks off")
            parts.append(unpacker.decompress(pending))
            used += len(pending) - len(unpacker.unused_data)
            pending = unpacker.unused_data or (b"" if unpacker.eof else source.read(CHUNK))
        yield offset, b"".join(parts)
        offset += used
        pending = pending or source.read(CHUNK)


def _parse(block: bytes) -> tuple[dict[str, str], bytes]:
    head, gap, rest = block.partition(b"\r\n\r\n")
    if not gap:
        raise ValueError("headers do not end")
    fields = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {k.lower(): v.strip() for k, _, v in fields}, rest


def _page_of(uri: str | None) -> int | None:
    return int(uri[10:-1]) if uri and uri.startswith("<urn:page:") else None


def read_records(source: BinaryIO) -> Iterator[dict]:
    """Every record of an archive as a dict of the columns of ``RECORD_SCHEMA``, checked against its digests."""
    for offset, content in _members(source):
        fields, rest = _parse(content)
        size = int(fields["content-length"])
        block = rest[:size]
        if len(block) < size or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record at offset {offset} is not {size} bytes long")
        if fields["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"record at offset {offset} does not match its block digest")
        http, payload = _parse(block)
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if fields["warc-type"] == "response" and digest != hashlib.sha256(payload).hexdigest():
            raise ValueError(f"record at offset {offset} does not match its payload digest")
        yield {"page_id": _page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
               "record_type": fields["warc-type"], "refers_to": _page_of(fields.get("warc-refers-to")),
               "payload_bytes": int(http["content-length"]), "payload_digest": digest,
               "payload": payload if fields["warc-type"] == "response" else None}


def arrow_uri(path: str) -> str:
    """A path as Spark takes it, as Arrow takes it: with a scheme, and ``s3`` for Hadoop's names of it."""
    return re.sub(r"^s3[an]://", "s3://", path) if "://" in path or path.startswith("file:") else f"file://{path}"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages as (page_id, url, payload, digest, refers_to): refers_to is null unless the page revisits another."""
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    copied = own.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.col("page_id").isNull() | (F.col("page_id") != F.col("first"))
    return own.join(copied, "digest", "left").withColumn("refers_to", F.when(other, F.col("first"))).drop("first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to WARC archives under ``folder``; returns the stored manifest (path, records)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        out, path, records, size = None, None, 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    path, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{path}", compression=None)
                member = record(page["page_id"], page["url"], page["payload"], page["digest"], page["refers_to"],
                                page["refers_to"] is not None)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{folder}/{path}", records))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{path}", records))
        yield pa.RecordBatch.from_pydict({"path": [p for p, _ in done], "records": [n for _, n in done]},
                                         schema=pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return stored(with_revisits(pages).mapInArrow(write, "path string, records long"), "warc-manifest")


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives that the ``path`` column names, one archive per task at a time."""
    files = manifest.select("path").repartition(max(1, manifest.count()), "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = _store(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for row in read_records(source):
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if len(rows) >= 5000 or size >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, RECORD_SCHEMA)


def archive_folder(pages: DataFrame) -> str:
    """A fresh folder for archives in the cluster's shared folder."""
    return run_dir(pages.sparkSession, "warc")
