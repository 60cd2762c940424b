"""Deterministic WARC archives of web pages, with revisits for repeated payloads.

Pages are sorted by id into shards. Each shard rolls over to a further file
once the compressed size reaches a limit. Record ids, dates and digests are
derived from the page alone, so writing the same pages again gives the same
bytes. Files appear under their final name only when complete, and a manifest
commits the folder.

Defined cases: a null page is an empty payload; payloads under ``least_bytes``
are never revisits; rows with a null id come first and are always responses;
rows with the same id and payload are responses alike; an empty table gives a
manifest without files; further columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.llm.ranges import range_bounds, shard_count, shard_of
from circulation.llm.storage import new_file, open_store, read_manifest, write_manifest

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMESPACE = uuid.UUID("6f0f7f3c-7a0e-5c1c-9d1f-3b2a5f0c8e11")
_NEWLINES = re.compile(r"[\r\n\x00]+")


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{page_id} {digest}')}>"


def _header(fields: dict) -> bytes:
    lines = [f"{name}: {_NEWLINES.sub(' ', str(value))}" for name, value in fields.items()
             if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 date: str) -> bytes:
    """One compressed record; a revisit has the HTTP header but not the payload."""
    digest = hashlib.sha256(payload).hexdigest()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url or None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": record_id(refers_to, digest) if revisit else None,
        # Extension fields, so that readers need no index from record to page.
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(_header(fields) + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload an earlier page has."""
    rows = (pages.where("page_id is not null").where(F.octet_length("html") >= least_bytes)
            .select("page_id", F.unhex(F.sha2(F.col("html").cast("binary"), 256)).alias("digest")))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                        F.max("page_id").alias("last")).where("refers_to < last")
    return rows.join(firsts.drop("last"), "digest").where("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, pages_per_shard: int = 10_000,
                   file_bytes: int = 1 << 30, least_bytes: int = 100,
                   date: str = "2026-01-01T00:00:00Z") -> dict:
    """Write ``pages(page_id, url, html)`` to a new folder; returns the manifest."""
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    bounds = range_bounds(pages, "page_id",
                          shard_count(pages.select("page_id").count(), pages_per_shard))
    # A revisit travels as a row of its own that sorts just before its page, so
    # the payloads are shuffled once and never joined.
    rows = pages.select("page_id", F.lit(1).alias("kind"), "url", F.col("html").cast("binary")
                        .alias("data"), F.lit(None).cast("long").alias("refers_to")).union(
        revisits(pages, least_bytes).select("page_id", F.lit(0), F.lit(None), "digest", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        records = _records(batches, date)
        record = next(records, None)
        number, listed = 0, []
        while record is not None:
            name = f"pages-{record[0]:06d}-{number:04d}.warc.gz"
            with new_file(store, f"{root}/{name}") as out:
                size = count = 0
                while record is not None and size < file_bytes:
                    out.write(record[1])
                    size, count = size + len(record[1]), count + 1
                    record = next(records, None)
            listed.append({"name": name, "records": count, "bytes": size})
            number += 1
        yield pa.RecordBatch.from_pylist(listed, schema=pa.schema(
            [("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    files = (rows.withColumn("shard", shard_of(F.col("page_id"), bounds))
             .repartitionById(len(bounds) + 1, F.col("shard"))
             .sortWithinPartitions("page_id", "kind", "data", "url")
             .mapInArrow(write, "name string, records long, bytes long"))
    manifest = {"files": sorted((r.asDict() for r in files.collect()), key=lambda f: f["name"])}
    write_manifest(folder, manifest)
    return manifest


def _records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[tuple[int, bytes]]:
    """Shard and record of each page; revisit rows come before their page."""
    current, refers = None, {}
    for batch in batches:
        for page_id, kind, url, data, refers_to, shard in zip(
                *(batch.column(i) for i in range(batch.num_columns))):
            page_id, data = page_id.as_py(), data.as_py() or b""
            if page_id != current:
                current, refers = page_id, {}
            if kind.as_py() == 0:
                refers[data] = refers_to.as_py()
                continue
            known = refers.get(hashlib.sha256(data).digest()) if refers else None
            yield shard.as_py(), build_record(page_id, url.as_py(), data, known, date)


def read_records(stream) -> Iterator[tuple[dict, bytes]]:
    """Header fields and block of every record of a compressed archive."""
    decompressor, data = zlib.decompressobj(31), bytearray()
    chunk = stream.read(1 << 20)
    while chunk:
        data += decompressor.decompress(chunk)
        if not decompressor.eof:
            chunk = stream.read(1 << 20)
            continue
        chunk = decompressor.unused_data or stream.read(1 << 20)
        decompressor = zlib.decompressobj(31)
        end = data.index(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in data[:end].decode().split("\r\n")[1:])
        yield fields, bytes(data[end + 4:end + 4 + int(fields["Content-Length"])])
        data = bytearray()
    if data:
        raise ValueError("the archive ends inside a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder: ``page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload``.

    Digests of responses are computed from the payload and compared with the
    header; a revisit has no payload of its own.
    """
    names = [(i, f["name"]) for i, f in enumerate(read_manifest(folder)["files"])]
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def parse(fields: dict, block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
        number = lambda name: int(fields[name]) if name in fields else None
        return {"page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"),
                "record_type": fields["WARC-Type"], "refers_to": number("Refers-To-Page-ID"),
                "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                "payload_digest": digest, "payload": None if revisit else payload}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows = []
                    for record in read_records(stream):
                        rows.append(parse(*record))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return (spark.createDataFrame(names, "task int, name string")
            .repartitionById(max(1, len(names)), F.col("task"))
            .mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                              "payload_bytes long, payload_digest string, payload binary"))
