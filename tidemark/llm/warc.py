"""Web archives (WARC): writing pages as gzip-compressed records and reading archives in splits.

Each record is a gzip member of its own, so an archive can be read from any
record.  The reader cuts files into byte ranges, one task each.  A task looks for
the gzip signature in its range, accepts a place only if what follows decodes to
a WARC header, and owns the records that begin inside its range, reading on past
the end for the last of them.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import files

SIGNATURE = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "page_id long, file string, offset long"
RECORD = "file string, offset long, record_type string, headers map<string,string>, payload binary, payload_digest string"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html) into one archive per partition.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest page_id is stored in full (``response``); the others become
    ``revisit`` records that name it.  The payload is the html in UTF-8; null html is an
    empty payload.  Rows that repeat the stored page_id and its payload are all
    stored in full; a null page_id is never named and is stored in full only
    where no other page has its payload.  Returns page_id, file and offset.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    stored = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").drop("copies")
    )
    marked = pages.join(stored, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("refers_to").eqNullSafe(F.col("page_id")), F.col("refers_to")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        name, at = f"pages-{TaskContext.get().partitionId():05d}.warc.gz", 0
        with files.finished_file(folder, name) as out:
            for batch in batches:
                offsets = []
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    member = compress(record(page_id, url, payload, refers_to, date))
                    out.write(member)
                    offsets.append(at)
                    at += len(member)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * len(offsets), pa.string()), pa.array(offsets, pa.int64())], names=["page_id", "file", "offset"]
                )

    return marked.mapInArrow(write, WRITTEN)


def compress(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record.  A revisit keeps the HTTP header, and with it the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    kind = [("WARC-Type", "response")] if refers_to is None else [
        ("WARC-Type", "revisit"), ("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers_to)),
    ]
    fields = [
        *kind, ("WARC-Record-ID", record_id(page_id)), ("WARC-Target-URI", "".join((url or "").splitlines())), ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "replace") + body + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str, *, split_bytes: int = 32 << 20, suffix: str = ".warc.gz") -> DataFrame:
    """Every record of the archives in ``folder``, read in splits of ``split_bytes``.

    Returns file, offset, record_type, headers (WARC and HTTP fields by lower-case
    name; HTTP fields begin with ``http:``), payload and payload_digest (base32
    SHA-1).  A folder without archives
    gives no rows.  Bytes between records that are not part of any are skipped.
    """
    splits = [(uri, a, min(a + split_bytes, size)) for uri, size in files.list_files(folder, suffix) for a in range(0, size, split_bytes)]
    ranges = spark.createDataFrame([(i, *s) for i, s in enumerate(splits)], "split int, file string, first long, last long")
    ranges = ranges.repartitionById(max(1, len(splits)), F.col("split"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                rows, held = [], 0
                for row in records_in(split["file"], split["first"], split["last"]):
                    rows.append(row)
                    held += len(row[4])
                    if held > 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    return ranges.mapInArrow(read, RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["file", "offset", "record_type", "headers", "payload", "payload_digest"])


def records_in(uri: str, first: int, last: int) -> Iterator[tuple]:
    """The records that begin in bytes ``first`` to ``last`` of one archive."""
    store, path = files.locate(uri)
    with store.open_input_file(path) as source:
        at = first
        while (at := find_member(source, at, last)) is not None:
            data, end = inflate(source, at)
            if data is None:
                at += 1
                continue
            yield (uri.rpartition("/")[2], at, *parse(data))
            at = end


def find_member(source, at: int, last: int) -> int | None:
    """The next place before ``last`` where a gzip member with a WARC header begins."""
    while at < last:
        window = source.read_at(min(READ_BYTES, last - at) + len(SIGNATURE) - 1, at)
        found = window.find(SIGNATURE)
        if found < 0:
            at += max(1, len(window) - len(SIGNATURE) + 1)
            continue
        at += found
        try:
            if zlib.decompressobj(31).decompress(source.read_at(4096, at), 5) == b"WARC/":
                return at
        except zlib.error:
            pass
        at += 1
    return None


def inflate(source, at: int) -> tuple[bytes | None, int]:
    """The content of the member at ``at`` and where it ends; None if it is damaged or cut off."""
    unpacker, parts = zlib.decompressobj(31), []
    step = 16384
    try:
        while not unpacker.eof:
            chunk = source.read_at(step, at)
            if not chunk:
                return None, at
            parts.append(unpacker.decompress(chunk))
            at, step = at + len(chunk), READ_BYTES
    except zlib.error:
        return None, at
    return b"".join(parts), at - len(unpacker.unused_data)


def parse(data: bytes) -> tuple[str, dict[str, str], bytes, str]:
    """Type, fields, payload and payload digest of one record; a revisit's digest is the one it states."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _fields(head, "")
    body = rest[: int(headers.get("content-length", 0))]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, body = body.partition(b"\r\n\r\n")
        headers |= _fields(http, "http:")
    kind = headers.get("warc-type", "")
    stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return kind, headers, body, stated if kind == "revisit" else base32_sha1(body)


def _fields(head: bytes, prefix: str) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {prefix + name.strip().lower(): value.strip() for name, _, value in lines}
