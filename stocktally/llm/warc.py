"""WARC archives of web pages: written by Spark, read back one record at a time.

Every record is one gzip member, so an archive can be read from any record on.
The reader walks through an archive in order: it decompresses a little at a time,
frames each record by its Content-Length and checks the payload against its digest.

Archives go through Spark's own writer and reader, so they can lie in any store
that Spark reaches and a lost executor's files are written again.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.session import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_STEP = 1 << 16
RECORDS_IN_ARCHIVE = 10_000  # a reader takes an archive into memory whole, so none may grow with the table
GZIP = 31  # zlib's window setting for a gzip member
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
                 "payload_bytes long, payload_digest string, verified boolean")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit if ``refers_to`` names another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), uri))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return _gzip("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def members(archive: bytes) -> Iterator[Iterator[bytes]]:
    """The gzip members of an archive in order, each as an iterator of decompressed pieces."""
    view, at = memoryview(archive), 0

    def pieces() -> Iterator[bytes]:
        nonlocal at
        unpacker = zlib.decompressobj(GZIP)
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            step = view[at:at + READ_STEP]
            data = unpacker.decompress(step)
            at += len(step) - len(unpacker.unused_data)
            if data:
                yield data

    while at < len(view):
        member = pieces()
        yield member
        for _ in member:  # whatever the caller left unread
            pass


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(archive: bytes) -> Iterator[tuple]:
    """Every record of an archive, as a row of RECORD_SCHEMA."""
    for member in members(archive):
        data = bytearray()
        for piece in member:
            data += piece
            if b"\r\n\r\n" in data:
                break
        if not data:  # an empty member is padding
            continue
        end = data.find(b"\r\n\r\n")
        head = _fields(bytes(data[:end]))
        if not data.startswith(b"WARC/") or end < 0 or "content-length" not in head:
            raise ValueError("a record has no WARC header")
        del data[:end + 4]
        length = int(head["content-length"])
        for piece in member:
            data += piece
        if len(data) != length + 4 or data[length:] != b"\r\n\r\n":
            raise ValueError(f"record {head.get('warc-record-id')} does not hold the {length} bytes it states")
        http, _, payload = bytes(data[:length]).partition(b"\r\n\r\n")
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(stated).hex() if stated else None
        revisit = head["warc-type"] == "revisit"
        found = digest if revisit else hashlib.sha1(payload).hexdigest()
        yield (head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"),
               head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               None if revisit else payload,
               int(_fields(http)["content-length"]) if revisit else len(payload), found, found == digest)


def write_archives(pages: DataFrame, path: str, payload: str = "html", uri: str = "url", identity: str = "page_id",
                   min_revisit_bytes: int = 1000, date: str | None = None) -> None:
    """Write one record per row of ``pages`` under ``path``, a new folder of archives with up to RECORDS_IN_ARCHIVE records.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest id is a response with the payload and the others are revisits that
    refer to it. Record ids are ``urn:page:<id>``. A NULL payload is an empty one, a
    NULL uri leaves its field out, rows that repeat the largest id are all
    responses, and a row without an id is ``urn:page:none``.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(identity).alias("id"), F.col(uri).alias("uri"), body.alias("payload"),
                        F.sha1(body).alias("digest"))
    # Combined on each executor first; only digests that occur more than once go on.
    copies = (pages.select(F.col(identity).alias("id"), body.alias("payload"))
              .filter(F.octet_length("payload") >= min_revisit_bytes)
              .groupBy(F.sha1("payload").alias("digest")).agg(F.max("id").alias("original"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    # Stored, so that the pages are shuffled on their own and Spark can split a payload that very many share.
    copies = materialize(copies, "repeated-payloads")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                refers_to = f"urn:page:{row['original']}" if row["original"] not in (None, row["id"]) else None
                packed = record(f"urn:page:{'none' if row['id'] is None else row['id']}", row["uri"], row["payload"],
                                row["digest"], refers_to, date)
                if packed[-1]:
                    packed += _gzip(b"")  # an empty member ends in a zero byte
                yield pa.RecordBatch.from_arrays([pa.array([packed[:-1]], pa.binary())], ["value"])

    # A gzip member ends with its size; below 16 MiB the last byte is zero, which the writer's line end supplies.
    (rows.join(copies, "digest", "left").select("id", "uri", "payload", "digest", "original")
     .mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_IN_ARCHIVE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, with their payloads, in RECORD_SCHEMA.

    ``verified`` is false where a payload does not match its stated digest. A
    revisit has no payload; its size and digest are those it states.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        kinds = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
        schema = pa.schema(list(zip(names, kinds)))
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for found in read_records(archive.as_buffer()):
                    rows.append(found)
                    size += len(found[4] or b"") + 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(unpack, RECORD_SCHEMA)
