"""WARC archives with one Zstandard frame per record and a dictionary built from the records.

Each file begins with a skippable frame (magic number 0x184D2A5D) that holds the
dictionary, as the WARC-Zstandard specification asks. The dictionary is trained
on the file's first records, a bounded buffer, so every file can be read alone.

Spark's text writer puts the frames into files, so lost or repeated tasks leave
no half-written archives. It ends each row with a separator; here that is an
empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.sinks import stored

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, record_type string, target_uri string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
BATCH_BYTES = 8 << 20


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_of(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return None if number == "none" else int(number)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with HTTP headers alone."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _page_urn(page_id)),
            ("WARC-Date", date)]
    if url is not None:
        # A URI has no spaces or control characters; a raw line break would end the header.
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)))
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _page_urn(refers_to))]
    head += [("WARC-Payload-Digest", digest), ("Content-Type", "application/http;msgtype=response"),
             ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return b"WARC/1.1\r\n" + lines.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary; with too few samples to train on, their first bytes as raw content."""
    try:
        return zstandard.train_dictionary(size, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def compressed(records: Iterator[bytes], dictionary_bytes: int, sample_bytes: int, level: int) -> Iterator[bytes]:
    """The frames of one file: dictionary first, then one per record."""
    sample, held = [], 0
    for one in records:
        sample.append(one)
        held += len(one)
        if held >= sample_bytes:
            break
    if not sample:
        return
    content = train_dictionary(sample, dictionary_bytes)
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(content))
    for one in sample:
        yield packer.compress(one)
    sample.clear()
    for one in records:
        yield packer.compress(one)


def write_archives(pages: DataFrame, path: str, revisit_min_bytes: int = 0, dictionary_bytes: int = 32 << 10,
                   sample_bytes: int = 2 << 20, level: int = 3, date: str | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into WARC files in the folder ``path``.

    The payload is the html in UTF-8, null as empty. Of records with equal
    payloads of at least ``revisit_min_bytes``, the one with the largest page_id
    is a response and the others revisit it. Rows that repeat that page_id are
    responses too, as are all rows of a payload that never comes with a page_id.
    An empty table gives no archive.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    # Only payloads that come twice need a look-up, so that table stays small unless much is repeated.
    twice = stored(rows.where(F.octet_length("payload") >= revisit_min_bytes).groupBy("digest")
                   .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1 AND first IS NOT NULL").select("digest", "first"), "repeated-payloads")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    planned = rows.join(twice, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (record(*(c[i].as_py() for c in batch.columns), date) for batch in batches for i in range(batch.num_rows))
        out, size = [], 0
        for frame in compressed(made, dictionary_bytes, sample_bytes, level):
            out.append(frame)
            size += len(frame)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    (planned.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).option("compression", "none").text(path))


def _fields(source: io.BufferedReader) -> dict[str, str]:
    found = {}
    while (line := source.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one file as rows of ``RECORDS``; a payload that does not match its digest is an error."""
    if not content:
        return
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    body = memoryview(content)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(body[8:8 + size])))
    source = io.BufferedReader(unpacker.stream_reader(body[8 + size:], read_across_frames=True), 1 << 16)
    while version := source.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        head = _fields(source)
        block = source.read(int(head["content-length"]))
        source.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        response = head["warc-type"] == "response"
        if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
        refers = None if response else _page_of(head["warc-refers-to"])
        yield (_page_of(head["warc-record-id"]), head["warc-type"], head.get("warc-target-uri"), refers, digest, length,
               payload if response else None)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, files in parallel, with columns as in ``RECORDS``."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row if with_payload else (*row[:-1], None))
                    size += 200 + (row[5] if with_payload else 0)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parsed, RECORDS)
