"""Web pages to dictionary-compressed WARC archives and back.

An archive begins with a Zstandard dictionary, built from its own records and
held in a skippable frame; every record after it is a frame of its own, so a
reader can start at any record.  A payload that was archived before becomes a
revisit record, which holds no payload and refers to the response.

Spark's text writer puts the archives in place, so they can go to any file
system that Spark writes to.  It ends each row with a line feed; every row here
ends in the head of a one-byte skippable frame, of which that line feed is the
content, so the files are valid Zstandard throughout.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Marks the skippable frame that holds the dictionary of an archive.
DICTIONARY_MAGIC = 0x184D2A5D
#: Head of a skippable frame with one byte of content.
LINE_FEED_FOLLOWS = struct.pack("<II", 0x184D2A50, 1)
DICTIONARY_BYTES = 64 << 10
#: The dictionary of an archive is built from the start of up to so many of its first records.
SAMPLE_RECORDS, SAMPLE_BYTES = 500, 8 << 10
REVISIT_FROM = 1000
#: An archive ends after so many records, because a reader loads whole archives.
ARCHIVE_RECORDS = 10_000

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_revisits(pages: DataFrame, least_bytes: int = REVISIT_FROM) -> DataFrame:
    """``(page_id, url, html, refers_to)`` for every row of ``pages(page_id, url, html)``.

    Of pages with the same payload of at least ``least_bytes``, the others refer
    to that with the largest ``page_id``.  Rows that repeat that id are responses
    too, and so are pages in a group where every id is null.
    """
    digest = F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256))
    pages = pages.select("page_id", "url", "html", digest.alias("payload"))
    last = (pages.where("payload is not null").groupBy("payload")
            .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(last, "payload", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = hashlib.sha1(payload).digest()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {re.sub(r'\s', '%20', url or 'about:blank')}",
            f"WARC-Payload-Digest: sha1:{b32encode(digest).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A trained dictionary, or the records themselves where they are too few to train one."""
    sample = [r[:SAMPLE_BYTES] for r in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[-DICTIONARY_BYTES:]


def _archives(batches: Iterator[pa.RecordBatch], date: str, level: int, most: int) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[bytes]:
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield _record(page_id, url, html or b"", refers_to, date)

    def rows() -> Iterator[bytes]:
        rest = records()
        while first := list(islice(rest, min(SAMPLE_RECORDS, most))):
            raw = _dictionary(first)
            yield struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw
            writer = zstandard.ZstdCompressor(level, dict_data=zstandard.ZstdCompressionDict(raw))
            for record in chain(first, islice(rest, most - len(first))):
                yield writer.compress(record)

    block, size = [], 0
    for row in rows():
        block.append(row + LINE_FEED_FOLLOWS)
        size += len(row)
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.binary())], ["frame"])
            block, size = [], 0
    yield pa.RecordBatch.from_arrays([pa.array(block, pa.binary())], ["frame"])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = REVISIT_FROM,
                   date: str = "1970-01-01T00:00:00Z", level: int = 3, most: int = ARCHIVE_RECORDS) -> None:
    """Write one record for each row of ``pages(page_id, url, html)``, in archives of at most ``most`` records.

    A null ``html`` is an empty payload, a null ``url`` becomes ``about:blank``, and
    no pages give no records.  ``date`` is the capture date of all records.
    """
    rows = with_revisits(pages, least_bytes).withColumn("html", F.col("html").cast("binary"))
    frames = rows.mapInArrow(lambda batches: _archives(batches, date, level, most), "frame binary")
    # A file takes the dictionary and the records that were compressed with it.
    frames.select(F.col("frame").cast("string")).write.options(compression="none", maxRecordsPerFile=most + 1).text(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            data = content.as_buffer()
            if not data or not len(data):
                continue
            magic, size = struct.unpack("<II", data[:8])
            if magic != DICTIONARY_MAGIC:
                raise ValueError("the archive doesn't begin with a dictionary")
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size].to_pybytes()))
            rows = list(_records(io.BufferedReader(reader.stream_reader(data[8 + size:], read_across_frames=True), 1 << 18)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]) if rows else _EMPTY


_EMPTY = pa.RecordBatch.from_pydict(
    {k: [] for k in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")},
    pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
               ("record_type", pa.string()), ("refers_to", pa.int64())]))


def _page(uri: str | None) -> int | None:
    number = (uri or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def _records(stream: io.BufferedReader) -> Iterator[tuple]:
    def fields() -> dict[str, str]:
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        next(lines, None)
        return dict(line.split(": ", 1) for line in lines)

    while stream.peek(1):
        head = fields()
        left = int(head["Content-Length"])
        if head["WARC-Type"] == "revisit":
            length = int(fields()["Content-Length"])
            digest = _hex(head["WARC-Payload-Digest"])
        else:
            length = int(fields()["Content-Length"])
            payload = stream.read(length)
            digest = hashlib.sha1(payload).hexdigest()
            if len(payload) != length or length > left or digest != _hex(head["WARC-Payload-Digest"]):
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        stream.read(4)
        yield _page(head["WARC-Record-ID"]), length, digest, head["WARC-Type"], _page(head.get("WARC-Refers-To"))


def _hex(digest: str) -> str:
    return b32decode(digest.removeprefix("sha1:")).hex()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``; responses are checked against their digests."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_read, RECORDS)

