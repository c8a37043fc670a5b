"""Dictionary-compressed web archives (``.warc.zst``): written and read by Spark tasks.

Each archive holds WARC 1.1 records in Zstandard frames of their own, so any record can be read alone. Pages of
a crawl resemble each other more than themselves; a dictionary built from the archive's own records makes such
small frames as dense as large ones. It stands in a skippable frame at the front, where readers of the format
look for it. Equal payloads are stored once: the record of the smallest page id is the response, the others
are revisits that name it and keep the HTTP header with the payload's length.

Spark's text writer puts the archives into the target folder, one per file, so every file system that Spark
can write to will do. The line feed that it adds ends up as the body of a last skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DICTIONARY_FRAME, _OTHER_FRAME = 0x184D2A5D, 0x184D2A50
_END = b"\r\n\r\n"
#: Payload bytes in one archive, which is made and read in memory.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
READ_SCHEMA = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _urn(page_id: int | None) -> str:
    return "<urn:page:null>" if page_id is None else f"<urn:page:{page_id}>"


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, first: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record with the page's HTTP response, or a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{base64.b32encode(digest).decode()}"), ("Content-Type", "application/http;msgtype=response")]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$&'()*+,/:;=?@[]~%")))
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", _urn(first))]
    body = http if revisit else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(body))])
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + _END


def archive(records: list[bytes]) -> bytes:
    """The records, each compressed alone with a dictionary built from all of them, behind that dictionary.

    With too few or too small records for a dictionary, there is none, and the frames stand for themselves.
    """
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        trained = None
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained)
    front = struct.pack("<II", _DICTIONARY_FRAME, len(trained)) + trained.as_bytes() if trained else b""
    return front + b"".join(map(packer.compress, records)) + struct.pack("<II", _OTHER_FRAME, 1)


def read_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    kind, size = struct.unpack_from("<II", content) if len(content) >= 8 else (0, 0)
    trained = zstandard.ZstdCompressionDict(content[8:8 + size]) if kind == _DICTIONARY_FRAME else None
    unpacker = zstandard.ZstdDecompressor(dict_data=trained)
    stream = io.BufferedReader(unpacker.stream_reader(content, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))
        stream.read(len(_END))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every row of ``pages`` (page_id, url, html) below ``path``.

    A NULL html is an empty payload, a NULL url leaves the target out. Among equal payloads the smallest
    non-NULL page_id is the response; rows that repeat this id are responses too, and if all ids are NULL, all
    rows are. Other columns are ignored. ``date`` is the capture time that the records state.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = rows.join(first, "digest").select(
        "page_id", "url", "payload", "digest", "first", (~F.col("page_id").eqNullSafe(F.col("first"))).alias("revisit"))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                row = [c[i].as_py() for c in batch.columns]
                held.append(record(*row, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([archive(held)], pa.binary())], ["archive"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([archive(held)], pa.binary())], ["archive"])

    made = rows.mapInArrow(archived, "archive binary")
    made.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record below ``path``: ids, payload (NULL for revisits), its full length and digest, and type."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in READ_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_archive(content.as_py()):
                    http, _, payload = block.partition(_END)
                    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    revisit = fields["warc-type"] == "revisit"
                    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"damaged record {fields['warc-record-id']}")
                    rows.append((_page(fields["warc-record-id"]), fields.get("warc-target-uri"), None if revisit else payload,
                                 length, digest, fields["warc-type"], _page(fields.get("warc-refers-to"))))
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(unpacked, READ_SCHEMA)
