"""Web archives (WARC) of individually compressed records that share a dictionary.

A Zstandard dictionary is built from a sample of the pages. Every archive begins
with it, in a skippable frame, and holds one compressed frame for each record,
so that any reader of ``.warc.zst`` files can open one record without the rest.
A page whose payload was archived already becomes a short revisit record.

Archives are written by Spark's own file writer and therefore to any storage it
knows: each section of some megabytes is a line, and the line separator is itself
an empty skippable frame, which readers pass over. Every section begins with the
dictionary, so a new archive can start at any of them.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import new_path
from .samples import hashed_sample

MIN_REVISIT_BYTES = 100
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")     # an empty skippable frame
# An archive holds up to 32 sections; each ends with the record that fills its 4 MB.
SECTION_BYTES = 4 << 20
SECTIONS_PER_ARCHIVE = 32
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
ENTRY = ("page_id long, url string, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long")


def build_dictionary(pages: DataFrame, rows: int = 500, size: int = 64 * 1024) -> bytes:
    """A dictionary from at most ``rows`` pages of ordinary length; empty if these are too few."""
    usual = pages.where(F.length("html").between(1, 50_000)).select("page_id", "html")
    sample = hashed_sample(usual, rows, "page_id").collect()
    texts = [(HEADERS % len(r["html"]) + r["html"]).encode() for r in sample]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def name_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``first_id``: the smallest ``page_id`` with the same payload.

    Payloads under 100 bytes are left alone. Only digests that occur more than
    once are joined back, so most pages find no partner.
    """
    marked = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    marked = marked.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    again = (marked.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
             .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return marked.join(again, "digest", "left")


def record(page_id, url, payload: bytes, digest: str, first_id) -> bytes:
    """One WARC record: the response itself, or a revisit of the page ``first_id``."""
    revisit = first_id is not None and first_id != page_id
    body = (HEADERS % len(payload)).encode() + (b"" if revisit else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
             f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{first_id}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str | None = None) -> str:
    """Write all ``pages`` as archives below a new folder and return its path.

    A null ``html`` is an empty payload. Repeated rows of the page that others
    revisit are all responses; pages with a null id revisit others but are never
    revisited. A partition fills as many archives of about 128 MB as it needs.
    """
    spark = pages.sparkSession
    path = path or new_path(spark, "warc")
    shared = build_dictionary(pages)

    def compress(parts):
        made = zstandard.ZstdCompressionDict(shared) if shared else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=made, write_checksum=True)
        info = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:page:info>\r\nWARC-Date: " \
            + DATE.encode() + b"\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
        head = writer.compress(info)
        if shared:
            head = struct.pack("<II", DICTIONARY_MAGIC, len(shared)) + shared + head

        def section(frames):
            return pa.RecordBatch.from_arrays([pa.array([head + b"".join(frames)], pa.binary())],
                                              names=["section"])

        frames, size = [], 0
        for part in parts:
            for page_id, url, html, digest, first_id in zip(*(c.to_pylist() for c in part.columns)):
                frames.append(writer.compress(record(page_id, url, html.encode(), digest, first_id)))
                size += len(frames[-1])
                if size >= SECTION_BYTES:
                    yield section(frames)
                    frames, size = [], 0
        if frames:
            yield section(frames)

    sections = (name_revisits(pages).select("page_id", "url", "html", "digest", "first_id")
                .mapInArrow(compress, "section binary"))
    (sections.select(F.col("section").cast("string").alias("value")).write
     .option("lineSep", SEPARATOR).option("maxRecordsPerFile", SECTIONS_PER_ARCHIVE).option("compression", "none")
     .text(path))
    return path


def _number(text: str | None) -> int | None:
    found = re.search(r"-?\d+", text or "")
    return int(found[0]) if found else None


def read_records(data: bytes):
    """Yield the headers and the content of every record of an archive."""
    magic, size = struct.unpack_from("<II", data)
    shared = zstandard.ZstdCompressionDict(data[8:8 + size]) if magic == DICTIONARY_MAGIC else None
    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 20)
    while line := stream.readline():
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read_archives(spark, path: str) -> DataFrame:
    """Return an entry for each page in the archives below ``path``.

    Length and digest of responses are taken from the payload that was read;
    those of revisits from the headers that they keep of it.
    """
    def read(parts):
        for part in parts:
            for data in part.column(0):
                rows = []
                for headers, content in read_records(data.as_buffer()):
                    kind = headers["WARC-Type"]
                    if kind == "warcinfo":
                        continue
                    http, _, payload = content.partition(b"\r\n\r\n")
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if kind == "revisit":
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = headers["WARC-Payload-Digest"].partition(":")[2]
                    rows.append((_number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"),
                                 size, digest, kind, _number(headers.get("WARC-Refers-To"))))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (
                            pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                        names=[x.split()[0] for x in ENTRY.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, ENTRY)
