"""Web pages in seekable Zstandard WARC bundles.

Records are grouped into independent Zstandard frames; a bundle ends with the
seek table of the public seekable format, so standard tools can read it from
the start and this module from any frame. An index table maps each record to
its bundle, frame and offset in the frame. A payload that an earlier page has
already is stored once; later pages get a revisit record that refers to it.

Bundles are written by the tasks through ``pyarrow.fs``, which opens local and
mounted folders, HDFS and object stores alike. A task that is run again writes
a file of a new name, and only files named in the index count.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscale.llm.common import read_table, stored
from tickscale.session import job_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
# Payloads below this size are not worth a revisit record.
REVISIT_BYTES = 100
# Constants of the Zstandard seekable format: skippable frame, seek table.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INDEX = "record_id long, bundle string, frame int, offset long, length long"


def with_revisits(pages: DataFrame) -> DataFrame:
    """``(record_id, url, payload, digest, refers_to)`` for ``pages(page_id, url, html)``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the
    smallest ``page_id`` keeps its payload and the others refer to it. A null
    page has an empty payload. A page without an id is always a response.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("record_id"), F.col("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    first = large.groupBy("digest").agg(F.min("record_id").alias("first"), F.max("record_id").alias("last")).where("first < last")
    joined = rows.join(stored(first.select("digest", "first"), "archive-firsts"), "digest", "left")
    refers_to = F.when(F.col("first") < F.col("record_id"), F.col("first"))
    return joined.select("record_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "digest", refers_to.alias("refers_to"), F.octet_length("payload").cast("long").alias("size"))


def warc_record(record_id: int | None, url: str | None, payload: bytes | None, digest: str, refers_to: int | None, size: int, date: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit without."""
    block = _HTTP_HEAD + (b"" if refers_to is not None else payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", f"Payload-Length: {size}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes one bundle: frames of whole records, then the seek table."""

    def __init__(self, path: str):
        self.path = path
        system, local = fs.FileSystem.from_uri(path)
        system.create_dir(local.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(local, compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.records, self.waiting, self.written = [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its offset in the frame's text."""
        if self.records and self.waiting + len(record) > FRAME_BYTES:
            self.end_frame()
        place = len(self.sizes), self.waiting
        self.records.append(record)
        self.waiting += len(record)
        return place

    def end_frame(self) -> None:
        data = zstandard.compress(b"".join(self.records))
        self.file.write(data)
        self.sizes.append((len(data), self.waiting))
        self.written += len(data)
        self.records, self.waiting = [], 0

    def close(self) -> None:
        if self.records:
            self.end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        system, local = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(local)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"no seek table at the end of {path}")
        self.starts = [0]
        self.sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count)))
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, plain = self.sizes[number]
        return zstandard.decompress(self.file.read_at(packed, self.starts[number]), max_output_size=plain)


def write_bundles(records: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``with_revisits`` below ``folder``; returns the index ``(record_id, bundle, frame, offset, length)``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, places = None, []

        def index() -> pa.RecordBatch:
            writer.close()
            types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*places), types)], ["record_id", "bundle", "frame", "offset", "length"])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "digest", "refers_to", "size"))):
                record = warc_record(*(x.as_py() for x in row), date)
                writer = writer or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                places.append((row[0].as_py(), writer.path, *writer.add(record), len(record)))
                if writer.written >= BUNDLE_BYTES:
                    yield index()
                    writer, places = None, []
        if writer:
            yield index()

    columns = records.select("record_id", "url", "payload", "digest", "refers_to", "size")
    return stored(columns.mapInArrow(run, _INDEX), "archive-index")


def parse_record(record: bytes) -> tuple[int | None, str | None, bytes | None, int, str, str, int | None]:
    """Id, address, payload, payload size and digest, type and referred id of a record. A revisit has no payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    digits = lambda name: fields[name].rpartition(":")[2].rstrip(">")
    number = lambda name: int(digits(name)) if digits(name) else None
    if fields["WARC-Type"] == "revisit":
        return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), None, int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].partition(":")[2], "revisit", number("WARC-Refers-To")
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), payload, len(payload), hashlib.sha256(payload).hexdigest(), "response", None


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, all or a selection: each needed frame is read once.

    Returns ``(record_id, url, payload, payload_bytes, payload_digest,
    record_type, refers_to)``; size and digest are taken from the payload read,
    for revisits from the record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader, number, frame = None, None, None, b""
        types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["record_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

        def ready(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        for batch in batches:
            found, size = [], 0
            for bundle, at, offset, length in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "offset", "length"))):
                if bundle != path:
                    path, reader, number = bundle, BundleReader(bundle), None
                if at != number:
                    number, frame = at, reader.frame(at)
                found.append(parse_record(frame[offset : offset + length]))
                size += length
                if size >= 16 * FRAME_BYTES:
                    yield ready(found)
                    found, size = [], 0
            if found:
                yield ready(found)

    schema = "record_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and describe the records as read back from the bundles."""
    index = write_bundles(with_revisits(read_table(spark, tables_dir, "pages")), job_dir(spark, "archives"))
    read = read_records(index)
    return read.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
