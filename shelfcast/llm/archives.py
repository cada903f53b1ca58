"""Web archives: WARC files with one dictionary-compressed frame per record.

Each file starts with a skippable Zstandard frame that holds a dictionary
built from the file's own first records.  Every record follows as a frame of
its own, so any record can be read alone once the dictionary is known.  The
layout is the public one of ``.warc.zst`` files.

Of pages with the same payload, the one with the largest id is archived as a
response; the others become revisit records that refer to it.

Tasks write files under names of their own and report them only when done.
The table ``files`` lists the files that make up the archive; what a lost
task left behind is in no list and is never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import itertools
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored
from shelfcast.operators.joins import BROADCAST_MAX_ROWS, join_dim

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: The dictionary is built from a file's first records, up to this many bytes of them.
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 256 << 20
LEVEL = 3

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES_SCHEMA = "file string, records bigint, bytes bigint"
RECORD_SCHEMA = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
                 "record_type string, refers_to bigint")

ARROW = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def record_id(page_id: int | None) -> str:
    """A page's id as the UUID of its record; the nil UUID stands for none."""
    if page_id is None:
        return f"<urn:uuid:{uuid.UUID(int=0)}>"
    bits = page_id & 0xFFFFFFFFFFFFFFFF
    return f"<urn:uuid:{bits >> 32:08x}-0000-8000-8000-{bits & 0xFFFFFFFF:012x}>"


def page_of(record: str) -> int | None:
    """The page id that :func:`record_id` was given."""
    if record == record_id(None):
        return None
    high, *_, low = record.removeprefix("<urn:uuid:").removesuffix(">").split("-")
    bits = int(high, 16) << 32 | int(low, 16)
    return bits - (1 << 64) if bits >> 63 else bits


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit where ``refers_to`` names another page."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        # Control characters would break the header line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {record_id(refers_to)}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from some records, None where they are too few to build one."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, samples) if len(samples) >= 8 and size >= 1024 else None
    except zstandard.ZstdError:
        return None


class ArchiveWriter:
    """Writes records to one file; the dictionary comes from those given to the constructor."""

    def __init__(self, out: BinaryIO, samples: list[bytes]):
        self.out, self.size, self.records = out, 0, 0
        dictionary = train_dictionary(samples)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
        if dictionary is not None:
            raw = dictionary.as_bytes()
            self._put(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)

    def _put(self, raw: bytes) -> None:
        self.out.write(raw)
        self.size += len(raw)

    def add(self, record: bytes) -> None:
        self._put(self.compressor.compress(record))
        self.records += 1


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive, one at a time."""
    start, dictionary = source.read(8), None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", start[4:])[0]))
        start = b""
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        _Joined(start, source), read_across_frames=True)
    with io.BufferedReader(frames, 1 << 20) as lines:
        while lines.readline():
            headers = {}
            while line := lines.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name.lower()] = value
            block = lines.read(int(headers["content-length"]))
            if len(block) != int(headers["content-length"]) or lines.read(4) != b"\r\n\r\n":
                raise ValueError(f"damaged record {headers.get('warc-record-id')}")
            yield headers, block


class _Joined(io.RawIOBase):
    """The bytes already read from a source, followed by the rest of it."""

    def __init__(self, start: bytes, rest: BinaryIO):
        self.start, self.rest = start, rest

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        if self.start:
            out, self.start = self.start, b""
            return out
        return self.rest.read(size)


def _page(headers: dict[str, str], block: bytes) -> tuple:
    """A record as a row of RECORD_SCHEMA; a response whose payload does not fit its digest raises."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    size = int(re.search(rb"(?mi)^content-length: (\d+)", http)[1])
    refers_to = headers.get("warc-refers-to")
    if refers_to is None and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"payload of {headers['warc-record-id']} does not fit its digest")
    return (page_of(headers["warc-record-id"]), headers.get("warc-target-uri"), payload, size, digest,
            headers["warc-type"], None if refers_to is None else page_of(refers_to))


def _archived(pages: Iterable[tuple], folder: str, date: str) -> Iterator[tuple[str, int, int]]:
    """Writes (page_id, url, payload, refers_to) rows to files of about ARCHIVE_BYTES; gives each finished file."""
    files, root = FileSystem.from_uri(folder)
    records = (record(*page, date) for page in pages)
    while samples := _first(records):
        name = f"{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer = ArchiveWriter(out, samples)
            for raw in itertools.chain(samples, records):
                writer.add(raw)
                if writer.size >= ARCHIVE_BYTES:
                    break
        yield name, writer.records, writer.size


def _first(records: Iterator[bytes]) -> list[bytes]:
    """The next records, up to SAMPLE_BYTES of them or one longer record."""
    some, size = [], 0
    while size < SAMPLE_BYTES and (raw := next(records, None)) is not None:
        some.append(raw)
        size += len(raw)
    return some


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: dt.datetime | None = None,
                   max_broadcast: int = BROADCAST_MAX_ROWS) -> None:
    """Archives every row of ``pages`` (page_id, url, html) under ``path``, a folder that all executors share.

    A payload is the html in UTF-8; null counts as empty.  Of rows with equal
    payloads of at least ``min_bytes``, those with the largest page_id are
    responses and the others revisits of it; smaller payloads are always
    responses.  Repeated rows are archived each.  A row without page_id is a
    response and nothing refers to it.  Payloads of any length are written
    whole.  No rows give no files.  Further columns are ignored.
    """
    spark, date = pages.sparkSession, (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= min_bytes, F.sha1("payload")))
    repeated = stored(rows.where(F.col("digest").isNotNull()).groupBy("digest")
                      .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1 AND first IS NOT NULL").select("digest", "first"), "repeated-payloads")
    # A payload that many pages share is a hot key only of the shuffle join, which adaptive execution splits.
    placed = join_dim(rows, repeated, "digest", "left", max_broadcast).select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    shared, folder = FileSystem.from_uri(f"{path}/archives")
    shared.create_dir(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for file in _archived(rows, f"{path}/archives", date):
            yield _batch([file], FILES_SCHEMA)

    placed.mapInArrow(write, FILES_SCHEMA).write.parquet(f"{path}/files")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the columns of a schema such as FILES_SCHEMA."""
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.record_batch([pa.array(column, ARROW[t]) for column, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, see RECORD_SCHEMA.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are those of the
    whole payload, also for revisits, which hold none.  ``payloads`` False
    leaves the column ``payload`` null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(f"{path}/archives")
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with files.open_input_stream(f"{root}/{name}", compression=None) as source:
                rows, size = [], 0
                for headers, block in read_records(source):
                    row = _page(headers, block)
                    rows.append(row if payloads else (*row[:2], None, *row[3:]))
                    size += len(block) if payloads else 100
                    if size > SAMPLE_BYTES:
                        yield _batch(rows, RECORD_SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, RECORD_SCHEMA)

    return spark.read.schema(FILES_SCHEMA).parquet(f"{path}/files").select("file").mapInArrow(read, RECORD_SCHEMA)
