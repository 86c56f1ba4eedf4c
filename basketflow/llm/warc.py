"""WARC archives in Zstandard frames: one frame per record, with the dictionary in a leading skippable frame.

Pages with equal bodies are stored once: the page with the smallest id holds the
body, and the others are revisit records that refer to it. Bodies shorter than
``MIN_SHARED_BYTES`` are always stored.

A null body is an empty one. A null id is stored as an empty id and is never
referred to while the group has other ids; repeated rows of a smallest id all
hold the body. Control characters in addresses are percent-encoded.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import new_folder, stored

MIN_SHARED_BYTES = 100
#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: The dictionary of an archive is trained on the first bodies that go into it, up to so many bytes.
SAMPLE_BYTES = 2 * 1024 * 1024
LEVEL = 3
CAPTURED = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 16
_ID = "urn:page:"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELDS = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"


class ArchiveError(ValueError):
    """A record or frame that breaks the format."""


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for bodies like ``samples``; none if they are too few."""
    samples = [sample[:READ_BYTES] for sample in samples if len(sample) >= 8]
    if sum(map(len, samples)) < 10 * DICTIONARY_BYTES:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:  # samples without common content
        return None


def _record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    """A response record, or a revisit record without body if ``refers_to`` names another page."""
    name = "" if page_id is None else page_id
    address = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or f"{_ID}{name}")
    revisit = refers_to is not None
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_ID}{name}>"), ("WARC-Date", CAPTURED),
        ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
    ]
    if revisit:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{_ID}{refers_to}>")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(headers, http if revisit else http + payload)


def write_archive(out: BinaryIO, records: Iterable[bytes], dictionary: zstandard.ZstdCompressionDict | None) -> None:
    """Writes the dictionary frame, if any, and one frame per record."""
    if dictionary is not None:
        packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    for record in records:
        out.write(compressor.compress(record))


def _frames(file: BinaryIO) -> Iterator[bytes]:
    """The content of each frame, decoded one at a time."""
    head = file.read(8)
    dictionary, rest = None, head
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", head[4:])[0]
        raw = file.read(size)
        if len(raw) < size:
            raise ArchiveError("the dictionary frame is cut off")
        if raw[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):
            raw = zstandard.ZstdDecompressor().decompress(raw)
        dictionary, rest = zstandard.ZstdCompressionDict(raw), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest or (rest := file.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(READ_BYTES)):
                raise ArchiveError("the last frame is cut off")
            try:
                parts.append(frame.decompress(rest))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a frame is damaged: {error}") from error
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of a record, after checking version, headers and lengths."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError(f"not a WARC record: {version[:40]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ArchiveError(f"bad header line {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    if missing := [name for name in _REQUIRED if name not in headers]:
        raise ArchiveError(f"missing headers: {', '.join(missing)}")
    if not headers["content-length"].isdigit():
        raise ArchiveError(f"bad length {headers['content-length']!r}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"the block has {len(rest) - 4} bytes, its header says {length}")
    return headers, rest[:length]


def read_archive(file: BinaryIO) -> Iterator[dict[str, object]]:
    """The pages of an archive. Bodies are checked against their digest and length."""
    for record in _frames(file):
        headers, block = parse_record(record)
        http, _, payload = block.partition(b"\r\n\r\n")
        lengths = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(lengths[0]) if lengths else len(payload)
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
        kind = headers["warc-type"]
        if kind == "response" and (size != len(payload) or digest != hashlib.sha256(payload).hexdigest()):
            raise ArchiveError(f"the body of {headers['warc-record-id']} differs from its header")
        name, refers = (headers.get(field, "").strip("<>").removeprefix(_ID) or None for field in ("warc-record-id", "warc-refers-to"))
        yield {
            "page_id": name, "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": refers,
            "payload": payload if kind == "response" else None,
        }


def write_pages(pages: DataFrame) -> DataFrame:
    """Writes all (page_id, url, html) rows to archives in the shared folder; returns the archives' paths."""
    folder = new_folder(pages.sparkSession, "warc")
    body = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", body.alias("html"), F.sha2(body, 256).alias("digest"))
    first = (
        hashed.filter(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_copies")).filter("_copies > 1")
    )
    linked = hashed.join(first, F.col("digest") == F.col("_digest"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        rows = ((page, url, html.encode(), digest, first) for batch in batches for page, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)))
        early, size = [], 0
        for row in rows:
            early.append(row)
            size += len(row[2])
            if size >= SAMPLE_BYTES:
                break
        if not early:
            return
        dictionary = train_dictionary([row[2] for row in early if row[4] is None])
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        with system.open_output_stream(place, buffer_size=1 << 20) as out:
            write_archive(out, (page_record(*row) for part in (early, rows) for row in part), dictionary)
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return stored(linked.select("page_id", "url", "html", "digest", refers_to.alias("refers_to")).mapInArrow(write, "path string"), "archives")


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of all archives, one row each; ids come back as text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()),
        ])
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            system, place = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with system.open_input_stream(place) as file:
                for row in read_archive(file):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    # A count keeps adaptive execution from giving all these short rows to one task.
    return archives.repartition(max(1, archives.count()), "path").mapInArrow(read, _FIELDS)
