"""Read WARC archives of any size in parallel, without an index.

An archive is a series of gzip members, one per record. Each task gets a byte range, scans it for the gzip signature,
validates the candidate by decoding it, and then reads every record that starts in the range, even if it ends outside.
"""

import re
import zlib
from base64 import b32decode
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.sinks.locations import to_arrow_uri

RANGE_BYTES = 32 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 8 << 10
_BATCH_BYTES = 8 << 20

# A payload that is itself an archive can appear verbatim inside a member, but only within one stored deflate block.
# Consecutive members that span more than the maximum block size must therefore belong to the outer archive.
_STORED_BLOCK_BYTES = 65_535

_FIELDS = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "stated_sha1": pa.string(),
        "headers": _FIELDS,
        "http_headers": _FIELDS,
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, location: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read each record of the ``.warc.gz`` files at or under ``location`` exactly once, regardless of ``range_bytes``.

    Returns ``file``, ``offset``, ``record_type``, ``url``, ``stated_sha1`` (the payload digest from the headers, in
    hex), ``headers`` and ``http_headers`` with lowercase keys, and the raw ``payload``. Missing fields are null.
    A truncated or corrupt archive fails the read instead of silently dropping records.
    """
    files = spark.read.load(
        location, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    splits = files.where("length > 0").selectExpr(
        "_metadata.file_path AS file",
        f"explode(sequence(0L, length - 1, {range_bytes})) AS start",
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            fs, path = pyarrow.fs.FileSystem.from_uri(to_arrow_uri(split["file"]))
            with fs.open_input_file(path) as file:
                for record in WarcReader(file, split["file"]).records(
                    split["start"], split["start"] + range_bytes
                ):
                    yield _record_to_row(split["file"], record)

    num_partitions = max(1, splits.count())
    return splits.repartition(num_partitions).mapInArrow(
        lambda batches: _to_record_batches(read_splits(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


class WarcRecord(NamedTuple):
    """A WARC record whose gzip member spans the bytes from ``offset`` to ``end``."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class WarcReader:
    """A buffered reader for an open WARC archive."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range ``[start, stop)``."""
        stop = min(stop, self._size)
        offset = (
            next(filter(self._begins_record, self._signatures(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop and (record := self._record_at(offset)):
            yield record
            offset = record.end
        # The next split would silently skip a record that fails this check, so raise the error here.
        if not self._begins_record(offset):
            raise ValueError(
                f"{self._name} is damaged at or shortly after byte {offset}."
            )

    def _signatures(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _STEP_BYTES):
            data = self._read(
                chunk_start, min(_STEP_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _begins_record(self, offset: int) -> bool:
        end = offset
        while end < self._size and end - offset <= _STORED_BLOCK_BYTES:
            record = self._record_at(end)
            if record is None:
                return False
            end = record.end
        return True

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at ``offset``.

        Returns None unless a complete gzip member with a valid checksum and exactly one record starts there.
        """
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            data = self._read(end, _STEP_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
            end += len(data) - len(decompressor.unused_data)
        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        headers = _fields(header_bytes)
        if (
            "warc-type" not in headers
            or not headers.get("content-length", "").isdecimal()
        ):
            return None
        length = int(headers["content-length"])
        return (
            None
            if length > len(body) or body[length:].strip()
            else WarcRecord(offset, end, headers, body[:length])
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        stop = min(offset + num_bytes, self._size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]


def _fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the headers after the first line, unfolding continuation lines. Duplicate names keep the last value."""
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_sha1_digest(digest: str) -> str | None:
    if re.fullmatch("(?ai)sha1:[A-Z2-7]{32}", digest):
        return b32decode(digest[5:], casefold=True).hex()
    return (
        digest[5:].lower() if re.fullmatch("(?ai)sha1:[0-9a-f]{40}", digest) else None
    )


def _record_to_row(file: str, record: WarcRecord) -> dict:
    http_headers, payload = None, record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        header_bytes, _, payload = record.block.partition(_BLANK_LINE)
        http_headers = _fields(header_bytes)
    return {
        "file": file,
        "offset": record.offset,
        "record_type": record.headers["warc-type"],
        "url": record.headers.get("warc-target-uri"),
        "stated_sha1": _parse_sha1_digest(
            record.headers.get("warc-payload-digest", "")
        ),
        "headers": record.headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += len(row["payload"]) + 1024
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
