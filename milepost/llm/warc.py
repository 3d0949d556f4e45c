"""Write and read pages as WARC 1.1 archives with payload deduplication."""

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.arrays import split_batches_by_size
from milepost.llm.frames import working_tables
from milepost.llm.warc_reader import RANGE_BYTES, read_warc
from milepost.session import checkpoint
from milepost.sinks import locations

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_COMPRESSION_LEVEL = 3
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    root: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` to the new or empty directory ``root`` and return the files written.

    The payload is the full ``html`` in UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: all rows with the largest ``page_id`` become response records and the rest
    become revisit records. A null ID or URL is omitted from the headers, and spaces and control characters in a URL
    are percent-encoded. Other columns are ignored, and empty input produces no files. Each file is written under a
    temporary name and renamed when complete, and a retried task overwrites its own file.
    """
    spark = pages.sparkSession
    if locations.list_dir(spark, locations.ensure_dir(spark, root)):
        raise FileExistsError(f"{root} is not empty.")
    uri = locations.resolve_store_uri(spark, root)
    archive_id = uuid.uuid4()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_size(batches, "payload", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, directory = pyarrow.fs.FileSystem.from_uri(uri)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_name = f".{uuid.uuid4().hex}.part"
        count = 0
        with fs.open_output_stream(
            f"{directory}/{temp_name}", compression=None, buffer_size=1 << 20
        ) as file:
            for row in chain([first_row], rows):
                file.write(
                    gzip.compress(
                        _serialize_record(row, archive_id, date),
                        _COMPRESSION_LEVEL,
                        mtime=0,
                    )
                )
                count += 1
        fs.move(f"{directory}/{temp_name}", f"{directory}/{name}")
        yield pa.record_batch({"file": [name], "n_records": [count]})

    payloads = pages.selectExpr(
        "CAST(page_id AS bigint)",
        "CAST(url AS string)",
        "CAST(coalesce(html, '') AS binary) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "content", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    with working_tables(spark, "warc") as materialize:
        records = payloads.join(materialize(originals), "content", "left").drop(
            "content"
        )
        return checkpoint(
            records.mapInArrow(write_partition, "file string, n_records bigint")
        )


def read_pages(
    spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read pages from the archives written by :func:`write_warc` under ``root``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, the original's page ID), the size and
    SHA-1 of the full payload, and ``html``, which is null for a revisit. Each response's digest is recomputed from
    its payload, and the read fails if it differs from the digest in the headers.
    """
    is_response = F.col("record_type") == "response"
    mismatch_error = F.raise_error(
        F.format_string("Wrong payload digest in %s at byte %d.", "file", "offset")
    )
    digest = F.when(
        is_response & (F.sha1("payload") != F.col("stated_sha1")), mismatch_error
    ).otherwise(F.col("stated_sha1"))
    content_length = F.expr("CAST(http_headers['content-length'] AS bigint)")
    return read_warc(spark, root, range_bytes).select(
        F.expr("CAST(headers['warc-page-id'] AS bigint) AS page_id"),
        "url",
        "record_type",
        F.expr("CAST(headers['warc-refers-to-page-id'] AS bigint) AS refers_to"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.when(is_response, F.col("payload").cast("string")).alias("html"),
    )


def _serialize_record(page: dict, archive_id: uuid.UUID, date: str) -> bytes:
    digest = f"sha1:{b32encode(hashlib.sha1(page['payload']).digest()).decode()}"
    is_revisit = page["original_id"] not in (None, page["page_id"])

    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(archive_id, f'{page_id} {digest} {url}').urn}>"

    block = _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original_id"], page["original_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _escape_header_url(page["original_url"]),
            "WARC-Refers-To-Page-ID": page["original_id"],
        }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _escape_header_url(url: str | None) -> str | None:
    return url and re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url
    )
