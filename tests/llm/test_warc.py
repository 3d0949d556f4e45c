"""Tests for writing WARC files and reading them in arbitrary byte ranges."""

import gzip
import hashlib
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from milepost.llm.warc import read_pages, write_warc
from milepost.llm.warc_reader import WarcReader, read_warc
from tests.llm.builders import to_multiset, make_text, table, with_conflicting_columns


def make_gzip_member(block, level=6):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: one\r\n\ttwo\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_range(data, split_offsets):
    readers = (
        (WarcReader(pa.BufferReader(data), "test"), byte_range)
        for byte_range in pairwise([0, *split_offsets, len(data)])
    )
    return [
        record.block
        for reader, byte_range in readers
        for record in reader.records(*byte_range)
    ]


def test_pages_round_trip_with_large_duplicate_payloads_as_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    archive_dir = str(tmp_path / "an archive %41")
    pages = [
        ((3, "http://a.test/", large_html), ("revisit", 9)),
        ((9, "http://b.test/", large_html), ("response", None)),
        ((9, "http://b.test/", large_html), ("response", None)),
        ((None, None, large_html), ("revisit", 9)),
        ((4, "", small_html), ("response", None)),
        ((5, "http://é.test/", small_html), ("response", None)),
        ((6, "u", None), ("response", None)),
        ((7, "u", ""), ("response", None)),
        (
            (-8, "u", "\r\n\r\nWARC/1.1\r\n\0" + make_text("long", 200_000)),
            ("response", None),
        ),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "page_id url html", [page for page, _ in pages]).repartition(2)
    )
    assert sum(
        file.n_records for file in write_warc(pages_df, archive_dir).collect()
    ) == len(pages)
    expected = []
    for (page_id, url, html), (record_type, refers_to) in pages:
        payload = (html or "").encode()
        stored_html = payload.decode() if record_type == "response" else None
        expected.append(
            (
                page_id,
                url,
                record_type,
                refers_to,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                stored_html,
            )
        )
    assert (
        to_multiset(read_pages(spark, archive_dir))
        == to_multiset(read_pages(spark, archive_dir, range_bytes=30_000))
        == to_multiset(expected)
    )

    record_headers = [
        record.headers for record in read_warc(spark, archive_dir).collect()
    ]
    response_ids = {
        headers["warc-record-id"]
        for headers in record_headers
        if headers["warc-type"] == "response"
    }
    assert {
        headers["warc-refers-to"]
        for headers in record_headers
        if headers["warc-type"] == "revisit"
    } < response_ids
    with pytest.raises(FileExistsError):
        write_warc(pages_df, archive_dir)


def test_archive_is_standard_gzip_and_urls_cannot_inject_headers(spark, out):
    write_warc(
        table(
            spark, "page_id url html", [(1, "http://a.test/ b\r\nWARC-Type: x", "<p>")]
        ),
        out,
    )
    (file,) = Path(out).iterdir()
    header, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and block.endswith(
        b"\r\n\r\n<p>\r\n\r\n"
    )
    assert (
        header.endswith(b"Content-Length: %d" % (len(block) - 4))
        and b"/%20b%0D%0AWARC-Type:%20x\r\n" in header
    )


def test_reads_each_record_exactly_once_for_any_split_offset():
    # Uncompressed, these payloads embed false gzip magic bytes and complete nested records in the file.
    adversarial_payloads = [
        b"\x1f\x8b\x08" * 3 + gzip.compress(b"no record"),
        make_gzip_member(b"inner") + make_gzip_member(b"too"),
    ]
    blocks = [b"first", *adversarial_payloads, b"", b"last"]
    data = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert read_blocks_by_range(data, range(1, len(data))) == blocks
    assert all(
        read_blocks_by_range(data, [offset]) == blocks for offset in range(1, len(data))
    )


def test_large_archive_nested_in_payload_is_not_parsed_as_records():
    rng = random.Random(1)
    blocks = [
        b"before",
        b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(500)),
        b"after",
    ]
    data = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert read_blocks_by_range(data, range(70_001, len(data), 70_001)) == blocks


@pytest.mark.parametrize("range_bytes", [500, 40_000, 10**6])
@pytest.mark.parametrize("place", [0, 100_000, -1])
def test_corruption_raises_in_at_least_one_range(range_bytes, place):
    rng = random.Random(2)
    data = b"".join(make_gzip_member(rng.randbytes(4000)) for _ in range(50))
    # Simulate corruption by removing one byte.
    corrupted = data[:place] + data[place:][1:]
    with pytest.raises(ValueError, match="is damaged"):
        read_blocks_by_range(corrupted, range(range_bytes, len(corrupted), range_bytes))


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(make_gzip_member(b"\xff\r\n\r\nbinary"))
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    (record,) = read_warc(spark, str(tmp_path), range_bytes=20).collect()
    assert (record.record_type, record.url, record.payload) == (
        "resource",
        None,
        b"\xff\r\n\r\nbinary",
    )
    assert record.headers["x-note"] == "one two"
