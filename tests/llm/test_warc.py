"""Tests for Zstandard WARC archives. All records, including corrupted ones, are synthetic."""

import base64
import hashlib
import io
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from ledgerloom.llm.queries import archived_pages
from ledgerloom.llm.warc import read_archives, write_archives
from ledgerloom.llm.warc_format import (
    ArchiveError,
    parse_record,
    read_frames,
    write_frames,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.failures import inject_task_failures

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date:\r\n 2020-01-01\r\n"
    b"WARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_reads_third_party_dictionary_and_extension_frames(store):
    dictionary = zstandard.ZstdCompressionDict(RECORD * 2)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dict_frame = make_skippable_frame(0x184D2A5D, store(RECORD * 2))
    extension = make_skippable_frame(0x184D2A50, b"index")
    frames = list(read_frames(io.BytesIO(dict_frame + frame + extension + frame)))
    assert frames == [
        (len(dict_frame), RECORD),
        (len(dict_frame + frame + extension), RECORD),
    ]
    assert parse_record(RECORD).block == b"hello"


def test_writes_one_dictionary_compressed_frame_per_record():
    records = [
        RECORD.replace(b"hello", generate_prose(number, 50).encode())
        for number in range(200)
    ]
    write_frames(file := io.BytesIO(), records)
    data = file.getvalue()
    magic, size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    offset, _ = list(read_frames(io.BytesIO(data)))[150]
    assert magic == 0x184D2A5D
    assert (
        zstandard.ZstdDecompressor(dictionary).decompress(data[offset:]) == records[150]
    )
    with pytest.raises(ArchiveError, match="damaged"):
        list(read_frames(io.BytesIO(data[8 + size :])))


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "unknown version"),
        (b"warc-type: ", b"warc-kind: ", "missing header warc-type"),
        (b"warc-type: ", b"warc-type ", "header line"),
        (b"Length: 5", b"Length: 4", "not its Content-Length"),
        (b"Length: 5", b"Length: five", "not its Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "not its Content-Length"),
        (b"hello\r\n\r\n", b"hello", "two line breaks"),
        (b"hello", b"jello", "digest does not match"),
    ],
)
def test_rejects_malformed_records(old, new, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_non_strict_read_reports_errors_and_keeps_valid_records(spark, tmp_path):
    valid_frame = zstandard.compress(RECORD)
    invalid_frame = zstandard.compress(RECORD.replace(b"hello", b"hi"))
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame + invalid_frame + valid_frame + valid_frame[:-3]
    )
    records = read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.payload for row in records] == [b"hello", None, b"hello", None]
    assert records[-1].error == "the file ends within a frame"
    with pytest.raises(PythonException, match=f"offset {len(valid_frame)}"):
        read_archives(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip_with_task_failures(spark, tmp_path, as_if_large):
    long_html = generate_prose("long", 50_000)
    nested_record = RECORD.decode()
    duplicate_pages = [
        (number, "http://hot.example", "<p>é</p>") for number in range(10, 60)
    ]
    pages = [(None, None, None), (1, "a b\r\nX: y", ""), (2, "u", long_html)]
    pages += [(3, "u", nested_record)] * 2
    pages_df = with_conflicting_columns(
        table(spark, pages + duplicate_pages, PAGES_SCHEMA)
    )
    output_dir = str(tmp_path / "a b")
    assert write_archives(inject_task_failures(pages_df), output_dir) == 55

    expected = [
        (None, "about:blank", "revisit", 1, 0, None),
        (1, "a%20b%0D%0AX:%20y", "response", None, 0, b""),
        (2, "u", "response", None, len(long_html.encode()), long_html.encode()),
        *[(3, "u", "response", None, len(RECORD), RECORD)] * 2,
        *[
            (number, "http://hot.example", "revisit", 59, 9, None)
            for number in range(10, 59)
        ],
        (59, "http://hot.example", "response", None, 9, "<p>é</p>".encode()),
    ]
    records = read_archives(spark, output_dir)
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"]
    assert_same_rows(records.select(columns), expected)
    headers = {row.page_id: row.headers for row in records.collect()}
    assert headers[10]["warc-refers-to"] == headers[59]["warc-record-id"]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(
        table(spark, pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    records = read_archives(spark, str(tmp_path)).select("page_id", "refers_to")
    assert_same_rows(records, [(1, None), (2, None), (3, 4), (4, None)])


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_archived_pages_reports_full_payload_size_and_digest(spark, tmp_path):
    pages = {
        "page_id": [1, 2, 3],
        "url": ["a", "b", "c"],
        "html": ["<p>é", None, "<p>é"],
    }
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    expected = [
        (1, 5, digest("<p>é"), "revisit", 3),
        (2, 0, digest(None), "response", None),
        (3, 5, digest("<p>é"), "response", None),
    ]
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)
