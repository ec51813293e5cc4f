"""Write pages to Zstandard-compressed WARC archives and read archives into a DataFrame."""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import warc_format
from ledgerloom.llm.corpus import cast_id_to_long, sanitize_text
from ledgerloom.llm.warc_format import (
    ArchiveError,
    Record,
    compute_labelled_digest,
    parse_number,
)
from ledgerloom.llm.workers import SLICE_BYTES, map_partitions, atomic_write, open_file
from ledgerloom.operators.skew import join_lookup
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.sources import filesystem

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_NOT_IN_HEADERS = re.compile(r"[\x00-\x20\x7f]")
_SCHEMA = (
    "file string, offset long, error string, record_type string, url string, page_id long,"
    " refers_to long, payload_bytes long, payload_digest string, headers map<string, string>,"
    " payload binary"
)


class _ArchiveRow(NamedTuple):
    file: str
    offset: int | None
    error: str | None = None
    record_type: str | None = None
    url: str | None = None
    page_id: int | None = None
    refers_to: int | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page and one archive per partition, and return the record count.

    `output_dir` must not already contain archives. The payload is the UTF-8 encoded HTML, or empty
    if the HTML is null. Pages without a URL are stored under `about:blank`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` (nulls sort lowest) and any duplicates of that row become response records, and the
    rest become revisit records. IDs are stored in the `Page-ID` and `Refers-To-Page-ID` headers.
    """
    spark = pages_df.sparkSession
    filesystem.make_folder(spark, output_dir)
    if not _list_archive_paths(spark, output_dir).isEmpty():
        raise FileExistsError(f"{output_dir} already holds archives")
    output_dir = filesystem.qualify_path(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first_batch := next(batches, None)) is None:
            return
        rows = chain.from_iterable(
            batch.to_pylist() for batch in chain([first_batch], batches)
        )
        records = (_build_record(warc_date, **row).to_bytes() for row in rows)
        with atomic_write(
            f"{output_dir}/part-{TaskContext.get().partitionId():08d}{_SUFFIX}"
        ) as sink:
            record_count = warc_format.write_frames(sink, records)
        yield [[record_count]]

    counts_df = map_partitions(
        _with_revisit_targets(pages_df, min_revisit_bytes),
        write_partition,
        "records long",
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `.warc.zst` files at `path` into one row per record, streaming one file per task.

    Columns include the record's `file`, `offset`, `record_type`, `url`, `headers` (keyed by
    lowercase name) and `payload`, plus the `page_id` and `refers_to` set by `write_archives`.
    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records, which
    do not store it.

    Args:
        strict: If true, fail on the first error. Otherwise, return each malformed record or corrupt
            frame as a row with `error` set. After a corrupt frame the rest of the file is skipped,
            because the next frame's offset is unknown.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        rows, buffered_bytes = [], 0
        for file_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row, record_size in _read_file(file_path):
                if strict and row.error:
                    raise ArchiveError(f"{file_path}, offset {row.offset}: {row.error}")
                rows.append(row)
                if (buffered_bytes := buffered_bytes + record_size) >= SLICE_BYTES:
                    yield zip(*rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows)

    paths_df = _list_archive_paths(spark, path)
    return map_partitions(
        paths_df.repartition(max(1, paths_df.count())), read_partition, _SCHEMA
    )


def _list_archive_paths(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
    return reader.format("binaryFile").load(path).select("path")


def _with_revisit_targets(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` and `payload`, with the canonical `response` page for duplicates."""
    payloads_df = pages_df.select(
        F.struct(cast_id_to_long("page_id"), sanitize_text("url")).alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {"payload_hash": F.xxhash64("payload"), "sha": F.unhex(F.sha2("payload", 256))}
    )
    staged_duplicates = StagedFrame(
        payloads_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_hash", "sha")
        .agg(F.max("page").alias("response"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr("payload_hash", "sha AS response_sha", "response")
    )
    joined_df = join_lookup(
        payloads_df,
        staged_duplicates.rows,
        "payload_hash",
        table_rows=staged_duplicates.count,
        also=F.col("sha") == F.col("response_sha"),
        how="left",
    )
    return joined_df.select("page", "payload", "response")


def _build_record(
    warc_date: str,
    page: dict[str, Any],
    payload: bytes,
    response: dict[str, Any] | None,
) -> Record:
    digest = compute_labelled_digest(payload)
    is_revisit = response is not None and response != page
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(warc_date, page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(warc_date, response, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(response),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": response["page_id"],
        }
    return Record(
        {name: str(value) for name, value in headers.items() if value is not None},
        block,
    )


def _make_record_id(warc_date: str, page: dict[str, Any], digest: str) -> str:
    """Build a deterministic ID, so revisits can derive their response's ID and retries match."""
    name = f"{page['url']} {page['page_id']} {warc_date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(page: dict[str, Any]) -> str:
    return (
        _NOT_IN_HEADERS.sub(lambda match: quote(match[0]), page["url"]) or "about:blank"
    )


def _read_file(file_path: str) -> Iterator[tuple[_ArchiveRow, int]]:
    """Yield each row of an archive with its uncompressed record size in bytes."""
    with open_file(file_path) as source:
        try:
            for offset, data in warc_format.read_frames(source):
                yield _row(file_path, offset, data), len(data)
        except ArchiveError as error:
            yield _ArchiveRow(file_path, None, str(error)), 0


def _row(file_path: str, offset: int, data: bytes) -> _ArchiveRow:
    try:
        record = warc_format.parse_record(data)
    except ArchiveError as error:
        return _ArchiveRow(file_path, offset, str(error))
    headers, (http_headers, payload) = record.headers, record.http_message()
    if headers["warc-type"] == "revisit":
        payload_size = parse_number(http_headers.get("content-length"))
        payload = None
    else:
        payload_size = len(payload)
    return _ArchiveRow(
        file_path,
        offset,
        record_type=headers["warc-type"],
        url=headers.get("warc-target-uri"),
        page_id=parse_number(headers.get("page-id")),
        refers_to=parse_number(headers.get("refers-to-page-id")),
        payload_bytes=payload_size,
        payload_digest=headers.get("warc-payload-digest"),
        headers=headers,
        payload=payload,
    )
