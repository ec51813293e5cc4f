"""Read and write WARC 1.1 records per the IIPC "Zstandard Compression for WARC Files" spec.

A file may start with a skippable frame containing an optionally compressed dictionary. Each record
is stored in its own frame to allow random access by offset.
"""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for standard frames, skippable frames and the dictionary frame.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 32 * 1024
_TRAINING_BYTES = 1024**2
_READ_BYTES = 16 * 1024


class ArchiveError(ValueError):
    """Raised when an archive file or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record's headers and content block. Parsed records have lowercase header names."""

    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        headers = {**self.headers, "Content-Length": len(self.block)}
        lines = [
            _VERSIONS[-1],
            *(f"{name}: {value}" for name, value in headers.items()),
        ]
        return b"".join(
            ["\r\n".join(lines).encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is treated entirely as payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        raw_headers, _, payload = self.block.partition(_BLANK_LINE)
        fields = (
            line.partition(":")
            for line in raw_headers.decode("latin-1").split("\r\n")[1:]
        )
        return {name.lower(): value.strip() for name, _, value in fields}, payload


def compute_labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def parse_record(data: bytes) -> Record:
    """Parse a single record and validate its version, headers, length, terminator and digests."""
    raw_headers, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError(f"unknown version {version[:20]!r}")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise ArchiveError("a header line is not a name, a colon and a value")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"missing header {missing[0]}")
    if not body.endswith(_BLANK_LINE):
        raise ArchiveError("the record does not end in two line breaks")
    record = Record(headers, body.removesuffix(_BLANK_LINE))
    if parse_number(headers["content-length"]) != len(record.block):
        raise ArchiveError(
            f"the block has {len(record.block)} bytes, not its Content-Length"
        )
    _check_digest(headers, "warc-block-digest", record.block)
    if (
        headers["warc-type"] in ("response", "resource")
        and "warc-truncated" not in headers
    ):
        _check_digest(headers, "warc-payload-digest", record.http_message()[1])
    return record


def parse_number(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if missing or invalid."""
    digits = (text or "").removeprefix("-")
    if (
        digits.isascii()
        and digits.isdigit()
        and len(digits) < 40
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def write_frames(sink: BinaryIO, records: Iterable[bytes], level: int = 3) -> int:
    """Write a dictionary trained on the first records, then one frame per record.

    Returns the number of records written.
    """
    records = iter(records)
    samples = []
    sampled_bytes = 0
    while (
        sampled_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sampled_bytes += len(record)
    dictionary = _train_dictionary(samples, level)
    compressed_dict = zstandard.compress(dictionary.as_bytes(), level)
    sink.write(
        struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    record_count = 0
    for record in chain(samples, records):
        sink.write(compressor.compress(record))
        record_count += 1
    return record_count


def read_frames(source: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield each standard frame's offset and content, keeping one frame in memory at a time."""
    decompressor = zstandard.ZstdDecompressor()
    while magic_bytes := source.read(4):
        offset = source.tell() - len(magic_bytes)
        magic = int.from_bytes(magic_bytes, "little")
        try:
            if magic == _FRAME_MAGIC:
                source.seek(offset)
                yield offset, _decompress_frame(source, decompressor)
            elif magic in _SKIPPABLE_MAGIC_RANGE:
                content = _read_exactly(
                    source, int.from_bytes(_read_exactly(source, 4), "little")
                )
                if magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                    decompressor = zstandard.ZstdDecompressor(_load_dictionary(content))
            else:
                raise ArchiveError(f"no frame starts at byte {offset}")
        except zstandard.ZstdError as error:
            raise ArchiveError(
                f"the frame at byte {offset} is damaged: {error}"
            ) from error


def _decompress_frame(
    source: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> bytes:
    decoder, parts = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (chunk := source.read(_READ_BYTES)):
            raise ArchiveError("the file ends within a frame")
        parts.append(decoder.decompress(chunk))
    source.seek(source.tell() - len(decoder.unused_data))
    return b"".join(parts)


def _read_exactly(source: BinaryIO, size: int) -> bytes:
    if len(content := source.read(size)) < size:
        raise ArchiveError("the file ends within a frame")
    return content


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        # Too few samples to train on. Fall back to using their bytes as a raw-content dictionary.
        return zstandard.ZstdCompressionDict(b"".join(samples)[:_DICTIONARY_BYTES])


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if int.from_bytes(content[:4], "little") == _FRAME_MAGIC:
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _check_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    algorithm, _, expected_digest = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected_digest.rstrip("=") not in encoded_digests:
            raise ArchiveError(f"{header_name} does not match")
