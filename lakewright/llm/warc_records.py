"""Parse and serialize WARC records (ISO 28500), decoding each record's block lazily."""

import base64
import gzip
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24

# A gzip header whose extra field "sl" holds the member's compressed and uncompressed sizes, so readers can skip it.
_SKIPPABLE_MEMBER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_SIZES_STRUCT = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_SKIPPABLE_MEMBER) + _MEMBER_SIZES_STRUCT.size
# Characters that could terminate a header line or be stripped from its value.
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^ | $")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a WARC record."""


class WarcRecord(NamedTuple):
    """A record with ``headers`` keyed by lowercase name. Call ``read_block`` at most once, before the next record."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str | int | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``None`` headers and percent-encoding control characters in header values."""
    lines = [
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(
        record, level, -zlib.MAX_WBITS
    ) + _MEMBER_SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    return (
        _SKIPPABLE_MEMBER
        + _MEMBER_SIZES_STRUCT.pack(_MEMBER_HEADER_BYTES + len(compressed), len(record))
        + compressed
    )


def parse_fields(head: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP head into its start line and fields, unfolding lines and comma-joining repeated fields."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\r\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


def _parse_record_headers(head: bytes) -> tuple[dict[str, str], int]:
    version, headers = parse_fields(head)
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"no record starts with {head[:40]!r}")
    return headers, int(headers["content-length"])


def _stream_records(stream: BinaryIO, end: int | None) -> Iterator[WarcRecord]:
    """Yield records from a stream, seeking past any block the caller does not read."""
    while (end is None or stream.tell() < end) and (
        head := stream.readline(_MAX_HEADER_BYTES)
    ):
        if not head.strip():
            continue
        while not head.endswith(_BLANK_LINE):
            line = stream.readline(_MAX_HEADER_BYTES)
            if (
                not line
                or len(head) > _MAX_HEADER_BYTES
                or not head.startswith(b"WARC/")
            ):
                raise CorruptArchiveError(f"no whole header starts with {head[:40]!r}")
            head += line
        headers, length = _parse_record_headers(head)
        block_end = stream.tell() + length
        yield WarcRecord(headers, lambda length=length: stream.read(length))
        stream.seek(block_end)
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchiveError(
                f"record {headers.get('warc-record-id')} does not end where its length says"
            )


def _read_member_record(member: bytes) -> WarcRecord:
    """Read the record in a gzip member, initially decompressing only enough to parse its headers."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(member, 512)
    while _BLANK_LINE not in buffer and (
        chunk := decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    ):
        buffer += chunk
    head, _, block_prefix = buffer.partition(_BLANK_LINE)
    headers, length = _parse_record_headers(head)
    return WarcRecord(
        headers,
        lambda: (block_prefix + decompressor.decompress(decompressor.unconsumed_tail))[
            :length
        ],
    )


def read_records(file: io.BufferedReader, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield the records between two record-aligned byte offsets of an uncompressed or gzipped archive.

    A gzip member without a stored size must be decompressed to locate the next, so reading then continues to EOF.
    """
    file.seek(start)
    while file.tell() < end:
        prefix = file.read(_MEMBER_HEADER_BYTES)
        if len(prefix) < _MEMBER_HEADER_BYTES or not prefix.startswith(
            _SKIPPABLE_MEMBER
        ):
            file.seek(-len(prefix), io.SEEK_CUR)
            is_gzip = prefix.startswith(_SKIPPABLE_MEMBER[:2])
            yield from (
                _stream_records(gzip.GzipFile(fileobj=file), None)
                if is_gzip
                else _stream_records(file, end)
            )
            return
        member_size, _ = _MEMBER_SIZES_STRUCT.unpack_from(
            prefix, len(_SKIPPABLE_MEMBER)
        )
        member = prefix + file.read(max(member_size - len(prefix), 0))
        if len(member) != member_size:
            raise CorruptArchiveError("the last gzip member is cut off")
        yield _read_member_record(member)


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0].strip() or b"0", 16):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (``None`` unless it is a response) and its dechunked, decompressed body.

    Servers sometimes send incorrect encoding headers, so a decoding step that fails leaves the body unchanged.
    """
    head, _, body = block.partition(_BLANK_LINE)
    start_line, fields = parse_fields(head)
    status_match = re.match(r"HTTP/\S+ ([0-9]{3})", start_line)
    decoders = ("transfer-encoding", "chunked", _decode_chunked_body), (
        "content-encoding",
        "gzip",
        gzip.decompress,
    )
    for field, encoding, decode in decoders:
        if fields.get(field, "").lower() == encoding:
            try:
                body = decode(body)
            except (ValueError, OverflowError, OSError, EOFError, zlib.error):
                continue
    return int(status_match[1]) if status_match else None, body
