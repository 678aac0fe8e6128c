"""Read and write WARC records, either uncompressed or as one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

Headers = dict[str, str]

CHUNK_BYTES = 1 << 14
# Decompress in steps of this size, so that reading the headers decompresses little of the block.
HEADER_STEP_BYTES = 1 << 10
MAX_LINE_BYTES = 1 << 24
# Some servers send crawlers decompression bombs: a few megabytes that can exhaust a task's memory.
MAX_INFLATED_BYTES = 128 << 20

# A gzip header with one extra field, "ML", holding the member's length so that readers can skip it.
GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ML\x08\x00"
GZIP_MEMBER_LENGTH = struct.Struct("<Q")
GZIP_MEMBER_TRAILER = struct.Struct("<II")
AUTO_DETECT_WBITS = zlib.MAX_WBITS | 32
GZIP_MAGIC = GZIP_MEMBER_HEADER[:2]
# The first byte of a zlib wrapper, for each of its eight window sizes.
ZLIB_CMF_BYTES = bytes(range(0x08, 0x80, 0x10))

CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
HTTP_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*chunked.*\n")
HTTP_COMPRESSED = re.compile(rb"(?im)^content-encoding:\s*(?:gzip|deflate).*\n")
HTTP_LENGTH = re.compile(rb"(?im)^content-length:.*\n")


class WarcError(ValueError):
    """Raised when an archive is malformed."""


class Record(NamedTuple):
    """A record's file offset, its headers keyed by lower-case name, and its block if read."""

    offset: int
    headers: Headers
    block: bytes | None


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record, adding Content-Length and percent-encoding control characters in headers."""
    fields = [f"{name}: {value}" for name, value in headers.items()]
    lines = [
        CONTROL_CHARACTER.sub(lambda match: quote(match[0]), field) for field in fields
    ]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"\r\n\r\n".join([head.encode(), block, b""])


def encode_gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level)[2:-4]
    length = (
        len(GZIP_MEMBER_HEADER)
        + GZIP_MEMBER_LENGTH.size
        + len(body)
        + GZIP_MEMBER_TRAILER.size
    )
    trailer = GZIP_MEMBER_TRAILER.pack(zlib.crc32(record), len(record) % 2**32)
    return b"".join(
        [GZIP_MEMBER_HEADER, GZIP_MEMBER_LENGTH.pack(length), body, trailer]
    )


def scan_plain(
    stream: BinaryIO, end: int, needs_block: Callable[[Headers], bool]
) -> Iterator[Record]:
    """Yield records from the stream's current position up to `end`, skipping unneeded blocks."""
    while (offset := stream.tell()) < end and (headers := _read_headers(stream)):
        length = int(headers["content-length"])
        if stream.tell() + length > end:
            raise WarcError("A record is cut short")
        block = stream.read(length) if needs_block(headers) else None
        stream.seek(length if block is None else 0, io.SEEK_CUR)
        trailer = stream.read(4)
        stream.seek(-len(trailer.lstrip(b"\r\n")), io.SEEK_CUR)
        yield Record(offset, headers, block)


def scan_gzip(
    stream: BinaryIO, end: int, needs_block: Callable[[Headers], bool]
) -> Iterator[Record]:
    """Yield records like `scan_plain`, but from a gzip-compressed stream.

    An unneeded block is decompressed only if its gzip member has no length field.
    """
    while (offset := stream.tell()) < end:
        prefix = stream.read(len(GZIP_MEMBER_HEADER) + GZIP_MEMBER_LENGTH.size)
        stream.seek(offset)
        member = io.BufferedReader(_GzipMemberReader(stream), HEADER_STEP_BYTES)
        while headers := _read_headers(member):
            length = int(headers["content-length"])
            block = _read_exactly(member, length) if needs_block(headers) else None
            yield Record(offset, headers, block)
            if block is None and prefix.startswith(GZIP_MEMBER_HEADER):
                stream.seek(
                    offset
                    + GZIP_MEMBER_LENGTH.unpack_from(prefix, len(GZIP_MEMBER_HEADER))[0]
                )
                break
            for remaining_bytes in range(
                length if block is None else 0, 0, -CHUNK_BYTES
            ):
                _read_exactly(member, min(remaining_bytes, CHUNK_BYTES))
        if not offset < stream.tell() <= end:
            raise WarcError("A record is cut short")


def split_block(
    headers: Headers, block: bytes, max_inflated: int = MAX_INFLATED_BYTES
) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head (None if absent) and payload.

    Chunked, gzip and deflate encodings are decoded and their headers removed. If an encoding is
    malformed, or would decompress to more than `max_inflated` bytes, the payload is returned intact
    in that encoding and the corresponding header is kept.
    """
    is_http = headers.get("content-type", "").startswith("application/http")
    head_end = is_http and HTTP_HEADER_END.search(block)
    if not head_end:
        return None, block
    head = block[: head_end.end()]
    payload = block[head_end.end() :]
    inflate = partial(_inflate, limit=max_inflated)
    for pattern, decode in (HTTP_CHUNKED, _decode_chunked), (HTTP_COMPRESSED, inflate):
        if pattern.search(head):
            try:
                head, payload = HTTP_LENGTH.sub(b"", pattern.sub(b"", head)), decode(
                    payload
                )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
                break
    return head.decode(errors="replace"), payload


class _GzipMemberReader(io.RawIOBase):
    """Decompresses one gzip member. At EOF, the underlying stream is positioned just after it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(AUTO_DETECT_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                CHUNK_BYTES
            )
            content = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise WarcError("A record is cut short")
        buffer[: len(content)] = content
        return len(content)


def _read_headers(stream: BinaryIO) -> Headers | None:
    """Return the next record's headers, or None at EOF. A repeated header keeps its last value."""
    while (line := stream.readline(MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"A record cannot start with {line[:20]!r}")
    headers, name = {}, None
    while (
        field := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name and field[0] in " \t":
            headers[name] += " " + field.strip(" \t")
        else:
            name, _, value = field.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("A record has no length")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) != length:
        raise WarcError("A record is cut short")
    return content


def _decode_chunked(payload: bytes) -> bytes:
    stream, chunks = io.BytesIO(payload), []
    while length := int(stream.readline().partition(b";")[0], 16):
        chunks.append(_read_exactly(stream, min(length, len(payload))))
        stream.readline()
    return b"".join(chunks)


def _inflate(payload: bytes, limit: int) -> bytes:
    """Decompress all gzip members of a payload, or its raw or zlib-wrapped deflate stream."""
    if payload.startswith(GZIP_MAGIC):
        content = gzip.GzipFile(fileobj=io.BytesIO(payload)).read(limit + 1)
        is_complete = True
    else:
        is_zlib = (
            int.from_bytes(payload[:2], "big") % 31 == 0
            and payload[:1] in ZLIB_CMF_BYTES
        )
        inflater = zlib.decompressobj(zlib.MAX_WBITS if is_zlib else -zlib.MAX_WBITS)
        content = inflater.decompress(payload, limit + 1)
        is_complete = inflater.eof
    if not is_complete or len(content) > limit:
        raise WarcError("A payload is cut short or inflates too far")
    return content
