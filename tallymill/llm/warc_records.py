"""Read and write WARC (ISO 28500) records, uncompressed or gzipped. This code runs on executors."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# A record's version line, and the delimiter that terminates both its headers and its content block.
VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"

# Gzip header with the "sl" extra field, which stores a member's compressed and uncompressed lengths.
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"
_LENGTHS_FORMAT = "<II"
_LENGTHS_OFFSET = len(_GZIP_WITH_EXTRA) + len(_LENGTHS_FIELD)
_MEMBER_HEADER_BYTES = _LENGTHS_OFFSET + struct.calcsize(_LENGTHS_FORMAT)

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_NAME = re.compile(r"[\x00-\x20\x7f:]")
_UNSAFE_IN_VALUE = re.compile(r"[\x00-\x1f\x7f]")
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")

_LOOKAHEAD_BYTES = 512
_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise headers and a content block as a WARC record.

    To prevent header injection, control characters are percent-encoded, as are spaces and colons in header names.
    """

    def percent_encode(match: re.Match) -> str:
        return f"%{ord(match[0]):02X}"

    lines = (
        f"\r\n{_UNSAFE_IN_NAME.sub(percent_encode, name)}: {_UNSAFE_IN_VALUE.sub(percent_encode, str(value))}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return b"".join([VERSION, "".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its length, so readers can skip it without decompressing."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack(_LENGTHS_FORMAT, zlib.crc32(record), len(record))
    )
    lengths = struct.pack(
        _LENGTHS_FORMAT, _MEMBER_HEADER_BYTES + len(body), len(record)
    )
    return _GZIP_WITH_EXTRA + _LENGTHS_FIELD + lengths + body


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers and payload, decoding any chunked transfer encoding."""
    header_end = _HEADER_END.search(block)
    if not header_end:
        return block, b""
    raw_headers = block[: header_end.start()]
    body = block[header_end.end() :]
    if not _CHUNKED.search(raw_headers):
        return raw_headers, body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            return raw_headers, b"".join(chunks)
        if offset > len(body):
            break
        chunks.append(body[chunk_header.end() : offset])
    # Some crawlers decode the chunks but keep the Transfer-Encoding header.
    return raw_headers, body


class RecordReader:
    """Iterate over record headers, keyed by lowercase name. Content blocks are skipped unless ``block()`` is called."""

    def __init__(self, file: BinaryIO):
        is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        size = file.seek(0, io.SEEK_END)
        file.seek(0)
        self._input = _GzipInput(file, size) if is_gzip else _PlainInput(file, size)
        self._ahead, self._unread = b"", 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while raw_headers := self._next_head():
            version, *lines = re.sub(
                r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
            ).split("\n")
            fields = (line.partition(":") for line in lines)
            headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
            if (
                not version.startswith("WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise CorruptArchiveError(f"A record starts with {raw_headers[:40]!r}.")
            self._unread = int(headers["content-length"])
            yield headers
            if self._unread > len(self._ahead):
                self._input.skip(self._unread - len(self._ahead))
            self._ahead = self._ahead[self._unread :]

    def block(self) -> bytes:
        """Read the content block of the current record."""
        remaining, self._unread = self._unread, 0
        chunks, self._ahead = [self._ahead[:remaining]], self._ahead[remaining:]
        while remaining := remaining - len(chunks[-1]):
            chunks.append(self._input.read(remaining))
            if not chunks[-1]:
                raise CorruptArchiveError("The last record is cut off.")
        return b"".join(chunks)

    def _next_head(self) -> bytes:
        buffer = self._ahead.lstrip(b"\r\n")
        while not (header_end := _HEADER_END.search(buffer)):
            chunk = self._input.read(max(len(buffer), _LOOKAHEAD_BYTES))
            if not chunk and not buffer:
                return b""
            if not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("The headers of a record do not end.")
            buffer = (buffer + chunk).lstrip(b"\r\n")
        self._ahead = buffer[header_end.end() :]
        return buffer[: header_end.start()]


class _PlainInput:
    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def read(self, size: int) -> bytes:
        return self._file.read(min(size, self._size))

    def skip(self, size: int) -> None:
        self._go_to(self._file.tell() + size)

    def _go_to(self, position: int) -> None:
        if position > self._size:
            raise CorruptArchiveError("The last record is cut off.")
        self._file.seek(position)


class _GzipInput(_PlainInput):
    """Input stream that lazily decompresses concatenated gzip members."""

    def __init__(self, file: BinaryIO, size: int):
        super().__init__(file, size)
        self._inflater = self._member_end = None
        self._stored, self._plain_left = b"", 0

    def read(self, size: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._stored or self._file.read(_READ_BYTES)
            try:
                decompressed = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._stored = self._inflater.unconsumed_tail
            self._plain_left -= len(decompressed)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not compressed and not decompressed:
                raise CorruptArchiveError("The last gzip member is cut off.")
            if decompressed:
                return decompressed
        return b""

    def skip(self, size: int) -> None:
        if (
            self._inflater
            and self._member_end
            and 0 <= self._plain_left - size <= len(BLANK_LINE)
        ):
            self._go_to(self._member_end)
            self._inflater, size = None, 0
        while size:
            n_skipped = len(self.read(min(size, 16 * _READ_BYTES)))
            if not n_skipped:
                raise CorruptArchiveError("The last record is cut off.")
            size -= n_skipped

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._stored = self._file.read(_MEMBER_HEADER_BYTES)
        self._member_end = None
        has_extra = (
            len(header) == _MEMBER_HEADER_BYTES and header[:4] == _GZIP_WITH_EXTRA[:4]
        )
        if (
            has_extra
            and header[len(_GZIP_WITH_EXTRA) : _LENGTHS_OFFSET] == _LENGTHS_FIELD
        ):
            compressed_length, self._plain_left = struct.unpack(
                _LENGTHS_FORMAT, header[_LENGTHS_OFFSET:]
            )
            self._member_end = (
                start + compressed_length if compressed_length > len(header) else None
            )
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        return bool(header)
