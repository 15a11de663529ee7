"""Encode, locate and decode WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSIONS = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# Deflate may store a payload uncompressed, so an archive nested in it can look like top-level members.
# Stored blocks are at most this size, so a longer run of valid members must be top-level.
_STORED_BLOCK_BYTES = 1 << 16


class Record(NamedTuple):
    """A gzip member spanning bytes ``[offset, end)``. A corrupt range has no headers and no block."""

    offset: int
    end: int
    headers: Mapping[str, str]
    block: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_head(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Format the header section of a WARC record or HTTP message, omitting ``None`` values."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    head = format_head("WARC/1.1", {**headers, "Content-Length": len(block)})
    return zlib.compress(b"".join([head, block, _BLANK_LINE]), level, _GZIP_WBITS)


class ArchiveFile:
    """Reads the records in any byte range of an archive, without an index."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.size = file, file.size()
        self.buffer, self.buffer_start = b"", 0

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if (
            not self.buffer_start
            <= offset
            <= self.buffer_start + len(self.buffer) - length
        ):
            self.buffer, self.buffer_start = (
                self.file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self.buffer[
            offset - self.buffer_start : offset - self.buffer_start + length
        ]

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        """Yield the offsets in ``[start, end)`` where the gzip magic bytes occur."""
        for chunk_start in range(start, end, _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1,
            )
            match_index = -1
            while (match_index := chunk.find(GZIP_MAGIC, match_index + 1)) >= 0:
                yield chunk_start + match_index

    def _decode(self, offset: int) -> Record | None:
        """Decode the gzip member at ``offset``, or return ``None`` if it or its WARC header is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _INFLATE_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            has_invalid_version = len(content) >= len(
                _VERSIONS[0]
            ) and not content.startswith(_VERSIONS)
            if has_invalid_version or not compressed:
                return None
        headers, body = split_message(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        if "warc-type" not in headers or headers.get("content-length") != str(
            len(block)
        ):
            return None
        return Record(offset, position - len(decompressor.unused_data), headers, block)

    def _is_boundary(self, offset: int) -> bool:
        position = offset
        while position < min(self.size, offset + _STORED_BLOCK_BYTES):
            record = self._decode(position)
            if not record:
                return False
            position = record.end
        return True

    def _first_boundary(self, start: int, end: int) -> int:
        return next(filter(self._is_boundary, self._candidates(start, end)), end)

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, end)``, even if they extend past ``end``.

        A boundary just before corrupt data cannot be validated. Those records are assigned to the
        previous range, so ranges that cover a file still read each record exactly once.
        """
        position = self._first_boundary(start, end) if start else 0
        stop = self._first_boundary(end, self.size) if position < end else position
        while position < stop:
            record = self._decode(position)
            if not record:
                next_valid_offset = next(
                    filter(self._decode, self._candidates(position + 1, stop)), stop
                )
                record = Record(position, next_valid_offset, {}, b"")
            yield record
            position = record.end
