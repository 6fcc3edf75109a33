"""Encode WARC 1.1 records (ISO 28500) as gzip members and read them from any byte offset of an archive."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
READ_CHUNK_BYTES = 1 << 13
# Maximum size of a stored (uncompressed) deflate block.
MAX_STORED_BLOCK_BYTES = 65535


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_member(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode one record as a standalone gzip member. Line breaks in header values are percent-encoded."""
    fields = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, level, GZIP_WBITS
    )


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    """Header values keyed by lower-case name."""
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class Member:
    offset: int
    end: int
    records: list[Record]
    """Usually a single record. An empty list marks corrupt bytes."""


class Archive:
    """A seekable ``.warc.gz`` file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def owned_by(self, start: int, stop: int) -> Iterator[Member]:
        """Yield each full member that starts in the byte range, plus a marker for any corrupt bytes after it.

        Ranges that partition a file yield each member exactly once, regardless of the split boundaries.
        """
        member = self._synchronise(start, stop)
        if start == 0 and (member is None or member.offset > 0):
            yield Member(0, 0, [])
        while member and member.offset < stop:
            next_member = self._member_at(member.end)
            if member.offset >= start:
                yield member
                if next_member is None and member.end < self._size:
                    yield Member(member.end, member.end, [])
            member = next_member or self._search(member.end + 1, stop)

    def _synchronise(self, start: int, stop: int) -> Member | None:
        """Find a top-level member from which a sequential read reaches every member in the range.

        A payload may itself be an archive, whose nested members look valid inside stored deflate blocks.
        A run of nested members is short and cannot reach the end of the file. If the first match could be
        nested, the search restarts from an earlier offset.
        """
        lookback_bytes = MAX_STORED_BLOCK_BYTES
        while (
            (member := self._search(start, stop))
            and start > 0
            and not self._leads_far(member)
        ):
            start = max(0, start - lookback_bytes)
            lookback_bytes = 2 * lookback_bytes
        return member

    def _leads_far(self, first_member: Member) -> bool:
        member = first_member
        while (
            member
            and member.end < self._size
            and member.end - first_member.offset <= MAX_STORED_BLOCK_BYTES
        ):
            member = self._member_at(member.end)
        return member is not None

    def _search(self, start: int, stop: int) -> Member | None:
        """Return the first valid member that starts in the byte range, if any."""
        for chunk_offset in range(start, stop, READ_CHUNK_BYTES):
            self._file.seek(chunk_offset)
            chunk = self._file.read(
                min(READ_CHUNK_BYTES, stop - chunk_offset) + len(GZIP_MAGIC) - 1
            )
            magic_index = chunk.find(GZIP_MAGIC)
            while magic_index >= 0:
                if member := self._member_at(chunk_offset + magic_index):
                    return member
                magic_index = chunk.find(GZIP_MAGIC, magic_index + 1)
        return None

    def _member_at(self, offset: int) -> Member | None:
        """Return the member at ``offset`` if its gzip checksum is valid and its records are well-formed."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        end = offset
        try:
            while not decompressor.eof:
                compressed = self._file.read(READ_CHUNK_BYTES)
                content += decompressor.decompress(compressed)
                end += len(compressed)
                if not compressed or not VERSION_PREFIX.startswith(
                    content[: len(VERSION_PREFIX)]
                ):
                    return None
            records = list(_parse_records(bytes(content)))
        except (zlib.error, ValueError):
            return None
        return (
            Member(offset, end - len(decompressor.unused_data), records)
            if records
            else None
        )


def _parse_records(content: bytes) -> Iterator[Record]:
    start = 0
    while start < len(content):
        block_start = content.index(BLANK_LINE, start) + len(BLANK_LINE)
        header_text = (
            content[start:block_start]
            .decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in header_text.split("\r\n")[1:-2])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        block_end = block_start + int(headers.get("content-length", ""))
        is_framed = block_end >= block_start and content.startswith(
            BLANK_LINE, block_end
        )
        if not (
            content.startswith(VERSION_PREFIX, start)
            and "warc-type" in headers
            and is_framed
        ):
            raise ValueError("not a WARC record")
        yield Record(headers, content[block_start:block_end])
        start = block_end + len(BLANK_LINE)
