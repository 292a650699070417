"""Write WARC 1.1 records as gzip members and read them from arbitrary byte ranges of a file."""

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65535
_READ_BYTES, _INFLATE_BYTES = 1 << 20, 1 << 13


class Record(NamedTuple):
    """A WARC record with lowercase header names and its byte range in the file."""

    headers: dict[str, str]
    block: bytes
    start: int
    end: int


class CorruptRange(NamedTuple):
    """The byte range from an unreadable record to the offset where valid records resume."""

    start: int
    end: int


def build_gzip_member(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items()]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE]), level, mtime=0
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into headers and body, skipping the first line."""
    header_bytes, _, body = message.partition(BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


class Archive:
    """Random-access reader for a WARC file with one gzip member per record."""

    def __init__(self, name: str, file: pa.NativeFile):
        self._name = name
        self._file = file
        self._size = file.size()
        self._buffer, self._buffered_from = b"", 0

    def records(
        self, start: int, end: int, strict: bool = True
    ) -> Iterator[Record | CorruptRange]:
        """Yield the records that start in a byte range.

        Ranges that partition the file yield each record exactly once. Corrupt data raises
        ValueError if `strict`, and is otherwise yielded once as a `CorruptRange`. A record boundary
        just before corrupt data cannot be validated, so the range that reaches it keeps reading
        until the next valid boundary.
        """
        end = min(end, self._size)
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        while offset < end or not self._begins_records(offset):
            if (item := self._record_at(offset)) is None:
                if strict:
                    raise ValueError(
                        f"{self._name} is damaged at or shortly after byte {offset}"
                    )
                item = CorruptRange(
                    offset, self._first_record(offset + 1, self._size) or self._size
                )
            yield item
            offset = item.end

    def _first_record(self, offset: int, end: int) -> int | None:
        while offset < end:
            magic_index = self._read(offset, _INFLATE_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if magic_index < 0:
                offset += _INFLATE_BYTES
            elif offset + magic_index < end and self._begins_records(
                offset + magic_index
            ):
                return offset + magic_index
            else:
                offset += magic_index + 1
        return None

    def _begins_records(self, start: int) -> bool:
        """Return whether consecutive valid records reach EOF or span more than a stored block.

        One valid member is not enough, because a payload may be a nested archive that deflate
        stored uncompressed. Such a payload is interrupted at least once per stored block length.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if not (record := self._record_at(offset)):
                return False
            offset = record.end
        return True

    def _record_at(self, start: int) -> Record | None:
        """Parse the member at `start` if its checksum is valid and it holds exactly one record."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            data = self._read(offset, _INFLATE_BYTES)
            offset += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
        headers, body = split_message(bytes(content))
        block = body.removesuffix(BLANK_LINE)
        if "warc-type" not in headers or headers.get("content-length") != str(
            len(block)
        ):
            return None
        return Record(headers, block, start, offset - len(decompressor.unused_data))

    def _read(self, offset: int, num_bytes: int) -> bytes:
        end = min(offset + num_bytes, self._size)
        if offset < self._buffered_from or end > self._buffered_from + len(
            self._buffer
        ):
            self._buffer, self._buffered_from = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[offset - self._buffered_from : end - self._buffered_from]
