"""Locate ZIP and ZIP64 archive members with a few range reads, following the ZIP APPNOTE."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and a ``struct`` format that skips unused fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes) -> tuple:
        if len(data) != self.size or not data.startswith(self.signature):
            raise ValueError(
                f"expected a ZIP record that starts with {self.signature!r}"
            )
        return struct.unpack(self.fields, data)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(file.read_at(self.size, min(offset, file.size())))


_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_READ_BYTES = 2**20


class Member(NamedTuple):
    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Return members by name. Raise ``ValueError`` for a corrupt, encrypted or split archive."""
    eocd_offset, (disk, count, size, offset, _) = _find_eocd(file)
    locator = file.read_at(
        _ZIP64_EOCD_LOCATOR.size, max(0, eocd_offset - _ZIP64_EOCD_LOCATOR.size)
    )
    if locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
        disk, count, size, offset = _ZIP64_EOCD.read(
            file, *_ZIP64_EOCD_LOCATOR.unpack(locator)
        )
    if disk or offset + size > eocd_offset:
        raise ValueError("the ZIP directory does not lie within this file")
    return {
        member.name: member for member in _entries(file.read_at(size, offset), count)
    }


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data.

    The local header is read because its length may differ from the central directory entry's.
    """
    lengths = _LOCAL_HEADER.read(file, member.header_offset)
    return member.header_offset + _LOCAL_HEADER.size + sum(lengths)


def open_member(file: pa.NativeFile, member: Member) -> io.BufferedReader:
    """Open a stored or deflated member as a stream. The checksum is verified at end of stream."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}")
    return io.BufferedReader(_ChunkStream(_portions(file, member)))


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._portions = filter(None, chunks)
        self._left = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._left = self._left or memoryview(next(self._portions, b""))
        count = min(len(buffer), len(self._left))
        buffer[:count], self._left = self._left[:count], self._left[count:]
        return count


def _portions(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    start, crc = data_offset(file, member), 0
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for offset in range(0, member.stored_size, _READ_BYTES):
        raw_chunk = file.read_at(
            min(_READ_BYTES, member.stored_size - offset), start + offset
        )
        chunk = (
            raw_chunk if member.method == STORED else decompressor.decompress(raw_chunk)
        )
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} does not match its checksum")


def _find_eocd(file: pa.NativeFile) -> tuple[int, tuple]:
    """Find the end of central directory (EOCD) record, whose comment must end exactly at EOF."""
    start = max(0, file.size() - _EOCD.size - _MAX_COMMENT_BYTES)
    tail = file.read_at(file.size() - start, start)
    pos = len(tail)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        stop = pos + _EOCD.size
        if (
            stop <= len(tail)
            and (fields := _EOCD.unpack(tail[pos:stop]))[-1] == len(tail) - stop
        ):
            return start + pos, fields
    raise ValueError("this is not a complete ZIP file")


def _entries(directory: bytes, count: int) -> Iterator[Member]:
    stream = io.BytesIO(directory)
    for _ in range(count):
        fields = _CENTRAL_DIRECTORY_ENTRY.unpack(
            stream.read(_CENTRAL_DIRECTORY_ENTRY.size)
        )
        flags, method, crc, stored_size, size, *lengths, offset = fields
        name, extra, _ = map(stream.read, lengths)
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        yield Member(
            name,
            method,
            crc,
            *_resolve_zip64_values([size, stored_size, offset], extra),
        )


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with values from the ZIP64 extra field."""
    fields = {}
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        fields[header_id], extra = extra[4 : 4 + length], extra[4 + length :]
    zip64_data = fields.get(_ZIP64_EXTRA_FIELD_ID, b"")
    if len(zip64_data) < 8 * values.count(_ZIP64_SENTINEL):
        raise ValueError("a ZIP64 extra field is missing")
    zip64_values = iter(struct.unpack_from(f"<{len(zip64_data) // 8}Q", zip64_data))
    return [
        next(zip64_values) if value == _ZIP64_SENTINEL else value for value in values
    ]
