"""Byte-range reads and streaming writes of ZIP files, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

# Fixed-size layout and leading signature of each ZIP structure.
_LOCAL = struct.Struct("<4s5H3I2H")
_LOCAL_MARK = b"PK\x03\x04"
_DESCRIPTOR = struct.Struct("<4sI2Q")
_DESCRIPTOR_MARK = b"PK\x07\x08"
_CENTRAL = struct.Struct("<4s6H3I5H2I")
_CENTRAL_MARK = b"PK\x01\x02"
_END64 = struct.Struct("<4sQ2H2I4Q")
_END64_MARK = b"PK\x06\x06"
_LOCATOR = struct.Struct("<4sIQI")
_LOCATOR_MARK = b"PK\x06\x07"
_END = struct.Struct("<4s4H2IH")
_END_MARK = b"PK\x05\x06"

STORED, DEFLATED = 0, 8
_ENCRYPTED = 0x1
_SIZES_FOLLOW = 0x8
_UTF8_NAME = 0x800
_ZIP64_VERSION = 45
_ZIP64_FIELD = 1
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

# Header fields shared by all written members: version needed, flags, method, time and date (1980-01-01).
_COMMON_HEADER_FIELDS = _ZIP64_VERSION, _SIZES_FOLLOW | _UTF8_NAME, STORED, 0, 0x21

# zlib wbits values for raw deflate and gzip streams.
_BARE, GZIP = -15, 31

_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    name: str
    method: int
    crc: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory. Only the end of the file is read."""
    size, offset = _find_directory(file)
    directory = file.read_at(size, offset)
    members = []
    pos = 0
    while pos < size:
        fields = _unpack(_CENTRAL, _CENTRAL_MARK, directory, pos)
        (
            _,
            _,
            flags,
            method,
            _,
            _,
            crc,
            stored_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            *_,
            header_offset,
        ) = fields
        if flags & _ENCRYPTED:
            raise ValueError("encrypted members are not supported")
        extra_pos = pos + _CENTRAL.size + name_size
        name = directory[pos + _CENTRAL.size : extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        _, stored_size, header_offset = _resolve_zip64_values(
            directory[extra_pos : extra_pos + extra_size],
            uncompressed_size,
            stored_size,
            header_offset,
        )
        members.append(Member(name, method, crc, stored_size, header_offset))
        pos = extra_pos + extra_size + comment_size
    return members


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the member's data offset using its local header, whose length may differ from its directory entry's."""
    *_, name_size, extra_size = _unpack(
        _LOCAL, _LOCAL_MARK, file.read_at(_LOCAL.size, member.header_offset)
    )
    return member.header_offset + _LOCAL.size + name_size + extra_size


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the contents of a stored or deflated member in chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end, crc = start + member.stored_size, 0
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, _CHUNK_BYTES)
    )
    for chunk in chunks if member.method == STORED else inflate(chunks, _BARE):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} does not match its checksum")


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    stream = None
    for chunk in chunks:
        while chunk:
            stream = (
                zlib.decompressobj(wbits) if stream is None or stream.eof else stream
            )
            yield stream.decompress(chunk)
            chunk = stream.unused_data
    if stream and not stream.eof:
        raise ValueError("compressed data is cut off")


class ZipWriter:
    """Writes uncompressed members to a non-seekable stream. Always uses ZIP64 to avoid the 4 GiB size limit."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._entries: list[bytes] = []

    def add(self, name: str, chunks: Iterable[bytes]) -> None:
        name_bytes = name.encode()
        header_offset = self._file.tell()
        crc = 0
        size = 0
        extra = struct.pack("<2H2Q", _ZIP64_FIELD, 16, 0, 0)
        self._file.write(
            _LOCAL.pack(
                _LOCAL_MARK,
                *_COMMON_HEADER_FIELDS,
                0,
                _SEE_ZIP64,
                _SEE_ZIP64,
                len(name_bytes),
                len(extra),
            )
        )
        self._file.write(name_bytes + extra)
        for chunk in chunks:
            self._file.write(chunk)
            crc = zlib.crc32(chunk, crc)
            size = size + len(chunk)
        self._file.write(_DESCRIPTOR.pack(_DESCRIPTOR_MARK, crc, size, size))
        extra = struct.pack("<2H3Q", _ZIP64_FIELD, 24, size, size, header_offset)
        sizes = _SEE_ZIP64, _SEE_ZIP64, len(name_bytes), len(extra), 0
        entry = _CENTRAL.pack(
            _CENTRAL_MARK,
            _ZIP64_VERSION,
            *_COMMON_HEADER_FIELDS,
            crc,
            *sizes,
            0,
            0,
            0,
            _SEE_ZIP64,
        )
        self._entries.append(entry + name_bytes + extra)

    def finish(self) -> None:
        directory = b"".join(self._entries)
        start = self._file.tell()
        count = len(self._entries)
        versions = (_ZIP64_VERSION, _ZIP64_VERSION)
        size_and_offset = (len(directory), start)
        self._file.write(directory)
        self._file.write(
            _END64.pack(
                _END64_MARK,
                _END64.size - 12,
                *versions,
                0,
                0,
                count,
                count,
                *size_and_offset,
            )
        )
        self._file.write(_LOCATOR.pack(_LOCATOR_MARK, 0, start + len(directory), 1))
        self._file.write(
            _END.pack(_END_MARK, 0, 0, 0xFFFF, 0xFFFF, _SEE_ZIP64, _SEE_ZIP64, 0)
        )


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory, using the ZIP64 end record if present."""
    tail_size = min(file.size(), _LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear inside a comment, so find the end record whose comment ends exactly at EOF.
    pos = tail.rfind(_END_MARK, 0, max(tail_size - _END.size + len(_END_MARK), 0))
    while pos >= 0 and pos + _END.size + _END.unpack_from(tail, pos)[-1] != tail_size:
        pos = tail.rfind(_END_MARK, 0, pos)
    if pos < 0:
        raise ValueError("no ZIP end record")
    if pos >= _LOCATOR.size and tail.startswith(_LOCATOR_MARK, pos - _LOCATOR.size):
        _, end64_offset, _ = _unpack(_LOCATOR, _LOCATOR_MARK, tail, pos - _LOCATOR.size)
        return _unpack(_END64, _END64_MARK, file.read_at(_END64.size, end64_offset))[
            -2:
        ]
    return _END.unpack_from(tail, pos)[-3:-1]


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Return ``values`` with each 32-bit overflow sentinel replaced by the next value in the ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<2H", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + size
    return list(values)


def _unpack(
    layout: struct.Struct, signature: bytes, data: bytes, pos: int = 0
) -> tuple[int, ...]:
    if len(data) < pos + layout.size or not data.startswith(signature, pos):
        raise ValueError(f"a ZIP structure lacks its signature {signature!r}")
    return layout.unpack_from(data, pos)[1:]
