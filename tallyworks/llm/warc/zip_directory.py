"""Locate ZIP members from the central directory using a few range reads."""

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and struct layouts; unused fields are skipped.
_END = b"PK\x05\x06", struct.Struct("<12xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<40xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA = 1
_ENCRYPTED_FLAG = 1
_READ_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when a package or record is corrupt, or uses a feature that prevents range reads."""


@dataclass(frozen=True)
class ZipMember:
    """An entry in a ZIP archive. `size` is its stored size in bytes, after any compression."""

    name: str
    method: int
    header_offset: int
    size: int


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Parse the central directory and return its members keyed by name."""
    size, offset = _locate_central_directory(file)
    directory = file.read_at(size, offset)
    members = {}
    position = 0
    while position < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _parse_record(_CENTRAL_HEADER, directory, position)
        )
        name_start = position + _CENTRAL_HEADER[1].size
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode("utf-8", "replace")
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members[name] = ZipMember(name, method, header_offset, compressed_size)
        position = name_start + sum(lengths)
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data, which requires reading its variable-length local header."""
    header = file.read_at(_LOCAL_HEADER[1].size, member.header_offset)
    return (
        member.header_offset + len(header) + sum(_parse_record(_LOCAL_HEADER, header))
    )


def open_member(file: pa.NativeFile, member: ZipMember) -> io.BufferedReader:
    """Open a stream that lazily reads the content of a stored or deflated member."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.size
    blocks = (
        file.read_at(min(_READ_BYTES, end - position), position)
        for position in range(start, end, _READ_BYTES)
    )
    if member.method == DEFLATED:
        blocks = map(zlib.decompressobj(-zlib.MAX_WBITS).decompress, blocks)
    return io.BufferedReader(_BlockStream(blocks))


class _BlockStream(io.RawIOBase):
    def __init__(self, blocks: Iterator[bytes]):
        self._blocks = filter(None, blocks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._blocks, b""))
        return self._current.readinto(buffer)


def _parse_record(
    record_format: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, position) or len(data) < position + layout.size:
        raise ArchiveError(f"the ZIP record {signature!r} is not where it should be")
    return layout.unpack_from(data, position)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the size and offset of the central directory, using the ZIP64 end record if present."""
    (signature, layout), locator_size = _END, _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature, so only accept a record whose comment ends at EOF.
    search_end = max(len(tail) - layout.size + len(signature), 0)
    while (position := tail.rfind(signature, 0, search_end)) >= 0:
        size, offset, comment_length = _parse_record(_END, tail, position)
        if position + layout.size + comment_length == len(tail):
            break
        search_end = position
    else:
        raise ArchiveError("there is no ZIP directory at the end of the file")
    if position < locator_size or not tail.startswith(
        _ZIP64_LOCATOR[0], position - locator_size
    ):
        return size, offset
    (end_offset,) = _parse_record(_ZIP64_LOCATOR, tail, position - locator_size)
    return _parse_record(_ZIP64_END, file.read_at(_ZIP64_END[1].size, end_offset))


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace sentinels with values from the ZIP64 extra field, which lists only those that overflow 32 bits."""
    position = 0
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count and position + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, position)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        position += 4 + length
    return values
