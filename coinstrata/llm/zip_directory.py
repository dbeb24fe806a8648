"""List the members of a ZIP file using a few range reads, following the public ZIP specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_UTF8_FLAG = 1 << 11
_READ_BYTES = 1 << 18


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"Damaged ZIP file: expected a record that begins with {self.signature!r}"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record layouts. Unused fields are skipped as padding.
_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x05\x06", "<4x6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x06\x06", "<4x28xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4x22xHH")


class Member(NamedTuple):
    """A ZIP member with its compression ``method``, data offset (``start``) and compressed ``size`` in bytes."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> list[Member]:
    """Return the members in the central directory. Raises ``ValueError`` if the ZIP file is invalid or truncated."""
    entry_count, directory_size, directory_offset = _locate_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    offset = 0
    members = []
    for _ in range(entry_count):
        entry = _DIRECTORY_ENTRY.parse(directory, offset)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_start = offset + _DIRECTORY_ENTRY.size
        extra_start = name_start + name_size
        offset = extra_start + extra_size + comment_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        zip64_values = _parse_zip64_extra(
            directory[extra_start : extra_start + extra_size]
        )
        _, compressed_size, header_offset = (
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (uncompressed_size, compressed_size, header_offset)
        )
        # The local header has its own name and extra fields, which may differ from the central directory's.
        local_sizes = _LOCAL_HEADER.parse(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        members.append(
            Member(
                name,
                method,
                header_offset + _LOCAL_HEADER.size + sum(local_sizes),
                compressed_size,
            )
        )
    return members


def read_chunks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    for offset in range(start, end, _READ_BYTES):
        yield file.read_at(min(_READ_BYTES, end - offset), offset)


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams. ``window_bits`` selects the format, like zlib's ``wbits``."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_CENTRAL_DIR.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    offset = max(
        tail_size - _END_OF_CENTRAL_DIR.size + len(_END_OF_CENTRAL_DIR.signature), 0
    )
    # The archive comment may also contain the signature, so only accept a record whose comment ends at EOF.
    while (offset := tail.rfind(_END_OF_CENTRAL_DIR.signature, 0, offset)) >= 0:
        *location, comment_size = _END_OF_CENTRAL_DIR.parse(tail, offset)
        if offset + _END_OF_CENTRAL_DIR.size + comment_size == tail_size:
            locator = tail[max(offset - _ZIP64_LOCATOR.size, 0) : offset]
            if not locator.startswith(_ZIP64_LOCATOR.signature):
                return tuple(location)
            return _ZIP64_END_OF_CENTRAL_DIR.parse(
                file.read_at(
                    _ZIP64_END_OF_CENTRAL_DIR.size, *_ZIP64_LOCATOR.parse(locator)
                )
            )
    raise ValueError(
        "No end of central directory: not a ZIP file, or one that was cut off"
    )


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
