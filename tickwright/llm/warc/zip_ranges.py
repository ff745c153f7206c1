"""List ZIP archive members and stream their contents using only byte-range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyarrow import NativeFile, fs

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 20


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and the ``struct`` format of the fields this module reads."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, offset)


_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_DIR_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


class ZipMember(NamedTuple):
    """A file in a ZIP archive. ``start`` is its data offset and ``size`` its compressed size."""

    name: str
    method: int
    start: int
    size: int


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_archive(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def iter_members(file: NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory. Raise ``ValueError`` if the file is corrupt."""
    n_entries, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(n_entries):
        entry = _CENTRAL_DIR_HEADER.unpack(directory, pos)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        pos += _CENTRAL_DIR_HEADER.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[pos + name_len : pos + name_len + extra_len]
        pos += name_len + extra_len + comment_len
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            (file_size, compressed_size, header_offset), extra
        )
        # The local header's name and extra field lengths can differ from the central directory's.
        local_lengths = _LOCAL_FILE_HEADER.unpack(
            file.read_at(_LOCAL_FILE_HEADER.size, header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL_FILE_HEADER.size + sum(local_lengths),
            compressed_size,
        )


def chunks(file: NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream a member's uncompressed content in chunks of bounded size."""
    end = member.start + member.size
    offsets = range(member.start, end, CHUNK_BYTES)
    raw_chunks = (
        file.read_at(min(CHUNK_BYTES, end - offset), offset) for offset in offsets
    )
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    return (
        decompress_streams(raw_chunks, -zlib.MAX_WBITS)
        if member.method == DEFLATED
        else raw_chunks
    )


def decompress_streams(
    compressed_chunks: Iterable[bytes], window_bits: int
) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in compressed_chunks:
        while chunk:
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def _locate_central_directory(file: NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_len = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_len, file.size() - tail_len)
    pos = tail_len - _EOCD.size + 1
    # The archive comment may also contain the signature. The real record's comment ends at EOF.
    while pos > 0 and (pos := tail.rfind(_EOCD.signature, 0, pos + 3)) >= 0:
        disk_number, *directory_info, comment_len = _EOCD.unpack(tail, pos)
        if pos + _EOCD.size + comment_len == tail_len:
            break
    else:
        raise ValueError("this is no ZIP file, or it is cut short")
    locator_pos = pos - _ZIP64_EOCD_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR.signature, locator_pos):
        (offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, locator_pos)
        disk_number, *directory_info = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, offset)
        )
    if disk_number:
        raise ValueError("a ZIP file that spans several disks cannot be read")
    return tuple(directory_info)


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace each 32-bit overflow sentinel with the next value in the ZIP64 extra field."""
    n_overflowed, pos = values.count(_SEE_ZIP64), 0
    while n_overflowed and pos + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, pos + 4))
            return tuple(
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            )
        pos += 4 + size
    return values
