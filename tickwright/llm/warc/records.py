"""Parse and serialize WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping

GZIP = 16 + zlib.MAX_WBITS
PAGE_ID_HEADER = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class Record:
    """A WARC record parsed from uncompressed or gzipped bytes. Header names are lowercased."""

    def __init__(self, stored: bytes) -> None:
        data = (
            zlib.decompress(stored, GZIP) if stored.startswith(_GZIP_MAGIC) else stored
        )
        header_bytes, _, body = data.partition(_BLANK_LINE)
        self.headers = _parse_headers(header_bytes)
        content_length = int(self.headers["content-length"])
        if len(body) < content_length:
            raise ValueError("a WARC record is cut short")
        self.payload = body[:content_length]
        if self.headers.get("content-type", "").startswith("application/http"):
            self.payload = self.payload.partition(_BLANK_LINE)[2]
        self.kind, self.url = self.headers.get("warc-type"), self.headers.get(
            "warc-target-uri"
        )
        page_id = self.headers.get(PAGE_ID_HEADER.lower(), "")
        self.page_id = int(page_id) if page_id.removeprefix("-").isdecimal() else None


def build_gzipped_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as an independently readable gzip member, omitting null headers."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE, 1, GZIP)


def base32_sha1(payload: bytes) -> str:
    """Return the conventional WARC payload digest (Base32 SHA-1), without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Split a WARC byte stream, either uncompressed or gzipped per record, into raw records."""
    chunks, buffer = iter(chunks), bytearray()

    def fill_buffer(size: int) -> bool:
        while len(buffer) < size and (chunk := next(chunks, b"")):
            buffer.extend(chunk)
        return len(buffer) >= size

    def require_bytes(size: int) -> None:
        if not fill_buffer(size):
            raise ValueError("a WARC record is cut short")

    while fill_buffer(len(_GZIP_MAGIC)):
        if buffer.startswith(_GZIP_MAGIC):
            decompressor, size = zlib.decompressobj(GZIP), 0
            while not decompressor.eof:
                require_bytes(size + 1)
                decompressor.decompress(
                    compressed_chunk := buffer[size : size + (1 << 14)]
                )
                size += len(compressed_chunk) - len(decompressor.unused_data)
        else:
            while (header_end := buffer.find(_BLANK_LINE)) < 0:
                require_bytes(len(buffer) + 1)
            size = (
                header_end
                + int(_parse_headers(buffer[:header_end])["content-length"])
                + 2 * len(_BLANK_LINE)
            )
            require_bytes(size)
        yield bytes(buffer[:size])
        del buffer[:size]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC record starts here")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
