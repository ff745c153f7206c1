"""Write pages to ZIP packages, each with a ``ZIP_STORED`` archive, a CDXJ index and checksums."""

from __future__ import annotations

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.corpus import Columns, map_batches, checkpoint_and_cleanup
from tickwright.llm.warc.reader import MANIFEST
from tickwright.llm.warc.records import (
    PAGE_ID_HEADER,
    base32_sha1,
    build_gzipped_record,
)
from tickwright.llm.warc.zip_ranges import resolve_uri
from tickwright.operators.joins import broadcast_if_small
from tickwright.session import resolve_output_dir
from tickwright.sources.store import qualify_path

PACKAGE_BYTES = 256 << 20
PACKAGE_RECORDS = 100_000

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_packages(
    pages: DataFrame,
    output_dir: str | None = None,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return ``package, n_records``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest page id become response records
    and the rest become revisit records. Null ids sort lowest. A null URL becomes ``about:blank``,
    and unsafe characters are percent-encoded. Duplicate rows are all written, other columns are
    ignored, and empty input produces no packages.

    ``output_dir`` defaults to a new subdirectory of the shared directory. Each task attempt writes
    its own files, and only those from committed attempts are appended to the ``manifest``.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, resolve_output_dir(spark, output_dir))
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    digest_groups = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.count("*").alias("n"), F.max("page_id").alias("original")
    )
    originals = checkpoint_and_cleanup(digest_groups.where("n > 1").drop("n"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for first_page in page_iter:
            uri = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            writer = _PackageWriter(uri, captured_at.astimezone(UTC))
            yield {
                "package": [uri],
                "n_records": [
                    writer.write(chain([first_page], page_iter), package_bytes)
                ],
            }

    joined = payloads.join(broadcast_if_small(originals), "digest", "left")
    packages = checkpoint_and_cleanup(
        map_batches(joined, write_partition, "package string, n_records long")
    )
    packages.write.mode("append").parquet(f"{output_dir}/{MANIFEST}")
    return packages


class _PackageWriter:
    def __init__(self, uri: str, captured_at: datetime) -> None:
        self._uri, self._lines, self._size = uri, [], 0
        self._date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        self._stamp = f"{captured_at:%Y%m%d%H%M%S}"

    def write(self, pages: Iterator[dict], max_bytes: int) -> int:
        """Write pages until the size or record limit is reached, and return the record count."""
        filesystem, path = resolve_uri(self._uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            checksum = hashlib.sha256()
            with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
                for page in pages:
                    record = self._record(page)
                    archive.write(record)
                    checksum.update(record)
                    if self._size >= max_bytes or len(self._lines) >= PACKAGE_RECORDS:
                        break
            index = "".join(sorted(self._lines)).encode()
            package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, 1)
            resources = [
                _resource_descriptor(_ARCHIVE, checksum.hexdigest(), self._size),
                _resource_descriptor(
                    _INDEX, hashlib.sha256(index).hexdigest(), len(index)
                ),
            ]
            descriptor = {"profile": "data-package", "resources": resources}
            package.writestr("datapackage.json", json.dumps(descriptor))
        return len(self._lines)

    def _record(self, page: dict) -> bytes:
        """Serialize a page as a WARC record and add an index entry at the current archive offset."""
        url = quote(page["url"], safe=string.punctuation)
        payload = page["payload"]
        is_revisit = page["original"] not in (None, page["page_id"])
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{self._uri}#{self._size}")
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": self._date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            PAGE_ID_HEADER: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
        record = build_gzipped_record(headers, block)
        entry = {
            "url": url,
            "mime": "warc/revisit" if is_revisit else "text/html",
            "digest": f"sha256:{page['digest']}",
            "offset": self._size,
            "length": len(record),
            "filename": _ARCHIVE.removeprefix("archive/"),
        }
        self._lines.append(f"{_surt_key(url)} {self._stamp} {json.dumps(entry)}\n")
        self._size += len(record)
        return record


def _surt_key(url: str) -> str:
    """Return the SURT sort key used by archive indexes: the URL with its host labels reversed."""
    host, _, path_and_query = (
        url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    )
    return (
        f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path_and_query}"
    )


def _resource_descriptor(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }
