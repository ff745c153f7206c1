"""Read records from ZIP-packaged web archives without extracting them.

Reading has three distributed steps: list each package's members from its central directory, get
record byte ranges from the CDXJ indexes, and partition those ranges evenly across tasks regardless
of package size. Revisits are joined to their originals in the index, so payloads are never shuffled.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.corpus import (
    Columns,
    map_batches,
    checkpoint_and_cleanup,
    tuples_to_columns,
)
from tickwright.llm.warc.records import GZIP, Record, base32_sha1, split_records
from tickwright.llm.warc.zip_ranges import (
    CHUNK_BYTES,
    STORED,
    ZipMember,
    chunks,
    decompress_streams,
    iter_members,
    open_archive,
)
from tickwright.operators.joins import look_up
from tickwright.sources.store import path_exists

MANIFEST = "manifest"

_ByteRange = tuple[str, int, int]

_INDEX_SCHEMA = "package string, offset long, length long, url string, digest string, is_revisit boolean"
_INDEX_EXTENSIONS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_ARCHIVE_EXTENSIONS = (".warc", ".warc.gz")
_CAPTURE_RECORD_TYPES = ("response", "resource", "revisit")
# Byte ranges at most this far apart are coalesced into one request.
_MAX_COALESCE_GAP = 1 << 14


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Return a ``package`` column with the URI of each ``.wacz`` or ``.zip`` file in a directory.

    If there is a manifest, only its packages are listed; other files are orphans from failed tasks.
    """
    if path_exists(spark, f"{directory}/{MANIFEST}"):
        return spark.read.parquet(f"{directory}/{MANIFEST}").select("package")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(directory)
    )
    return files.select(F.col("path").alias("package"))


def read_package_index(packages: DataFrame) -> DataFrame:
    """Return ``package, offset, length, url, digest, is_revisit`` for each captured record.

    Offsets are relative to the start of the package. Unindexed archives fall back to a full scan.
    Null and duplicate packages are ignored. A corrupt package raises an error, as does an archive
    compressed at the ZIP level, because it cannot be read by byte range.
    """

    def index_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri in (uri for batch in batches for uri in batch["package"].to_pylist()):
            with open_archive(uri) as file:
                entries = ((uri, *entry) for entry in _read_index_entries(file))
                try:
                    while rows := list(islice(entries, 8192)):
                        yield tuples_to_columns(
                            "package offset length url digest is_revisit", rows
                        )
                except ValueError as error:
                    raise ValueError(f"{uri}: {error}") from error

    uris = packages.select("package").dropna().distinct()
    uris = uris.repartition(packages.sparkSession.sparkContext.defaultParallelism)
    return checkpoint_and_cleanup(map_batches(uris, index_packages, _INDEX_SCHEMA))


def read_records(index: DataFrame, subset: DataFrame | None = None) -> DataFrame:
    """Read the records listed in ``index``, or only those in ``subset`` if provided.

    Returns ``page_id, url, record_type, refers_to, payload, payload_digest, headers``. A revisit
    gets the original record's payload, with the original's page id in ``refers_to``. If the
    original is not in ``index``, both columns and the digest are null. The digest is computed from
    the bytes read.
    """
    subset = index if subset is None else subset
    byte_range = F.struct("package", "offset", "length")
    originals = index.where("NOT is_revisit AND digest IS NOT NULL").groupBy("digest")
    originals = originals.agg(F.min(byte_range).alias("source"))
    revisits = look_up(subset.where("is_revisit"), originals, ["digest"], "left")
    read_ranges = (
        subset.where("NOT is_revisit")
        .withColumn("source", byte_range)
        .unionByName(revisits)
    )
    read_ranges = read_ranges.select(byte_range.alias("record"), "source")
    return map_batches(
        read_ranges.repartitionByRange("record").sortWithinPartitions("record"),
        _read,
        "page_id long, url string, record_type string, refers_to long, payload binary, "
        "payload_digest string, headers map<string, string>",
    )


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple]:
    members = list(iter_members(file))
    archives = [
        member for member in members if member.name.endswith(_ARCHIVE_EXTENSIONS)
    ]
    if compressed_names := [
        member.name for member in archives if member.method != STORED
    ]:
        raise ValueError(
            f"{compressed_names[0]} is compressed by the ZIP file and has no ranges to read"
        )
    archives_by_name = {posixpath.basename(member.name): member for member in archives}
    archives_by_name |= {
        member.name.removeprefix("archive/"): member for member in archives
    }
    indexed_archives = set()
    for index in (
        member for member in members if member.name.endswith(_INDEX_EXTENSIONS)
    ):
        content = chunks(file, index)
        for line in _lines(
            decompress_streams(content, GZIP) if index.name.endswith(".gz") else content
        ):
            if line.startswith(b"!") or b" {" not in line:
                continue
            entry = json.loads(line[line.index(b" {") :])
            archive = archives_by_name.get(entry["filename"].removeprefix("archive/"))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if archive is None or not 0 <= offset < offset + length <= archive.size:
                raise ValueError(f"{index.name} points outside the archives")
            indexed_archives.add(archive)
            is_revisit = entry.get("mime") == "warc/revisit"
            yield archive.start + offset, length, entry.get("url"), entry.get(
                "digest"
            ), is_revisit
    for archive in archives:
        if archive not in indexed_archives:
            yield from _scan_archive_entries(file, archive)


def _scan_archive_entries(file: pa.NativeFile, archive: ZipMember) -> Iterator[tuple]:
    offset = archive.start
    for raw_record in split_records(chunks(file, archive)):
        record = Record(raw_record)
        if record.kind in _CAPTURE_RECORD_TYPES:
            digest = record.headers.get("warc-payload-digest")
            yield offset, len(raw_record), record.url, digest, record.kind == "revisit"
        offset += len(raw_record)


def _lines(byte_chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in byte_chunks:
        *complete_lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from complete_lines
    yield partial_line


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for range_pairs in _batch_ranges(batches):
        records = dict(
            _fetch_records(
                {
                    byte_range
                    for pair in range_pairs
                    for byte_range in pair
                    if byte_range
                }
            )
        )
        rows = []
        for record_range, source_range in range_pairs:
            record = records[record_range]
            original = records.get(source_range)
            refers_to = (
                original.page_id if original and original is not record else None
            )
            payload_fields = (
                (original.payload, base32_sha1(original.payload))
                if original
                else (None, None)
            )
            headers = list(record.headers.items())
            rows.append(
                (
                    record.page_id,
                    record.url,
                    record.kind,
                    refers_to,
                    *payload_fields,
                    headers,
                )
            )
        yield tuples_to_columns(
            "page_id url record_type refers_to payload payload_digest headers", rows
        )


def _batch_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[_ByteRange, _ByteRange | None]]]:
    """Yield (record, payload source) range pairs in batches of about ``CHUNK_BYTES`` on disk."""
    range_pairs, batch_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        range_pairs.append(
            tuple(
                byte_range and tuple(byte_range.values()) for byte_range in row.values()
            )
        )
        batch_bytes += max(
            byte_range["length"] for byte_range in row.values() if byte_range
        )
        if batch_bytes >= CHUNK_BYTES:
            yield range_pairs
            range_pairs, batch_bytes = [], 0
    yield range_pairs


def _fetch_records(byte_ranges: set[_ByteRange]) -> Iterator[tuple[_ByteRange, Record]]:
    for uri, package_ranges in groupby(
        sorted(byte_ranges), lambda byte_range: byte_range[0]
    ):
        requests: list[list[_ByteRange]] = []
        for byte_range in package_ranges:
            if (
                not requests
                or byte_range[1] > sum(requests[-1][-1][1:]) + _MAX_COALESCE_GAP
            ):
                requests.append([])
            requests[-1].append(byte_range)
        with open_archive(uri) as file:
            for request in requests:
                start, end = request[0][1], max(
                    offset + length for _, offset, length in request
                )
                data = file.read_at(end - start, start)
                for byte_range in request:
                    yield byte_range, Record(
                        data[
                            byte_range[1]
                            - start : byte_range[1]
                            - start
                            + byte_range[2]
                        ]
                    )
