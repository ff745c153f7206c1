"""Tokenization that deduplicates work using content-defined chunking.

A rolling hash selects chunk boundaries from the preceding bytes alone, so duplicated passages
produce identical chunks at any offset. Duplicate chunks are encoded once, and their token ids are
joined back to every document containing them. A boundary may split a token, so each one is
re-encoded in a window that expands until it matches the token ids on both sides.

The text is compressed and shuffled once. All other shuffles carry digests or shared token ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.arrays import byte_hashes, flatten_bytes, rolling_hashes
from tickwright.llm.bpe.codec import ID_BYTES, WHITE_SPACE, Codec, unpack_ids
from tickwright.llm.corpus import (
    Columns,
    ensure_unique_ids,
    map_batches,
    map_texts,
    checkpoint_and_cleanup,
    select_texts,
    tuples_to_columns,
)
from tickwright.operators.joins import look_up

CHUNK_BYTES = 512

_HASHED_BYTES = 16
_INITIAL_REPAIR_WINDOW = 24
_WORD_END = re.compile(f"[^{WHITE_SPACE}](?=[{WHITE_SPACE}])")
_HAS_WORD_END = re.compile(rb"\S\s").search


def encode_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = CHUNK_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id, ids, n_reused_chunks, n_repaired_joins``, and optionally ``decoded``.

    ``ids`` match the ``tokenizers`` output for the full text, without added special tokens, and are
    empty for null or empty text. ``n_repaired_joins`` counts the boundaries whose ids changed when
    re-encoded. Documents are identified as in ``corpus.ensure_unique_ids``. Other columns are
    ignored, and empty input produces empty output.
    """
    texts_df = select_texts(ensure_unique_ids(docs_df))
    get_codec = _broadcast_codec(docs_df.sparkSession, tokenizer_file)
    duplicates_df = checkpoint_and_cleanup(find_duplicate_chunks(texts_df, chunk_bytes))
    # A non-nullable join key lets both joins below reuse the same shuffle of the text.
    compressed_df = map_texts(texts_df, _compress, "doc_id long not null, text binary")

    def encode_chunks(batch: pa.RecordBatch) -> Columns:
        encode = get_codec().encode
        compress = zstandard.ZstdCompressor(1).compress
        records = []
        for text, chunks in zip(_decompress(batch), batch["chunks"].to_pylist()):
            for chunk in chunks:
                ids = encode(text[chunk["start"] : chunk["end"]].decode())
                records.append((chunk["digest"], compress(ids)))
        return tuples_to_columns("digest ids", records)

    def assemble_documents(batch: pa.RecordBatch) -> Columns:
        chunks = [doc_chunks or [] for doc_chunks in batch["chunks"].to_pylist()]
        encode = get_codec().encode
        decompress = zstandard.ZstdDecompressor().decompress
        merged = [
            merge_encoded_segments(
                text.decode(),
                _encode_segments(text, reused_chunks, encode, decompress),
                encode,
            )
            for text, reused_chunks in zip(_decompress(batch), chunks)
        ]
        ids = unpack_ids([ids for ids, _ in merged])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "n_reused_chunks": [len(doc_chunks) for doc_chunks in chunks],
            "n_repaired_joins": [n_repaired for _, n_repaired in merged],
            "decoded": get_codec().decode(ids) if decoded else None,
        }

    to_encode_df = compressed_df.join(
        _group_by_document(duplicates_df.where("is_first"), "digest"), "doc_id"
    )
    encoded_df = map_texts(to_encode_df, encode_chunks, "digest binary, ids binary")
    to_reuse_df = _group_by_document(
        look_up(duplicates_df, encoded_df, ["digest"]), "ids"
    )
    schema = "doc_id long, ids array<int>, n_reused_chunks int, n_repaired_joins int"
    schema += ", decoded string" if decoded else ""
    return map_texts(
        compressed_df.join(to_reuse_df, "doc_id", "left"), assemble_documents, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, decoded``, keeping special tokens.

    A null list is treated as empty. Null, negative and unknown ids are skipped.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "decoded": get_codec().decode(batch["ids"]),
            }

    ids_df = encoded_df.selectExpr(
        "doc_id", "filter(coalesce(ids, array()), id -> id >= 0) AS ids"
    )
    return map_batches(ids_df, decode, "doc_id long, decoded string")


def find_duplicate_chunks(
    texts_df: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id, start, end, digest, is_first`` for each occurrence of a duplicate chunk."""
    if chunk_bytes < 2:
        raise ValueError("chunk_bytes must be at least 2")
    schema = "doc_id long, start int, end int, digest binary"
    chunks_df = checkpoint_and_cleanup(
        map_texts(
            texts_df, lambda batch: _split_into_chunks(batch, chunk_bytes), schema
        )
    )
    counts_df = chunks_df.groupBy("digest").agg(
        F.count("*").alias("n_places"),
        F.min(F.struct("doc_id", "start")).alias("first"),
    )
    duplicates_df = look_up(chunks_df, counts_df.where("n_places > 1"), ["digest"])
    return duplicates_df.selectExpr(
        *chunks_df.columns, "first = struct(doc_id, start) AS is_first"
    )


def merge_encoded_segments(
    text: str, segments: Iterable[tuple[int, bytes]], encode: Callable[[str], bytes]
) -> tuple[bytes, int]:
    """Merge ``(length, ids)`` segments; return the ids of ``text`` and the boundary repair count."""
    ids, boundary, n_repaired = bytearray(), 0, 0
    for length, segment in segments:
        if boundary:
            n_repaired += _append_segment(
                ids, segment, text, boundary, boundary + length, encode
            )
        else:
            ids += segment
        boundary += length
    return bytes(ids), n_repaired


def _append_segment(
    ids: bytearray,
    segment: bytes,
    text: str,
    boundary: int,
    end: int,
    encode: Callable[[str], bytes],
) -> bool:
    """Extend ``ids`` from ``text[:boundary]`` to ``text[:end]``; return whether any were repaired."""
    radius = _INITIAL_REPAIR_WINDOW
    while True:
        before = (
            _WORD_END.search(text, boundary - radius, boundary)
            if radius < boundary
            else None
        )
        after = _WORD_END.search(text, boundary + radius // 2, end)
        if before or radius >= boundary:
            low = before.end() if before else 0
            high = after.end() if after else end
            left = encode(text[low:boundary])
            right = encode(text[boundary:high])
            window = encode(text[low:high])
            matches_left = (
                ids.endswith(left) and left and window.startswith(left[:ID_BYTES])
            )
            matches_right = (
                segment.startswith(right)
                and right
                and window.endswith(right[-ID_BYTES:])
            )
            if (matches_left or low == 0) and (matches_right or high == end):
                ids[len(ids) - len(left) :] = window + segment[len(right) :]
                return window != left + right
        radius *= 2


def _encode_segments(
    text: bytes,
    reused_chunks: list[dict],
    encode: Callable[[str], bytes],
    decompress: Callable,
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(length, ids)`` for the pre-encoded chunks, encoding each gap as a single segment."""
    offset = 0
    for chunk in [*reused_chunks, None]:
        if gap := text[offset : chunk["start"] if chunk else len(text)].decode():
            yield len(gap), encode(gap)
        if chunk:
            offset = chunk["end"]
            yield len(text[chunk["start"] : offset].decode()), decompress(chunk["ids"])


def _split_into_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    hashes = rolling_hashes(byte_hashes(data), _HASHED_BYTES)[:-1]
    boundaries = (
        np.flatnonzero(hashes < np.uint64((1 << 64) // chunk_bytes)) + _HASHED_BYTES
    )
    is_char_start = data[boundaries] & 0xC0 != 0x80
    boundaries = np.union1d(boundaries[is_char_start], offsets)
    boundaries = np.union1d(
        boundaries[1:][np.diff(boundaries) >= 2 * _HASHED_BYTES], offsets
    )
    view = memoryview(data)
    chunks = [
        view[start:end]
        for start, end in zip(boundaries.tolist(), boundaries[1:].tolist())
    ]
    # Skip chunks within a single word, since boundary repair would re-encode them entirely.
    candidates = np.flatnonzero([_HAS_WORD_END(chunk) is not None for chunk in chunks])
    row_indices = np.searchsorted(offsets, boundaries[candidates], "right") - 1
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "start": boundaries[candidates] - offsets[row_indices],
        "end": boundaries[candidates + 1] - offsets[row_indices],
        "digest": [xxhash.xxh3_128_digest(chunks[i]) for i in candidates.tolist()],
    }


def _group_by_document(chunks_df: DataFrame, payload_col: str) -> DataFrame:
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "end", payload_col)))
    return chunks_df.groupBy("doc_id").agg(sorted_chunks.alias("chunks"))


def _compress(batch: pa.RecordBatch) -> Columns:
    compress = zstandard.ZstdCompressor(1).compress
    contents = batch["text"].cast(pa.large_binary()).to_pylist()
    return {"doc_id": batch["doc_id"], "text": [compress(text) for text in contents]}


def _decompress(batch: pa.RecordBatch) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, batch["text"].to_pylist())


def _broadcast_codec(spark: SparkSession, tokenizer_file: str) -> Callable[[], Codec]:
    """Broadcast a tokenizer file. Each worker lazily builds a codec and caches it across tasks."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec
