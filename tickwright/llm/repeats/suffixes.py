"""Build a sparse suffix array containing every suffix at which a long maximal repeat starts.

A window is a substring of ``min_length`` bytes. Its anchor (minimizer) is the shorter substring
within it that has the smallest hash. Equal windows have the same anchor at the same offset (depth),
and adjacent windows usually share one. This prunes the search in three steps, none of which can
miss a repeat:

1. A window can only repeat if its anchor does. Runs of such windows form the candidate regions.
2. A maximal repeat starts where the text preceding its occurrences differs, so only branch points
   matter: anchors whose left context is not the same in every occurrence.
3. Sorting a branch point's reversed left contexts gives the depths at which they diverge. Suffixes
   start at the windows that contain the anchor at those depths and extend to the region's end.

Anchor hashes only select candidates; match lengths come from comparing bytes. Passages are
deduplicated by SHA-256 and weighted by count, so each duplicate adds one row and no suffixes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import (
    byte_hashes,
    change_mask,
    flatten_bytes,
    to_list_array,
    segment_ids,
    rolling_hashes,
    splitmix64,
)
from tickwright.llm.corpus import (
    Columns,
    ensure_unique_ids,
    map_batches,
    map_texts,
    checkpoint_and_cleanup,
    select_texts,
    tuples_to_columns,
    iter_tuples,
)
from tickwright.operators.joins import broadcast_if_small

MIN_LENGTH = 100
MAX_OVERLAP = 32

# Sentinel for the preceding byte when a suffix has none or a group has several distinct values.
LEFT_DIVERSE = -1

# Per-region array columns: each branch point's hash, first and last window, and region offset.
_BRANCH_POINT_FIELDS = ("key", "first", "last", "at")


class SuffixArray(NamedTuple):
    """The sorted suffixes of distinct passages, and the locations of duplicate passages.

    ``suffixes`` has ``suffix, doc_id, start, before, n_occurrences, passage_start, rank``.
    Positions are zero-based UTF-8 byte offsets of the first occurrence, and ``before`` is its
    preceding byte. ``rank`` is monotonically increasing and consecutive within a partition. It is
    only valid for a single pass, because each evaluation re-sorts the data. ``copies`` pairs a
    passage's ``doc_id, passage_start, length`` with each duplicate's ``copy_doc_id, copy_start``.
    """

    suffixes: DataFrame
    copies: DataFrame


def build_suffix_array(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_overlap: int = MAX_OVERLAP
) -> SuffixArray:
    """Sort the suffixes at which a maximal repeat of at least ``min_length`` bytes can start.

    A region is usually a single passage. In periodic text or among thousands of near-duplicates,
    however, nearly every byte starts a repeat. A region with more than ``max_overlap`` overlapping
    suffixes is split into passages that overlap by ``min_length - 1`` bytes and are treated as
    separate documents. Every window still lies within one passage, so a repeat that crosses a
    split point is found as overlapping segments.
    """
    if min_length < 1 or max_overlap < 1:
        raise ValueError("min_length and max_overlap must be positive")
    regions = checkpoint_and_cleanup(
        _find_candidate_regions(select_texts(ensure_unique_ids(docs)), min_length)
    )
    window_starts_expr = (
        "filter(transform(depths, depth -> at - depth), w -> w BETWEEN first AND last)"
    )
    starts = (
        regions.selectExpr(
            "doc_id", "start", f"inline(arrays_zip({', '.join(_BRANCH_POINT_FIELDS)}))"
        )
        .join(_divergence_depths(regions).hint("shuffle_hash"), "key")
        .selectExpr("doc_id", "start", f"{window_starts_expr} AS owned")
        .groupBy("doc_id", "start")
        .agg(F.sort_array(F.flatten(F.collect_list("owned"))).alias("starts"))
        .where("size(starts) > 0")
    )
    passages = map_texts(
        regions.drop(*_BRANCH_POINT_FIELDS).join(starts, ["doc_id", "start"]),
        lambda batch: _extract_passages(batch, min_length, max_overlap),
        "digest binary, doc_id long, passage_start int, text binary, "
        "at array<int>, before array<smallint>",
    )
    passages = checkpoint_and_cleanup(passages)
    return SuffixArray(_sorted_suffixes(passages), _copies(passages))


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def _find_candidate_regions(docs: DataFrame, min_length: int) -> DataFrame:
    """Find runs of windows with a repeated anchor, along with the branch points in each run."""
    schema = "doc_id long, first int, n_windows int, depth int, key long, context long"
    anchors = map_texts(docs, lambda batch: _find_anchors(batch, min_length), schema)
    is_branch_point = "min(context) != max(context) OR bool_or(first = 0)"
    anchor_stats = anchors.groupBy("key").agg(
        F.count("*").alias("n"), F.expr(is_branch_point).alias("is_fork")
    )
    repeated_anchors = checkpoint_and_cleanup(anchor_stats.where("n > 1").drop("n"))
    hit = F.expr("struct(first, n_windows, depth, if(is_fork, key, NULL) AS fork)")
    hits = anchors.join(repeated_anchors.hint("shuffle_hash"), "key").groupBy("doc_id")
    hits = hits.agg(F.collect_list(hit).alias("hits"))
    return map_texts(
        docs.join(hits, "doc_id"),
        lambda batch: _extract_regions(batch, min_length),
        "doc_id long, start int, before smallint, text binary, "
        "key array<long>, first array<int>, last array<int>, at array<int>",
    )


def _find_anchors(batch: pa.RecordBatch, min_length: int) -> Columns:
    """Return one row per run of consecutive windows that share an anchor.

    ``depth`` is the anchor's offset in the run's first window. ``context`` hashes the bytes from
    the one preceding that window up to the anchor.
    """
    data, offsets = flatten_bytes(batch["text"])
    anchor_length = max(1, min_length // 3)
    hashes = rolling_hashes(byte_hashes(data), anchor_length)
    n_candidates = min_length - anchor_length + 1
    minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_run_start = change_mask(minimizers)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(is_run_start)), offsets[row_ids + 1] - min_length + 1
    )
    starts, ends, row_ids = (
        values[starts < ends] for values in (starts, ends, row_ids)
    )
    anchor_offsets = (minimizers[starts] & np.uint64(0xFFFFFFFF)).view(np.int64)
    contexts = (anchor_offsets - starts).view(np.uint64)
    for step in range(-1, n_candidates, anchor_length):
        contexts = splitmix64(
            contexts ^ hashes[np.clip(starts + step, offsets[row_ids], anchor_offsets)]
        )
    return {
        "doc_id": batch["doc_id"].take(row_ids),
        "first": starts - offsets[row_ids],
        "n_windows": ends - starts,
        "depth": anchor_offsets - starts,
        "key": hashes[anchor_offsets].view(np.int64),
        "context": contexts.view(np.int64),
    }


def _extract_regions(batch: pa.RecordBatch, min_length: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    hits = batch["hits"].flatten()
    content = data.tobytes()
    row_ids = segment_ids(batch["hits"].value_lengths().to_numpy())
    hits = hits.take(np.lexsort((hits.field("first").to_numpy(), row_ids)))
    first_windows = offsets[row_ids] + hits.field("first").to_numpy()
    last_windows = first_windows + hits.field("n_windows").to_numpy() - 1
    is_region_start = change_mask(row_ids)
    is_region_start[1:] |= first_windows[1:] != last_windows[:-1] + 1
    region_ids = np.cumsum(is_region_start) - 1
    first_hits = np.flatnonzero(is_region_start)
    starts = first_windows[first_hits]
    ends = np.maximum.reduceat(last_windows, first_hits) + min_length

    branch_hits = np.flatnonzero(hits.field("fork").is_valid())
    anchor_offsets = (
        first_windows[branch_hits] + hits.field("depth").to_numpy()[branch_hits]
    )
    n_branch_points = np.bincount(region_ids[branch_hits], minlength=len(first_hits))
    region_offsets = starts[region_ids[branch_hits]]
    starts_in_doc = starts - offsets[row_ids[first_hits]]
    return {
        "doc_id": batch["doc_id"].take(row_ids[first_hits]),
        "start": starts_in_doc,
        "before": np.where(
            starts_in_doc > 0, data[starts - 1].astype(np.int16), LEFT_DIVERSE
        ),
        "text": [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ],
        "key": to_list_array(n_branch_points, hits.field("fork").take(branch_hits)),
        "first": to_list_array(
            n_branch_points, first_windows[branch_hits] - region_offsets
        ),
        "last": to_list_array(
            n_branch_points, last_windows[branch_hits] - region_offsets
        ),
        "at": to_list_array(n_branch_points, anchor_offsets - region_offsets),
    }


def _divergence_depths(regions: DataFrame) -> DataFrame:
    """Return ``key, depths``: the byte distances at which each anchor's left contexts diverge.

    A hot anchor's contexts can span many sorted batches. A second pass compares the first and last
    context of each batch to cover adjacent contexts across batch boundaries.
    """
    sort_cols = ("key", "context")
    schema = "key long, depth int, context binary"
    contexts = map_texts(
        regions, _left_contexts, "key long, context binary, opens boolean"
    )
    contexts = contexts.distinct().repartitionByRange(*sort_cols)
    batch_scan = checkpoint_and_cleanup(
        map_batches(
            contexts.sortWithinPartitions(*sort_cols), _compare_neighbours, schema
        )
    )
    boundaries = (
        batch_scan.where("depth IS NULL")
        .selectExpr(*sort_cols, "false AS opens")
        .repartition("key")
    )
    boundary_scan = map_batches(
        boundaries.sortWithinPartitions(*sort_cols), _compare_neighbours, schema
    )
    depths = batch_scan.union(boundary_scan).where("depth IS NOT NULL")
    return checkpoint_and_cleanup(
        depths.groupBy("key").agg(F.collect_set("depth").alias("depths"))
    )


def _left_contexts(regions: pa.RecordBatch) -> Columns:
    """Return each branch point's reversed left context, through the byte before its first window.

    ``opens`` is true if there is no such byte because the window is at the start of its document.
    """
    contexts = set()
    for text, prev_byte, keys, first_windows, anchor_offsets in iter_tuples(
        regions, "text before key first at"
    ):
        reversed_text = (
            text[::-1] if prev_byte == LEFT_DIVERSE else text[::-1] + bytes([prev_byte])
        )
        for key, first_window, anchor_offset in zip(
            keys.tolist(), first_windows.tolist(), anchor_offsets.tolist()
        ):
            context = reversed_text[
                len(text) - anchor_offset : len(text) - first_window + 1
            ]
            contexts.add((key, context, len(context) == anchor_offset - first_window))
    return tuples_to_columns("key context opens", list(contexts))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = list(iter_tuples(batch, "key context opens"))
        divergences = {
            (key, common_prefix_length(context, next_context), None)
            for (key, context, _), (next_key, next_context, _) in zip(rows, rows[1:])
            if key == next_key
        }
        divergences |= {
            (key, len(context), None)
            for key, context, is_doc_start in rows
            if is_doc_start
        }
        boundaries = {(key, None, context) for key, context, _ in (rows[0], rows[-1])}
        yield tuples_to_columns("key depth context", [*divergences, *boundaries])


def _extract_passages(
    batch: pa.RecordBatch, min_length: int, max_overlap: int
) -> Columns:
    rows = []
    for doc_id, region_start, prev_byte, text, starts in iter_tuples(
        batch, "doc_id start before text starts"
    ):
        groups = _group_starts_by_passage(
            text, starts.tolist(), min_length, max_overlap
        )
        ends = [group[0] + min_length - 1 for group in groups[1:]] + [len(text)]
        prev_byte = text[starts[0] - 1] if starts[0] else prev_byte
        for group, end in zip(groups, ends):
            passage = text[group[0] : end]
            digest = hashlib.sha256(
                prev_byte.to_bytes(2, signed=True) + passage
            ).digest()
            relative_starts = [start - group[0] for start in group]
            prev_bytes = [prev_byte, *(text[start - 1] for start in group[1:])]
            rows.append(
                (
                    digest,
                    doc_id,
                    region_start + group[0],
                    passage,
                    relative_starts,
                    prev_bytes,
                )
            )
            prev_byte = LEFT_DIVERSE
    return tuples_to_columns("digest doc_id passage_start text at before", rows)


def _group_starts_by_passage(
    text: bytes, starts: list[int], min_length: int, max_overlap: int
) -> list[list[int]]:
    """Group a region's suffix start offsets by passage.

    Uses content-defined chunking where possible, so duplicates are split at the same points.
    """
    if len(starts) <= max_overlap:
        return [starts]
    passages = [starts[:1]]
    for start in starts[1:]:
        is_split_point = zlib.crc32(text[start : start + min_length]) % max_overlap < 2
        if is_split_point or len(passages[-1]) == max_overlap:
            passages.append([])
        passages[-1].append(start)
    return passages


def _sorted_suffixes(passages: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "passage_start", "text", "at", "before")).alias(
        "earliest"
    )
    deduplicated = passages.groupBy("digest").agg(
        earliest, F.count("*").alias("n_occurrences")
    )
    starts = deduplicated.selectExpr(
        "*", "inline(arrays_zip(earliest.at, earliest.before))"
    )
    suffixes = starts.selectExpr(
        "substring(earliest.text, at + 1) AS suffix",
        "earliest.doc_id",
        "earliest.passage_start + at AS start",
        "before",
        "n_occurrences",
        "earliest.passage_start",
    )
    # A numeric key from the leading bytes preserves sort order and avoids most string comparisons.
    prefix_key = F.expr("bigint(conv(hex(rpad(suffix, 7)), 16, 10))")
    sort_cols = ("lead", "suffix", "doc_id", "start")
    sorted_df = suffixes.withColumn("lead", prefix_key).repartitionByRange(*sort_cols)
    sorted_df = sorted_df.sortWithinPartitions(*sort_cols).drop("lead")
    return sorted_df.withColumn("rank", F.monotonically_increasing_id())


def _copies(passages: DataFrame) -> DataFrame:
    locations = passages.selectExpr(
        "digest", "length(text) AS length", "struct(doc_id, passage_start) AS place"
    )
    originals = locations.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicate_groups = broadcast_if_small(
        checkpoint_and_cleanup(originals.where("n > 1"))
    )
    copies = locations.join(duplicate_groups, "digest").where("place != first")
    return copies.selectExpr(
        "first.*",
        "length",
        "place.doc_id AS copy_doc_id",
        "place.passage_start AS copy_start",
    )
