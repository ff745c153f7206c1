"""Find maximal repeats from the LCP intervals of a suffix array (Abouelhoda et al., 2004).

Suffixes that share a prefix form a longest common prefix (LCP) interval, and the nested intervals
form a tree. A single stack-based pass traverses that tree bottom-up. An interval's prefix cannot
be extended to the right. If it is also left-diverse (the bytes preceding its suffixes differ), it
is a maximal repeat, and the interval contains all of its occurrences.

Each batch of the array is scanned independently. An interval that contains the batch's first or
last suffix is open: it may cross the batch boundary, so the part within the batch is aggregated
into one weighted suffix. A second scan over these summaries completes the open intervals. No task
ever materializes all occurrences of a frequent repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import to_list_array
from tickwright.llm.corpus import (
    Columns,
    map_batches,
    checkpoint_and_cleanup,
    iter_tuples,
)
from tickwright.llm.repeats.suffixes import (
    LEFT_DIVERSE,
    MIN_LENGTH,
    SuffixArray,
    common_prefix_length,
)

_INPUT_COLUMNS = "suffix doc_id start before first_rank last_rank n_occurrences"
# A scan emits three row types: open intervals (``suffix`` is set), a batch's suffix array entries
# starting at ``first_rank``, without the suffix bytes (``entries`` is set), and repeats (neither).
_SCAN_SCHEMA = (
    "suffix binary, doc_id long, start int, before smallint, first_rank long, last_rank long, "
    "n_occurrences long, length int, later array<struct<doc_id: long, start: int>>, "
    "entries struct<doc_id: array<long>, start: array<int>, passage_start: array<int>>"
)
_ENTRY_FIELDS = ("doc_id", "start", "passage_start")
_PARTITION_SHIFT = 33
_RANKS_PER_BIN = 1024


class RepeatGroups:
    """Maximal repeats of at least ``min_length`` bytes in the output of ``build_suffix_array``."""

    def __init__(self, suffix_array: SuffixArray, min_length: int = MIN_LENGTH) -> None:
        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                leaves = _leaf_intervals(batch)
                leaves[0].is_open = leaves[-1].is_open = True
                yield from _intervals_to_batches(scan_lcp_intervals(leaves, min_length))
                yield _pack_entries(batch)

        def scan_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return _intervals_to_batches(
                scan_lcp_intervals(
                    chain.from_iterable(map(_leaf_intervals, batches)), min_length
                )
            )

        leaves = suffix_array.suffixes.selectExpr(
            "*", "rank AS first_rank", "rank AS last_rank"
        )
        batch_scan = checkpoint_and_cleanup(
            map_batches(leaves, scan_batches, _SCAN_SCHEMA)
        )
        summaries = batch_scan.where("suffix IS NOT NULL").select(
            *_INPUT_COLUMNS.split()
        )
        summaries = summaries.repartition(F.substring("suffix", 1, min_length))
        boundary_scan = map_batches(
            summaries.sortWithinPartitions("suffix"), scan_summaries, _SCAN_SCHEMA
        )
        self._scanned = batch_scan.union(boundary_scan).where("entries IS NULL")
        self._copies = suffix_array.copies
        zipped = F.arrays_zip(
            *(F.col("entries")[name].alias(name) for name in _ENTRY_FIELDS)
        )
        entries = batch_scan.select("first_rank", F.posexplode(zipped))
        self._suffixes = entries.selectExpr("first_rank + pos AS rank", "col.*")

    def groups(self) -> DataFrame:
        """Return ``first_rank, last_rank, length, n_occurrences`` and the first ``doc_id, start``.

        Each group is uniquely identified by ``(first_rank, length)``.
        """
        return self._scanned.where("suffix IS NULL").select(
            "first_rank", "last_rank", "length", "n_occurrences", "doc_id", "start"
        )

    def occurrences(self) -> DataFrame:
        """Return ``first_rank, length, doc_id, start`` for every occurrence of every group."""
        rank_to_position = self._positions()
        bounds = self.groups().select(
            "first_rank",
            "length",
            rank_to_position("first_rank").alias("low"),
            rank_to_position("last_rank").alias("high"),
        )
        # Split intervals into bins so that a long interval is spread across many tasks.
        bins = bounds.withColumn(
            "low", F.expr(f"explode(sequence(low, high, {_RANKS_PER_BIN}))")
        )
        members = bins.repartition("first_rank", "low").selectExpr(
            "first_rank",
            "length",
            f"explode(sequence(low, least(high, low + {_RANKS_PER_BIN - 1}))) AS position",
        )
        originals = self._suffixes.withColumn("position", rank_to_position("rank"))
        duplicates = originals.join(
            self._copies, ["doc_id", "passage_start"]
        ).selectExpr("position", "copy_doc_id", "copy_start + start - passage_start")
        locations = originals.select("position", "doc_id", "start").union(duplicates)
        return members.join(locations, "position").drop("position")

    def later_occurrences(self) -> DataFrame:
        """Return ``doc_id, start, length`` spans covering all but each group's first occurrence.

        Each suffix appears once, for the longest repeat of which it is not the first occurrence.
        Duplicate passages, which the array represents only as suffix weights, are returned whole.
        """
        copies = self._copies.select("copy_doc_id", "copy_start", "length")
        return self._scanned.selectExpr("inline(later)", "length").union(copies)

    def _positions(self) -> Callable[[str], Column]:
        """Return a function mapping a rank column to global positions, using partition sizes."""
        partition = F.shiftright("rank", _PARTITION_SHIFT)
        sizes = dict(self._suffixes.groupBy(partition).count().collect())
        counts = (
            sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
        )
        offsets = F.lit(list(accumulate(counts, initial=0))).cast("array<long>")

        def rank_to_position(rank_col: str) -> Column:
            partition_offset = F.get(
                offsets, F.shiftright(rank_col, _PARTITION_SHIFT).cast("int")
            )
            return partition_offset + F.col(rank_col) % (1 << _PARTITION_SHIFT)

        return rank_to_position


class LcpInterval:
    """An interval of suffixes that share the first ``length`` bytes of ``text``.

    ``first`` is the earliest ``(doc_id, start)`` in the interval, and ``later`` holds the earliest
    occurrence of every other child. An open interval aggregates only its closed children.
    """

    __slots__ = (
        "text",
        "length",
        "first",
        "before",
        "first_rank",
        "last_rank",
        "count",
        "later",
        "is_open",
    )

    def __init__(self, text: bytes, length: int) -> None:
        self.text = text
        self.length = length
        self.count = 0
        self.later = []
        self.is_open = False

    def add(
        self, first: tuple, before: int, first_rank: int, last_rank: int, count: int
    ) -> None:
        if self.count:
            self.later.append(max(first, self.first))
            first = min(first, self.first)
            before = before if before == self.before else LEFT_DIVERSE
            first_rank = min(first_rank, self.first_rank)
            last_rank = max(last_rank, self.last_rank)
        self.first, self.before = first, before
        self.first_rank, self.last_rank, self.count = (
            first_rank,
            last_rank,
            self.count + count,
        )

    def adopt(self, child: LcpInterval) -> None:
        if child.is_open:
            self.is_open = True
        else:
            self.add(
                child.first,
                child.before,
                child.first_rank,
                child.last_rank,
                child.count,
            )


def scan_lcp_intervals(
    leaves: Iterable[LcpInterval], min_length: int
) -> Iterator[LcpInterval]:
    """Scan sorted suffixes and yield the intervals that are left-diverse or still open."""
    stack: list[LcpInterval] = []
    for leaf, next_leaf in pairwise(chain(leaves, [None])):
        lcp_length = 0
        if next_leaf and next_leaf.text.startswith(leaf.text[:min_length]):
            lcp_length = common_prefix_length(leaf.text, next_leaf.text)
        if leaf.is_open:
            yield leaf
        if leaf.count > 1 and (not stack or stack[-1].length < leaf.length):
            stack.append(LcpInterval(leaf.text, leaf.length))
        child = leaf
        while stack and stack[-1].length > lcp_length:
            stack[-1].adopt(child)
            child = stack.pop()
            if child.count and (child.is_open or child.before == LEFT_DIVERSE):
                yield child
        if lcp_length:
            if not stack or stack[-1].length < lcp_length:
                stack.append(LcpInterval(leaf.text, lcp_length))
            stack[-1].adopt(child)


def _leaf_intervals(batch: pa.RecordBatch) -> list[LcpInterval]:
    leaves = []
    for text, doc_id, start, prev_byte, first_rank, last_rank, count in iter_tuples(
        batch, _INPUT_COLUMNS
    ):
        leaves.append(leaf := LcpInterval(text, len(text)))
        leaf.add((doc_id, start), prev_byte, first_rank, last_rank, count)
    return leaves


def _pack_entries(batch: pa.RecordBatch) -> Columns:
    field_arrays = [
        to_list_array([batch.num_rows], batch[name]) for name in _ENTRY_FIELDS
    ]
    null_row = dict.fromkeys([*_INPUT_COLUMNS.split(), "length", "later"], [None])
    return null_row | {
        "first_rank": batch["first_rank"][:1],
        "entries": pa.StructArray.from_arrays(field_arrays, _ENTRY_FIELDS),
    }


def _intervals_to_batches(intervals: Iterator[LcpInterval]) -> Iterator[Columns]:
    while batch := list(islice(intervals, 4096)):
        yield {
            "suffix": [
                interval.text[: interval.length] if interval.is_open else None
                for interval in batch
            ],
            "doc_id": [interval.first[0] for interval in batch],
            "start": [interval.first[1] for interval in batch],
            "before": [interval.before for interval in batch],
            "first_rank": [interval.first_rank for interval in batch],
            "last_rank": [interval.last_rank for interval in batch],
            "n_occurrences": [interval.count for interval in batch],
            "length": [interval.length for interval in batch],
            "later": [interval.later for interval in batch],
            "entries": [None] * len(batch),
        }
