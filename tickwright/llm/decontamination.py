"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Documents and items are tokenized, and each number, name and unit becomes a typed placeholder
(slot). Each token window is hashed both verbatim and as a template, and the two sides are joined
on the hash. Matching windows with the same document, item and relative offset form an alignment.
An alignment is accepted only if its slots are substituted consistently: values repeated in the
item are also repeated in the document, and distinct names stay distinct. This separates a
re-parameterised question from text that only shares its structure.

A fixed-size Bloom filter drops non-matching windows before the join. A larger benchmark raises
its false positive rate but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    splitmix64,
)
from tickwright.llm.corpus import (
    Columns,
    ensure_unique_ids,
    map_texts,
    checkpoint_and_cleanup,
    select_texts,
)
from tickwright.llm.words import DIGIT, SIGN, CharacterTable, Tokens, hash_words
from tickwright.operators.joins import broadcast_if_small

_LITERAL, _NUMBER, _NAME, _UNIT = range(4)

NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen half
"""
# Words treated as units when they follow a number. Their -s plurals also match.
UNIT_WORDS = """
mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches
ft foot feet yd yard mi mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre cup
pint quart gallon ms s sec second min minute h hr hour day week month year mph kph cent dollar euro
yen rupee usd eur gbp percent degree celsius fahrenheit kelvin watt volt joule calorie acre hectare
"""
# Common sentence-initial words, which are not treated as names even when capitalised.
OPENING_WORDS = """
a after all an and answer are as assume at before but by calculate can compute did do does during
each every explain find for from given he her his how i if in is it its let my no not now of on or
our question she since so solve suppose that the their then there these they this those to was we
were what when where which while who why will with you your
"""

_FILTER_BITS = 26
_WINDOW_SCHEMA = (
    "id long, position int, hash long, tokens array<long>, slots array<tinyint>, "
    "n_tokens int, start int, end int"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent alignments must cover at least ``min_tokens`` of the item's tokens, or a fraction
    ``min_share`` of them. Items shorter than ``window`` must match in full, and items shorter than
    ``min_item_tokens`` are ignored as inconclusive. A template window must contain at least
    ``min_literals`` literal tokens.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 5
    min_literals: int = 3
    min_consistency: float = 0.7


def find_template_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id, item_id, n_matched, coverage, n_changed, start, end`` for each match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``n_changed`` counts the slots whose
    value differs, and ``start`` and ``end`` delimit the matched span in code points. Null and empty
    texts never match. Duplicate items count once; distinct items with a shared or null ID are
    matched independently. Document IDs are resolved by ``corpus.ensure_unique_ids``, and other
    columns are ignored.
    """
    hasher = _WindowHasher(rules)
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    items = items.withColumn("id", F.xxhash64("item_id", "text"))
    item_windows = checkpoint_and_cleanup(
        map_texts(items.select("id", "text"), hasher.of_items, _WINDOW_SCHEMA)
    )
    widths = [
        width for (width,) in item_windows.select(F.size("tokens")).distinct().collect()
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )

    texts = select_texts(ensure_unique_ids(docs)).withColumnRenamed("doc_id", "id")
    doc_windows = map_texts(
        texts,
        lambda b: hasher.of_documents(b, widths, bloom_filter.value),
        _WINDOW_SCHEMA,
    )
    pairs = doc_windows.alias("d").join(
        broadcast_if_small(item_windows).alias("i"), "hash"
    )
    match_stats = (
        _consistent_alignments(pairs, rules.min_consistency)
        .selectExpr("doc_id", "id", "n_tokens", "start", "end", "inline(aligned)")
        .groupBy("doc_id", "id", "n_tokens")
        .agg(
            F.size(F.collect_set("place")).alias("n_matched"),
            F.size(F.collect_set(F.expr("if(asked != found, place, NULL)"))).alias(
                "n_changed"
            ),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .withColumn("coverage", F.col("n_matched") / F.col("n_tokens"))
    )
    is_match = (F.col("n_matched") >= rules.min_tokens) | (
        F.col("coverage") >= rules.min_share
    )
    matches = match_stats.where(is_match).join(items.drop("text"), "id")
    return matches.select(
        "doc_id", "item_id", "n_matched", "coverage", "n_changed", "start", "end"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` for every document, plus its best match, if any.

    The best match has the highest coverage, with ties broken by the smallest ``item_id``.
    """
    docs = ensure_unique_ids(docs)
    matches = find_template_matches(docs, benchmark, rules)
    match_columns = matches.columns[1:]
    per_document = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min(F.struct((-F.col("coverage")).alias("rank"), *match_columns)).alias(
            "best"
        ),
    )
    return (
        docs.select("doc_id")
        .join(per_document, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            *(f"best.{name}" for name in match_columns),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    docs = ensure_unique_ids(docs)
    flagged_ids = checkpoint_and_cleanup(
        find_template_matches(docs, benchmark, rules).select("doc_id").distinct()
    )
    return docs.join(broadcast_if_small(flagged_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


def _consistent_alignments(pairs: DataFrame, min_consistency: float) -> DataFrame:
    """Group joined windows into alignments by relative offset and keep the consistent ones.

    An alignment has at most one entry per item token.
    """
    entries_expr = """transform(i.tokens, (token, n) -> struct(
        i.position + n AS place, i.slots[n] AS slot, token AS asked, d.tokens[n] AS found))"""
    n_conflicts_expr = f"""size(filter(slots, one -> exists(slots, other -> one.slot = other.slot AND (
        one.asked = other.asked AND one.found != other.found
        OR one.slot = {_NAME} AND one.asked != other.asked AND one.found = other.found))))"""
    return (
        pairs.selectExpr(
            "d.id AS doc_id",
            "i.id",
            "i.n_tokens",
            "d.position - i.position AS shift",
            "d.start",
            "d.end",
            f"explode({entries_expr}) AS entry",
        )
        .groupBy("doc_id", "id", "n_tokens", "shift")
        .agg(
            F.collect_set("entry").alias("aligned"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .withColumn(
            "slots", F.expr(f"filter(aligned, entry -> entry.slot != {_LITERAL})")
        )
        .where(
            F.size("slots") - F.expr(n_conflicts_expr)
            >= min_consistency * F.size("slots")
        )
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each window hash sets two bits of one 64-bit word."""
    word_index = F.shiftrightunsigned("hash", 70 - _FILTER_BITS).alias("word")
    mask = "shiftleft(1L, int(hash >> 20 & 63)) | shiftleft(1L, int(hash >> 26 & 63))"
    word_masks = (
        windows.groupBy(word_index).agg(F.bit_or(F.expr(mask)).alias("mask")).toArrow()
    )
    bloom_filter = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return bloom_filter.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    masks = bloom_filter.take((hashes >> np.uint64(70 - _FILTER_BITS)).view(np.int64))
    indices = np.flatnonzero(masks)
    bit_a, bit_b = (
        hashes[indices] >> np.uint64(shift) & np.uint64(63) for shift in (20, 26)
    )
    return indices[
        (masks[indices] >> bit_a & masks[indices] >> bit_b & np.uint64(1)) == 1
    ]


class _WindowHasher:
    """Converts a batch of ``id, text`` rows into hashed token windows."""

    def __init__(self, rules: MatchRules) -> None:
        self._rules = rules
        self._alphabet = CharacterTable()
        self._numbers = hash_words(NUMBER_WORDS)
        self._openers = hash_words(OPENING_WORDS)
        self._units = hash_words(
            " ".join(f"{unit} {unit}s" for unit in UNIT_WORDS.split())
        )

    def of_items(self, batch: pa.RecordBatch) -> Columns:
        tokens, slots = self._read(batch)
        item_widths = np.minimum(tokens.counts, self._rules.window)[tokens.rows]
        item_widths[tokens.counts[tokens.rows] < self._rules.min_item_tokens] = 0
        windows = []
        for width in range(1, self._rules.window + 1):
            for hashes, is_valid in self._views(tokens, slots, width):
                starts = np.flatnonzero(
                    is_valid & (item_widths[: len(is_valid)] == width)
                )
                windows.append((width, starts, hashes[starts]))
        return self._columns(batch, tokens, slots, windows)

    def of_documents(
        self, batch: pa.RecordBatch, widths: Sequence[int], bloom_filter: np.ndarray
    ) -> Columns:
        tokens, slots = self._read(batch)
        windows = []
        for width in widths or [self._rules.window]:
            for hashes, is_valid in self._views(tokens, slots, width):
                starts = _probe_bloom_filter(hashes, bloom_filter)
                starts = starts[is_valid[starts]]
                windows.append((width, starts, hashes[starts]))
        return self._columns(batch, tokens, slots, windows)

    def _read(self, batch: pa.RecordBatch) -> tuple[Tokens, np.ndarray]:
        """Tokenize the batch and return the tokens with their slot types."""
        tokens = Tokens(batch["text"].to_pylist(), self._alphabet)
        slots = np.full(len(tokens.hashes), _LITERAL, np.int8)
        capitalised = np.flatnonzero(tokens.capitalised)
        slots[capitalised[~_isin_sorted(tokens.hashes[capitalised], self._openers)]] = (
            _NAME
        )
        is_number = (tokens.kinds == DIGIT) | _isin_sorted(tokens.hashes, self._numbers)
        slots[is_number] = _NUMBER
        after_number = np.flatnonzero(is_number[:-1] & (np.diff(tokens.rows) == 0)) + 1
        slots[after_number[_isin_sorted(tokens.hashes[after_number], self._units)]] = (
            _UNIT
        )
        slots[tokens.kinds == SIGN] = _UNIT
        return tokens, slots

    def _views(
        self, tokens: Tokens, slots: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window hashes and a validity mask, first for verbatim text, then for templates."""
        verbatim_hashes = rolling_hashes(tokens.hashes, width)
        in_same_row = tokens.rows[: len(verbatim_hashes)] == tokens.rows[width - 1 :]
        yield verbatim_hashes, in_same_row
        is_literal = slots == _LITERAL
        template = np.where(
            is_literal, tokens.hashes, splitmix64(np.arange(4)).take(slots)
        )
        prefix_sums = lengths_to_offsets(is_literal)
        n_literals = prefix_sums[width:] - prefix_sums[: len(verbatim_hashes)]
        is_valid_template = (n_literals >= self._rules.min_literals) & (
            n_literals < width
        )
        yield rolling_hashes(template, width), in_same_row & is_valid_template

    @staticmethod
    def _columns(
        batch: pa.RecordBatch, tokens: Tokens, slots: np.ndarray, windows: list[tuple]
    ) -> Columns:
        widths = np.concatenate(
            [np.full(len(starts), width) for width, starts, _ in windows]
        )
        starts, hashes = (
            np.concatenate([group[i] for group in windows]) for i in (1, 2)
        )
        rows = tokens.rows[starts]
        token_indices = concat_ranges(starts, widths)
        ends = starts + widths - 1
        return {
            "id": batch["id"].take(rows),
            "position": starts - tokens.first[rows],
            "hash": hashes.view(np.int64),
            "tokens": to_list_array(
                widths, tokens.hashes[token_indices].view(np.int64)
            ),
            "slots": to_list_array(widths, slots[token_indices]),
            "n_tokens": tokens.counts[rows],
            "start": tokens.offsets[starts],
            "end": tokens.offsets[ends] + tokens.lengths[ends],
        }


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )
