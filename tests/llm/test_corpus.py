"""Test document ID handling, array helpers and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import create_df
from tickwright.llm.arrays import SpanHashes, byte_hashes, rolling_hashes
from tickwright.llm.components import connected_components
from tickwright.llm.corpus import ensure_unique_ids, rebatch_by_key
from tickwright.llm.words import CharacterTable, Tokens, tokenize_on_whitespace


def test_resolves_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "c"),
        (None, "d"),
    ]
    docs = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "text AS version"
    )
    actual = ensure_unique_ids(docs).collect()
    assert sorted(row for row in actual if row.doc_id > 0) == [
        (1, "b", "b"),
        (2, None, None),
    ]
    assert sorted(row.text for row in actual if row.doc_id < 0) == ["c", "d"]


@given(st.text("ab", max_size=40), st.integers(1, 9))
def test_hashes_are_equal_iff_spans_are_equal(text, width):
    hashes = byte_hashes(np.frombuffer(text.encode(), np.uint8))
    starts = np.arange(max(len(text) - width + 1, 0))
    spans = [text[start : start + width] for start in starts]
    for actual in (
        rolling_hashes(hashes, width),
        SpanHashes(hashes)(starts, starts + width),
    ):
        assert (
            len(set(zip(spans, actual.tolist(), strict=True)))
            == len(set(spans))
            == len(set(actual))
        )


@given(st.lists(st.integers(0, 4)), st.integers(1, 5))
def test_rebatching_keeps_each_key_in_one_batch(raw_keys, batch_size):
    keys = sorted(raw_keys, key=raw_keys.index)
    batches = [
        pa.record_batch({"k": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["k"].to_pylist() for batch in rebatch_by_key(iter(batches), "k")]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c\xa0"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    expected = [
        [word.decode() for word in text.encode().lower().split()] for text in texts
    ]
    assert tokenize_on_whitespace(pa.array(texts)).to_pylist() == expected


def test_tokenizes_by_character_class():
    text = "“Zoë” pays $1,200.50, for 5kg: 日本"
    tokens = Tokens(["", text], CharacterTable())
    actual = [
        text[start : start + length]
        for start, length in zip(tokens.offsets, tokens.lengths)
    ]
    assert actual == ["Zoë", "pays", "$", "1,200.50", "for", "5", "kg", "日", "本"]
    assert tokens.counts.tolist() == [0, 9]


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 200))]
    edges += [(900, 900), (901, None), (903, 902), (902, 903)]
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    actual = connected_components(create_df(spark, "a long, b long", edges)).collect()
    assert sorted(actual) == sorted((expected | {903: 902}).items())
