"""Test the context-tree and unigram language models against reference implementations."""

import math
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    load_sql,
    random_text,
)
from tickwright.llm.queries import language_model_scores
from tickwright.llm.scoring.context_tree import context_tree_scores
from tickwright.llm.scoring.unigram import unigram_scores

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(random_text(seed % 4, 12) for seed in range(6)),
    "Unseen wörds\xa0here",
]


def bit_contexts(text, depth):
    """Yield each bit's prefix within its byte, its context bytes (latest first), and its value."""
    data = b"\n" * depth + b" ".join((text or "").encode().lower().split()) + b"\n"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for n in range(8):
            yield bits[:n], data[position - depth : position][::-1], int(bits[n])


def log_weighted_probability(counts, level):
    """Compute the log weighted probability of a subtree's bits from the recursive definition."""
    zeros, ones = (
        sum(n for (_, bit), n in counts.items() if bit == value) for value in (0, 1)
    )
    node_log_prob = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
    )
    node_log_prob -= math.log(math.pi)
    children = defaultdict(dict)
    for (context, bit), n in counts.items():
        if level < len(context):
            children[context[level]][context, bit] = n
    if not children:
        return node_log_prob
    children_log_prob = sum(
        log_weighted_probability(child, level + 1) for child in children.values()
    )
    return (
        max(node_log_prob, children_log_prob)
        + math.log1p(math.exp(-abs(node_log_prob - children_log_prob)))
        - math.log(2)
    )


@pytest.mark.parametrize("depth, broadcast_units", [(4, 20), (2, 10**6)])
def test_code_lengths_match_weighted_probability_ratios(
    spark, tiny_batches, depth, broadcast_units
):
    trees = defaultdict(lambda: defaultdict(int))
    cache = {}
    for text in TEXTS[::2]:
        for prefix, context, bit in bit_contexts(text, depth):
            trees[prefix][context, bit] += 1

    def compute_code_length(prefix, context, bit):
        if (prefix, context, bit) not in cache:
            tree = dict(trees[prefix])
            updated_tree = tree | {(context, bit): tree.get((context, bit), 0) + 1}
            cache[prefix, context, bit] = log_weighted_probability(
                tree, 0
            ) - log_weighted_probability(updated_tree, 0)
        return cache[prefix, context, bit] / math.log(2)

    is_training = F.col("doc_id") % 2 == 0
    actual = collect_by_id(
        context_tree_scores(
            documents(spark, TEXTS), is_training, depth, broadcast_units
        )
    )
    for doc_id, text in enumerate(TEXTS):
        lengths = [
            compute_code_length(*bit_context)
            for bit_context in bit_contexts(text, depth)
        ]
        assert actual[doc_id].n_bytes == len(lengths) / 8
        assert actual[doc_id].bits == pytest.approx(sum(lengths), rel=1e-7)
        assert actual[doc_id].score == pytest.approx(
            -sum(lengths) * math.log10(2), rel=1e-7
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    actual = context_tree_scores(
        documents(spark, TEXTS), F.lit(None).cast("boolean")
    ).collect()
    assert [row.bits_per_byte for row in actual] == pytest.approx([8] * len(TEXTS))


@pytest.mark.parametrize("broadcast_units", [0, 5])
def test_unigram_scores_match_reference_sql(spark, broadcast_units):
    ids = range(len(TEXTS))
    table = pa.table(
        {"doc_id": ids, "text": TEXTS, "held_out": [i % 3 == 0 for i in ids]}
    )
    expected = (
        duckdb.connect().register("documents", table).sql(load_sql("unigram_scores"))
    )
    actual = collect_by_id(
        unigram_scores(
            documents(spark, TEXTS), F.col("doc_id") % 3 != 0, broadcast_units
        )
    )
    for row in expected.fetchall():
        assert tuple(actual[row[0]]) == pytest.approx(row)


@pytest.mark.parametrize("scores", [unigram_scores, context_tree_scores])
def test_empty_input_returns_no_rows(spark, scores):
    assert scores(documents(spark, []), F.lit(True)).collect() == []


def test_held_out_samples_have_low_bits_per_byte(spark, sample):
    held_out = language_model_scores(spark, sample).where("held_out").collect()
    assert sum(row.bits_per_byte for row in held_out) / len(held_out) < 3.5
