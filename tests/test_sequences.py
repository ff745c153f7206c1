"""Tests that sequence operators match a Python loop, with and without splitting keys into blocks."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_table, records
from tickwright.functions.sql import with_columns
from tickwright.operators.sequences import Sequences, max_discounted_block_rows

# Block sizes that split no keys, the long key, and also the long key's block summaries.
BLOCK_ROWS = (1_000, 40, 6)


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    long_series = [
        None if i < 3 or 20 <= i < 110 else rng.uniform(-5, 5) for i in range(150)
    ]
    return {"long": long_series, "short": [1.0, None, 2.0], "single": [4.0]}


@pytest.fixture(scope="module")
def rows(spark, values):
    input_rows = [
        dict(k=k, t=t, x=x) for k, xs in values.items() for t, x in enumerate(xs)
    ]
    random.Random(2).shuffle(input_rows)
    return spark.createDataFrame(pa.Table.from_pylist(input_rows))


@pytest.mark.parametrize("block_rows", BLOCK_ROWS)
def test_operators_match_python_reference(rows, values, block_rows):
    def add_lag_and_lead(df, window):
        return with_columns(
            df, back=f"lag(x, 9) OVER ({window})", on=f"lead(x, 7) OVER ({window})"
        )

    sequences = (
        Sequences.of(rows, ["k"], ["t"], block_rows=block_rows)
        .with_length("n")
        .with_neighbours(add_lag_and_lead, before=9, after=7)
        .with_last_known(known="x")
        .with_running_sums(total="coalesce(x, 0)")
        .with_discounted_sum("faded", "coalesce(x, 0)", 0.9)
    )
    expected = []
    for k, xs in values.items():
        forward_filled = list(accumulate(xs, lambda last, x: last if x is None else x))
        running_sums = list(accumulate(x or 0.0 for x in xs))
        discounted_sums = list(
            accumulate(xs, lambda acc, x: 0.9 * (acc + (x or 0)), initial=0.0)
        )
        lags, leads = [None] * 9 + xs, xs[7:] + [None] * 7
        expected += [
            dict(k=k, t=i, x=x, i=i, n=len(xs), back=lags[i], on=leads[i])
            | dict(
                known=forward_filled[i], total=running_sums[i], faded=discounted_sums[i]
            )
            for i, x in enumerate(xs)
        ]
    assert_same_table(sequences.rows("i"), pa.Table.from_pylist(expected))


@pytest.mark.parametrize("block_rows", BLOCK_ROWS)
def test_filter_recomputes_positions_and_lengths(rows, values, block_rows):
    filtered = Sequences.of(rows, ["k"], ["t"], block_rows=block_rows).where(
        "x IS NOT NULL"
    )
    expected = []
    for k, xs in values.items():
        non_null = [x for x in xs if x is not None]
        expected += [
            dict(k=k, x=x, i=i, n=len(non_null)) for i, x in enumerate(non_null)
        ]
    assert_same_table(
        filtered.with_length("n").rows("i").drop("t"), pa.Table.from_pylist(expected)
    )


def test_hot_key_with_identical_rows_is_split_into_blocks(spark):
    duplicates_df = spark.range(0, 900, numPartitions=3).selectExpr(
        "'k' AS k", "timestamp(NULL) AS t"
    )
    sequences = Sequences.of(duplicates_df, ["k"], ["t"], block_rows=100)
    with_block_sizes = sequences.with_neighbours(
        lambda df, window: with_columns(df, seen=f"count(*) OVER ({window})"), before=0
    )
    result = records(with_block_sizes.rows("i"), "i")
    assert [row["i"] for row in result] == list(range(900))
    assert max(row["seen"] for row in result) == 100


def test_discounted_sum_preserves_precision_at_max_block_size(spark):
    n = max_discounted_block_rows(0.99) + 500
    terms = np.where(np.arange(n) == 5, 1e30, 1e-20)
    df = spark.createDataFrame(pa.table(dict(k=[0] * n, t=range(n), x=terms)))
    sequences = Sequences.of(
        df, ["k"], ["t"], block_rows=max_discounted_block_rows(0.99)
    )
    result = sequences.with_discounted_sum("y", "x", 0.99).rows().toArrow().sort_by("t")
    expected = list(
        accumulate(terms[:-1], lambda acc, x: 0.99 * (acc + x), initial=0.0)
    )
    np.testing.assert_allclose(result["y"], expected, rtol=1e-10)


def test_discounted_sum_rejects_block_sizes_that_would_overflow(rows):
    with pytest.raises(ValueError, match="overflow"):
        Sequences.of(rows, ["k"], ["t"], may_be_hot=False).with_discounted_sum(
            "y", "x", 0.5
        )
