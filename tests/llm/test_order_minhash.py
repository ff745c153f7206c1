"""Test Order MinHash fingerprints against their definition, and their sensitivity to edits."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    create_df,
)
from tickwright.llm.arrays import splitmix64
from tickwright.llm.order_minhash import OrderMinHash, fingerprint_documents

SMALL_SKETCH = OrderMinHash(k=4, tuple_size=3, slots=8)


@settings(deadline=None)
@given(st.text("abé😀", max_size=60), st.integers(1, 30))
def test_fingerprint_matches_full_ranking_per_slot(text, n_repeats):
    kmer_hashes = SMALL_SKETCH.numbered_kmers(text * n_repeats)
    slots, arrival_times = SMALL_SKETCH.visits(kmer_hashes, SMALL_SKETCH.slots)
    expected = ""
    for slot in range(SMALL_SKETCH.slots):
        digest = np.zeros(1, np.uint64)
        for position in sorted(
            np.argsort(arrival_times[slots == slot], kind="stable")[
                : SMALL_SKETCH.tuple_size
            ]
        ):
            digest = splitmix64(digest ^ kmer_hashes[position])
        expected += f"{int(digest[0]) & 0xFFFF:04x}"
    assert SMALL_SKETCH.of_text(text * n_repeats) == expected


@given(st.text("ab", max_size=50), st.text("ab", max_size=50))
def test_numbered_kmers_intersect_like_multisets(left, right):
    def count_kmers(text):
        return Counter(
            f"___{text}___"[i : i + SMALL_SKETCH.k]
            for i in range(len(text) + SMALL_SKETCH.k - 1)
        )

    shared = np.intersect1d(
        SMALL_SKETCH.numbered_kmers(left), SMALL_SKETCH.numbered_kmers(right)
    )
    assert len(shared) == (count_kmers(left) & count_kmers(right)).total()


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    lines = [random_text(seed, 30) for seed in range(20)]
    text = " ".join(lines)
    variants = [
        text,
        text[:-200] + "x" * 200,
        text[:-1500] + "x" * 1500,
        random_text(99, 600),
    ]
    variants += [" ".join(random.Random(0).sample(lines, 20)), text * 4]
    df = create_df(spark, "n int, other string", enumerate(variants))
    sketch = OrderMinHash()
    similarity = sketch.likeness(F.lit(sketch.of_text(text)), F.col("print"))
    df = df.withColumn("print", sketch.fingerprint(F.col("other"))).select(
        "n", similarity
    )
    identical, small_edit, large_edit, unrelated, shuffled, repeated = (
        row[1] for row in sorted(df.collect())
    )
    assert 1 == identical > small_edit > large_edit > 0.1 > unrelated
    assert shuffled < 0.7 and repeated < 0.2


def test_every_row_gets_a_fingerprint(spark):
    actual = collect_by_id(
        fingerprint_documents(
            documents(spark, [*EDGE_CASE_TEXTS, "x", random_text(0, 100_000)])
        )
    )
    fingerprints = [actual[i].fingerprint for i in sorted(actual)]
    assert fingerprints[0] == fingerprints[1] and fingerprints[3] == fingerprints[-2]
    assert len(set(fingerprints)) == len(fingerprints) - 2 and {
        len(fp) for fp in fingerprints
    } == {512}
    assert fingerprint_documents(documents(spark, [])).collect() == []
