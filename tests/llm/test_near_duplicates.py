"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tickwright.llm.near.clusters import drop_near_duplicates, near_duplicate_groups
from tickwright.llm.near.signatures import SimilaritySettings
from tickwright.llm.queries import near_duplicates


def brute_force_groups(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    roots = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {i: (i, len(shingles[i]), roots[i], i == roots[i]) for i in shingles}


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("width, block_shingles", [(2, 2000), (5, 10**6)])
def test_clusters_borderline_transitive_and_edge_case_documents(
    spark, tiny_batches, width, block_shingles
):
    base_text = random_text(0, 120)
    chain_words = random_text(1, 400).split()
    texts = [apply_random_edits(base_text, seed, 1 + seed % 8) for seed in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text(2, 60)} {random_text(seed, seed % 25)}"
        for seed in range(100, 150)
    ]
    words = [f"w{n}" for n in range(200)]
    texts += [
        " ".join(words[a : b + width - 1])
        for a, b in ((0, 10), (0, 8), (50, 150), (50, 129))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one  ONE\n",
        random_text(3, 40_000),
        random_text(3, 39_000),
    ]
    texts = dict(zip(random.Random(1).sample(range(-999, 999), len(texts)), texts))
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilaritySettings(width), block_shingles
    )
    assert collect_by_id(groups_df) == brute_force_groups(texts, width)


def test_pruning_bounds_false_negative_rate_and_stops_early():
    settings = SimilaritySettings(miss_probability=0.02)
    rng = np.random.default_rng(0)
    min_matches = np.array(settings.fewest_matches())

    def simulate_pruning(match_rate):
        matches = rng.binomial(
            settings.batch_hashes, match_rate, (100_000, settings.batches)
        )
        return matches.cumsum(axis=1) < min_matches

    assert simulate_pruning(0.8).any(axis=1).mean() <= 0.01
    assert simulate_pruning(0.3)[:, 0].mean() > 0.99
    assert (1 - 0.8**settings.band_hashes) ** settings.bands <= 0.01


def test_keeps_one_document_per_cluster(spark):
    docs = documents(
        spark,
        [
            random_text(0, 200),
            None,
            apply_random_edits(random_text(0, 200), 1, 1),
            None,
            random_text(1, 9),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(collect_by_id(deduped_df)) == {
        0,
        1,
        3,
        4,
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(near_duplicates(spark, sample)) == brute_force_groups(texts, 2)
