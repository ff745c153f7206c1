"""Test maximal repeat detection and removal against brute-force implementations."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tickwright.llm.queries import repeated_bytes
from tickwright.llm.repeats.intervals import RepeatGroups
from tickwright.llm.repeats.removal import remove_repeats, strip_repeated_spans
from tickwright.llm.repeats.suffixes import build_suffix_array


def brute_force_removal(texts, min_length):
    """Return each document's spans covered by previously seen windows, and its remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) not in seen:
                seen.add(window)
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + min_length)
            else:
                spans.append((start, start + min_length))
        bounds = [0, *sum(spans, ()), len(data)]
        results[doc_id] = spans, b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
    return results


def brute_force_groups(texts, min_length):
    """Return the length and occurrences of each maximal repeat (not extendable left or right)."""
    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                context = (
                    text[start - 1 : start] or doc_id,
                    text[end : end + 1] or doc_id,
                )
                occurrences[text[start:end]].append(((doc_id, start), *context))
    return sorted(
        (len(substring), [position for position, _, _ in matches])
        for substring, matches in occurrences.items()
        if all(len({match[side] for match in matches}) > 1 for side in (1, 2))
    )


def random_binary_texts(seed, n_texts):
    rng = random.Random(seed)
    return ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(n_texts)]


def assert_removal(spark, texts, min_length, **options):
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    actual = collect_by_id(
        remove_repeats(documents(spark, texts), min_length, **options)
    )
    assert {
        i: (row.spans, row.kept) for i, row in actual.items()
    } == brute_force_removal(texts, min_length)


def test_finds_all_maximal_repeats_and_occurrences(spark, tiny_batches):
    texts = [*random_binary_texts(1, 12), "a" * 30, "ab" * 15, *["the same text"] * 25]
    texts += [f"{n} holds the same text{n % 3}" for n in range(20)]
    groups = RepeatGroups(
        build_suffix_array(documents(spark, texts), 7, max_overlap=1000), 7
    )
    occurrences = defaultdict(list)
    for row in groups.occurrences().collect():
        occurrences[row.first_rank, row.length].append((row.doc_id, row.start))
    assert sorted(
        (key[1], sorted(positions)) for key, positions in occurrences.items()
    ) == brute_force_groups(texts, 7)
    for group in groups.groups().collect():
        positions = occurrences[group.first_rank, group.length]
        assert (group.n_occurrences, (group.doc_id, group.start)) == (
            len(positions),
            min(positions),
        )


@pytest.mark.parametrize("length, max_overlap", [(9, 32), (10, 3), (2, 1)])
def test_removes_dense_repeats(spark, tiny_batches, length, max_overlap):
    assert_removal(
        spark, random_binary_texts(length, 30), length, max_overlap=max_overlap
    )


def test_removes_repeats_from_prose_and_edge_case_texts(spark):
    passage = random_text(0, 40)
    base_words = random_text(1, 200).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 30_000,
        random_text(2, 20_000) * 2,
    ]
    texts += [
        f"{random_text(n, n)} {passage} {random_text(-n, 5)}" for n in range(3, 40)
    ]
    texts += [
        " ".join([*base_words[:n], "changed", *base_words[n + 1 :]])
        for n in range(0, 200, 2)
    ]
    unique = "".join(map(str, range(1000, 1100)))
    texts += [
        unique,
        f"x{unique[:99]}x",
        f"y{unique[200:300]}y",
        unique[:50],
        unique[50:120],
    ]
    assert_removal(spark, texts, 100)


def test_stripping_preserves_valid_utf8_and_columns(spark):
    passage = random_text(0, 30)
    # Both accented characters end in the same UTF-8 byte, so the repeat starts mid-character.
    docs = documents(spark, [f"é{passage}", f"own ũ{passage}", passage, None, ""])
    deduped_df = strip_repeated_spans(docs)
    assert deduped_df.columns == docs.columns
    texts = {i: row.text for i, row in collect_by_id(deduped_df).items()}
    assert texts == {0: f"é{passage}", 1: "own ", 3: None, 4: ""}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_repeats_match_brute_force(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_by_id(repeated_bytes(spark, sample))
    for doc_id, (spans, remaining_bytes) in brute_force_removal(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert actual[doc_id] == (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            digest,
        )
