"""Test chunked BPE encoding against whole-text encoding by the tokenizers library."""

import hashlib
import json
import os
from array import array
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    executed_plan,
    random_text,
    create_df,
)
from tickwright.llm.bpe.chunked import (
    decode_documents,
    encode_documents,
    merge_encoded_segments,
)
from tickwright.llm.bpe.codec import Codec
from tickwright.llm.queries import token_digests, word_tokenizer

EDGE_CASE_FRAGMENTS = [
    *"aBé ß\n\t.,'!9İΣ日😀\x00\x1c\x85\xa0",
    "e\N{COMBINING ACUTE ACCENT}",
    "'ll",
    "  ",
    "the",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|", "ing ", " word", "\N{IDEOGRAPHIC SPACE}"]


def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["words", "bytes", "unsplit", "prefixed"])
def definition(request):
    path = word_tokenizer() if request.param == "words" else byte_tokenizer()
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    overrides = {
        "unsplit": {"use_regex": False},
        "prefixed": {"add_prefix_space": True},
    }
    config["pre_tokenizer"] |= overrides.get(request.param, {})
    return Codec(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@settings(max_examples=300, deadline=None)
@given(
    parts=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=120),
    size=st.integers(1, 70),
)
def test_merge_repairs_arbitrary_chunk_boundaries(definition, parts, size):
    codec, reference = definition
    text = "".join(parts)
    chunks = [text[start : start + size] for start in range(0, len(text), size)]
    ids, _ = merge_encoded_segments(
        text, [(len(chunk), codec.encode(chunk)) for chunk in chunks], codec.encode
    )
    assert (
        array("i", ids).tolist() == reference.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("path", [word_tokenizer, byte_tokenizer])
def test_chunk_reuse_matches_whole_text_encoding(spark, path):
    shared = random_text(0, 300) + "".join(EDGE_CASE_FRAGMENTS * 3)
    texts = [
        *EDGE_CASE_TEXTS,
        shared,
        shared,
        "日本" * 3000,
        "日本" * 3000,
        random_text(1, 20_000),
    ]
    texts += [
        random_text(seed, 9 * seed) + shared + random_text(-seed, 20)
        for seed in range(2, 6)
    ]
    encoded_df = encode_documents(
        documents(spark, texts), path(), chunk_bytes=64, decoded=True
    )
    actual = collect_by_id(encoded_df)
    reference = Tokenizer.from_file(path())
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id].ids == ids
        assert actual[doc_id].decoded == reference.decode(
            ids, skip_special_tokens=False
        )
    assert actual[len(texts) - 1].n_reused_chunks > 10
    assert actual[len(texts) - 1].n_repaired_joins > 5


def test_documents_are_scanned_once(spark, sample):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(token_digests(spark, sample))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan") == 1


def test_decoding_skips_invalid_token_ids(spark):
    encoded_df = create_df(
        spark,
        "doc_id long, ids array<int>",
        [(1, None), (2, [320, None, -1, 10**6, 49407])],
    )
    actual = decode_documents(encoded_df, word_tokenizer()).collect()
    assert sorted(actual) == [(1, ""), (2, "a</w> <|endoftext|>")]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, []), word_tokenizer()).collect() == []


def test_sample_digests_match_reference_tokenizer(spark, sample):
    actual = collect_by_id(token_digests(spark, sample))
    reference = Tokenizer.from_file(word_tokenizer())
    for doc in spark.read.parquet(f"{sample}/documents.parquet").collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        outputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        digests = [hashlib.sha256(output.encode()).hexdigest() for output in outputs]
        assert actual[doc.doc_id][1:4] == (len(ids), *digests)
