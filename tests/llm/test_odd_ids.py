"""Test every document operator on rows with null and duplicate IDs."""

import pickle
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, random_text, create_df
from tickwright.llm.bpe.chunked import encode_documents
from tickwright.llm.decontamination import flag_contaminated
from tickwright.llm.near.clusters import near_duplicate_groups
from tickwright.llm.order_minhash import OrderMinHash, fingerprint_documents
from tickwright.llm.queries import word_tokenizer
from tickwright.llm.repeats.removal import remove_repeats
from tickwright.llm.scoring.context_tree import context_tree_scores
from tickwright.llm.scoring.unigram import unigram_scores
from tickwright.llm.toxicity import ToxicityModel, score_toxicity

TEXT = random_text(0, 40)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, "a"),
    (1, None),
    (None, TEXT),
    (None, TEXT),
    (None, None),
]


@pytest.fixture
def docs(spark):
    return create_df(spark, "doc_id long, text string", ROWS)


def against_itself(docs):
    return flag_contaminated(docs, docs.withColumnRenamed("doc_id", "item_id"))


@pytest.mark.parametrize(
    "operator, holds_for_the_first",
    [
        (
            lambda docs: encode_documents(docs, word_tokenizer()),
            lambda row: len(row.ids) > 40,
        ),
        (
            lambda docs: context_tree_scores(docs, F.lit(True)),
            lambda row: row[1] == len(TEXT.encode()) + 1,
        ),
        (
            lambda docs: unigram_scores(docs, F.lit(True)),
            lambda row: row.train_tokens == 83,
        ),
        (against_itself, lambda row: row.n_items == 2),
        (remove_repeats, lambda row: row.n_bytes and not row.kept),
        (near_duplicate_groups, lambda row: row.component_id < 0),
    ],
    ids=[
        "bpe",
        "context_tree",
        "unigram",
        "decontamination",
        "repeats",
        "near_duplicates",
    ],
)
def test_keyed_operators_resolve_null_and_duplicate_ids(
    docs, operator, holds_for_the_first
):
    actual = collect_by_id(operator(docs))
    assert [doc_id < 0 for doc_id in sorted(actual)] == [True, True, False]
    assert holds_for_the_first(actual[1])


def test_row_wise_operators_preserve_all_rows(docs):
    for result_df in (
        fingerprint_documents(docs),
        score_toxicity(docs, ToxicityModel((), (), 0.0)),
    ):
        assert [row.doc_id for row in result_df.collect()] == [
            doc_id for doc_id, _ in ROWS
        ]


def test_pickled_task_runs_without_importing_package():
    script = (
        "import pickle, sys; sys.modules['tickwright'] = None; "
        "pickle.dump(pickle.load(sys.stdin.buffer)('text'), sys.stdout.buffer)"
    )
    pickled_task = cloudpickle.dumps(OrderMinHash().of_text)
    output = subprocess.check_output([sys.executable, "-c", script], input=pickled_task)
    assert pickle.loads(output) == OrderMinHash().of_text("text")
