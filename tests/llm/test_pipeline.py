"""Test the five-stage pipeline end to end on a synthetic corpus with one case per stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    create_df,
)
from tickwright.llm.queries import word_tokenizer


def run(spark, data_dir, docs, labels, benchmark_items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_produces_expected_output(spark, tmp_path):
    passage = random_text(-1, 60)
    benchmark_item = random_text(-2, 20)
    texts = {n: random_text(100 + n, 60) + " vile" * 3 * (n < 15) for n in range(80)}
    texts |= {80: texts[20] + " more", 81: f"{random_text(1000, 90)} {passage}"}
    texts |= {
        82: f"{passage}\n{random_text(1001, 90)}",
        83: f"{random_text(1002, 50)} {benchmark_item}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS[:-1], 90))
    docs = documents(spark, texts).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs = docs.union(docs.where("doc_id = 30"))
    actual = collect_by_id(
        run(
            spark,
            tmp_path,
            docs,
            [(n, int(n < 15)) for n in range(3, 70)],
            [(1, benchmark_item)],
        )
    )

    remaining_ids = set(texts)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(15), [80], [], [83])
    ):
        stage_df, remaining_ids = spark.read.parquet(
            f"{tmp_path}/out/{name}"
        ), remaining_ids - set(dropped_ids)
        assert stage_df.dtypes == docs.dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
        assert stage_df.where("n_chars != length(text)").isEmpty()
    texts[82] = texts[82].removeprefix(passage)
    reference = Tokenizer.from_file(word_tokenizer())
    assert {i: row.ids for i, row in actual.items()} == {
        i: reference.encode(texts[i] or "", add_special_tokens=False).ids
        for i in remaining_ids
    }


@pytest.mark.parametrize(
    "rows, n_left", [([], 0), ([(None, "a"), (None, None), (1, "b"), (1, "c")], 3)]
)
def test_handles_empty_input_and_null_or_duplicate_ids(spark, tmp_path, rows, n_left):
    docs = create_df(spark, "doc_id long, text string", rows)
    assert len(collect_by_id(run(spark, tmp_path, docs, [], []))) == n_left
