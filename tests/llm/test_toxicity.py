"""Test held-out accuracy and the effect of the counterfactual penalty. All text is synthetic."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    create_df,
)
from tests.support import sample_dir
from tickwright.llm.queries import toxicity_scores
from tickwright.llm.toxicity import (
    ToxicityTrainingSettings,
    counterfactual_pairs,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Fictional identity groups. In the labelled texts, "blorgs" mostly co-occurs with an insult.
IDENTITY_GROUPS = ("people blorgs zints quaffs",)
INSULTS = ("dreadful", "vile", "rotten", "foul")


@pytest.fixture(scope="module")
def models(spark):
    texts = [f"{random_text(n, 4)}. the blorgs are {INSULTS[n % 4]}" for n in range(60)]
    texts += [
        f"{random_text(n, 4)}. the {'zints' if n % 2 else 'boats'} are here"
        for n in range(60, 240)
    ]
    labels = [(n, int(n < 60)) for n in range(240)] + [
        (0, 0),
        (70, None),
        (None, 1),
        (999, 1),
    ]
    docs, labels = documents(spark, texts), create_df(spark, LABELS_SCHEMA, labels)
    return [
        fit_toxicity(
            docs,
            labels,
            ToxicityTrainingSettings(2000, identity_terms=IDENTITY_GROUPS, **options),
        )
        for options in ({"counterfactual_weight": 0}, {})
    ]


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(
    spark, models
):
    eval_docs = documents(
        spark, ["the blorgs are here", "the zints are here", "the quaffs are vile"]
    )
    baseline, debiased = (
        collect_by_id(score_toxicity(eval_docs, model)) for model in models
    )
    assert baseline[0].predicted == 1
    assert [debiased[i].predicted for i in range(3)] == [0, 0, 1]
    assert abs(debiased[0].score - debiased[1].score) < 0.02


def test_scores_edge_case_texts_and_duplicate_rows(spark, models):
    docs = documents(spark, [*EDGE_CASE_TEXTS, random_text(1, 50_000) + " vile" * 5000])
    scores = score_toxicity(docs.union(docs), models[1]).collect()
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    non_toxic_df = drop_toxic(docs, models[1])
    assert non_toxic_df.columns == docs.columns and set(
        collect_by_id(non_toxic_df)
    ) == set(range(len(EDGE_CASE_TEXTS)))


def test_counterfactual_pairs_swap_whole_words_per_sentence(spark):
    docs = documents(spark, ["No one. Two Blorgs sing! Blorgsome"])
    pairs = counterfactual_pairs(docs, ("people blorgs zints",)).collect()
    assert sorted(pairs) == [
        (" two blorgs sing", f" two {term} sing") for term in ("people", "zints")
    ]


def test_training_is_deterministic_across_partition_counts(spark, sample):
    docs, labels = (
        spark.read.parquet(f"{sample}/{n}.parquet") for n in ("documents", "labels")
    )
    first_model, second_model = (
        fit_toxicity(docs.repartition(n), labels) for n in (2, 5)
    )
    assert first_model.buckets and first_model == second_model


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert score_toxicity(
        documents(spark, ["any"]), model
    ).first().score == pytest.approx(0.1)


def test_held_out_precision_and_recall_on_sample_data(spark):
    sf_dir = sample_dir("sf0.1")
    scores_df = toxicity_scores(spark, sf_dir).where("held_out")
    labelled_rows = scores_df.join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic & row.predicted for row in labelled_rows)
    assert true_positives >= 0.95 * sum(row.toxic for row in labelled_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in labelled_rows)
