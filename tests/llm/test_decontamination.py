"""Test decontamination on verbatim, re-parameterised and near-miss synthetic benchmark items."""

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    create_df,
)
from tickwright.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    find_template_matches,
)
from tickwright.llm.queries import benchmark_contamination

QUESTION_TEMPLATE = (
    "{0} carries {3} {5} of flour to the mill, and {1} hands {2} another {4} {6} on the way. "
    "How much flour does {7} bring to {8} in the end?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", "Bo", "Ada", 12, 7, "kg", "kg", "Ada", "Bo"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "Ian", "Zoë", "3.5", "forty", "pounds", "pounds", "Zoë", "Ian"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "Ian", "Kim", 3, 4, "pounds", "miles", "Lee", "Max"
)
SHORT_QUESTION = "name the longest river of lemuria"


def items(
    spark,
    rows=(
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (5, "la la"),
    ),
):
    return create_df(spark, "item_id long, text string", rows)


def test_copies_and_consistent_variants_are_flagged(spark):
    contaminated = [
        ORIGINAL_QUESTION,
        CONSISTENT_VARIANT,
        ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        ORIGINAL_QUESTION.lower(),
        f"{SHORT_QUESTION.title()}?",
    ]
    clean = [
        INCONSISTENT_VARIANT,
        ORIGINAL_QUESTION[:45],
        "Ada Bo 12 kg Ada 7 kg Bo " * 9,
        "name the longest river of spain",
    ]
    texts = [
        f"{random_text(n, 30)} {text} {random_text(-n, 30_000 * (n == 1))}"
        for n, text in enumerate(contaminated)
    ]
    actual = collect_by_id(
        flag_contaminated(
            documents(spark, [*texts, *clean, *EDGE_CASE_TEXTS]), items(spark)
        )
    )
    assert [i for i in sorted(actual) if actual[i].contaminated] == list(
        range(len(contaminated))
    )
    assert len(actual) == len(contaminated) + len(clean) + len(EDGE_CASE_TEXTS)
    assert [actual[i].n_changed for i in range(4)] == [0, 9, 0, 0]
    assert [(actual[i].item_id, actual[i].n_items) for i in (0, 4)] == [(1, 1), (2, 1)]
    assert texts[1][actual[1].start : actual[1].end] == CONSISTENT_VARIANT.removesuffix(
        "?"
    )


def test_matches_documents_with_insertions_or_multiple_variants(spark):
    texts = [
        ORIGINAL_QUESTION.replace("on the way", "on the long and dusty way"),
        f"{CONSISTENT_VARIANT} {ORIGINAL_QUESTION}",
    ]
    actual = collect_by_id(
        find_template_matches(
            documents(spark, texts), items(spark, [(None, ORIGINAL_QUESTION)])
        )
    )
    assert [(actual[i].item_id, actual[i].coverage) for i in (0, 1)] == [
        (None, 1.0)
    ] * 2


def test_windows_do_not_span_documents(spark):
    split_docs = create_df(
        spark,
        "doc_id long, text string",
        [(1, SHORT_QUESTION[:16]), (2, SHORT_QUESTION[16:])],
    )
    assert find_template_matches(split_docs, items(spark)).collect() == []


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, [ORIGINAL_QUESTION])
    assert drop_contaminated(docs, items(spark, [])).collect() == docs.collect()
    assert flag_contaminated(documents(spark, []), items(spark)).collect() == []


def test_sample_contamination_matches_substring_search(spark, sample):
    benchmark = [
        row.text for row in spark.read.parquet(f"{sample}/benchmark.parquet").collect()
    ]
    docs = spark.read.parquet(f"{sample}/documents.parquet").collect()
    expected = {
        doc.doc_id for doc in docs if any(item in doc.text for item in benchmark)
    }
    flagged_df = benchmark_contamination(spark, sample).where("contaminated")
    assert expected and set(collect_by_id(flagged_df)) == expected
