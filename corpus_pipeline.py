"""Five-stage pipeline from raw documents to token IDs. Each stage reads the previous stage's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages except the last preserve the columns of ``docs``. Documents with
null or empty text pass through as clean, null and duplicate IDs are resolved as in
``corpus.ensure_unique_ids``, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.bpe.chunked import encode_documents
from tickwright.llm.corpus import repartition_texts
from tickwright.llm.decontamination import drop_contaminated
from tickwright.llm.near.clusters import drop_near_duplicates
from tickwright.llm.queries import word_tokenizer
from tickwright.llm.repeats.removal import strip_repeated_spans
from tickwright.llm.toxicity import drop_toxic, fit_toxicity
from tickwright.session import resolve_output_dir
from tickwright.sources.tables import read_with_inferred_schema


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted toxic."""
    docs = repartition_texts(docs)
    return drop_toxic(
        docs, fit_toxicity(docs, read_with_inferred_schema(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(repartition_texts(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip spans of 100+ bytes seen earlier, drop documents this empties, and update lengths."""
    deduped_df = strip_repeated_spans(repartition_texts(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(
        repartition_texts(docs), read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and decoded text as ``doc_id, n_tokens, ids, decoded``."""
    encoded_df = encode_documents(
        repartition_texts(docs), word_tokenizer(), decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, writing each result to a new table in ``output_dir``."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{name}")
    return docs
