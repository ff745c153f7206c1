"""Table-level queries for each text operator, with large outputs replaced by digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.errors import TickwrightError
from tickwright.llm.bpe.chunked import encode_documents
from tickwright.llm.corpus import read_documents, repartition_texts
from tickwright.llm.decontamination import flag_contaminated
from tickwright.llm.near.clusters import near_duplicate_groups
from tickwright.llm.near.signatures import SimilaritySettings
from tickwright.llm.repeats.removal import remove_repeats
from tickwright.llm.scoring.context_tree import context_tree_scores
from tickwright.llm.scoring.unigram import unigram_scores
from tickwright.llm.toxicity import fit_toxicity, score_toxicity
from tickwright.llm.url_filter import extract_alias_links, filter_urls
from tickwright.llm.warc.reader import read_package_index, read_records
from tickwright.llm.warc.writer import write_packages
from tickwright.sources.local import records_to_df
from tickwright.sources.tables import read_with_inferred_schema

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def word_tokenizer(folder: str | None = None) -> str:
    """Return the path of the 49k word tokenizer in ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise TickwrightError(
            "name the folder of tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, "word_bpe_49k.json")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_documents(
        docs, word_tokenizer(tokenizer_dir), decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "n_reused_chunks",
        "n_repaired_joins",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and unigram models.

    Both models are trained on six of seven folds; the remaining fold is flagged ``held_out``.
    """
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(7)
    scores = unigram_scores(docs, ~held_out).join(
        context_tree_scores(docs, ~held_out), "doc_id"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_bytes",
            "bits_per_byte",
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark = read_with_inferred_schema(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through an alias."""
    pages = read_with_inferred_schema(spark, data_dir, "pages")
    rules = records_to_df(spark, URL_RULES, "verdict string, host string, path string")
    return filter_urls(pages, rules, extract_alias_links(pages)).drop("url")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ZIP packages, read them back and return each record's metadata."""
    pages = repartition_texts(
        read_with_inferred_schema(spark, data_dir, "pages"), "page_id"
    )
    return read_records(
        read_package_index(write_packages(pages, output_dir))
    ).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes and return per-document counts and a digest of the remainder."""
    return remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` 25% of labels."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(4)
    model = fit_toxicity(
        docs, read_with_inferred_schema(spark, data_dir, "labels").where(~held_out)
    )
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share at least 80% of their word bigrams."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilaritySettings(shingle_words=2)
    )


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
