"""Remove all but the first occurrence of each long repeated substring."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.corpus import ensure_unique_ids, checkpoint_and_cleanup
from tickwright.llm.repeats.intervals import RepeatGroups
from tickwright.llm.repeats.suffixes import MAX_OVERLAP, MIN_LENGTH, build_suffix_array


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_overlap: int = MAX_OVERLAP
) -> DataFrame:
    """Return ``doc_id, spans`` for documents with repeats, as merged ``[start, end)`` byte ranges.

    A byte is repeated if it lies in a substring of ``min_length`` bytes that also starts earlier
    in the same document or in one with a smaller ID. Occurrences may overlap but never cross a
    document boundary. The result does not depend on ``max_overlap``.
    """
    groups = RepeatGroups(build_suffix_array(docs, min_length, max_overlap), min_length)
    duplicates = groups.later_occurrences().selectExpr(
        "doc_id", "start", "start + length AS end"
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn(
            "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_overlap: int = MAX_OVERLAP
) -> DataFrame:
    """Return each document's ``doc_id, n_bytes``, removed ``spans`` and remaining ``kept`` bytes.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Among exact
    duplicates, the one with the smallest ID is retained. Documents are identified as in
    ``corpus.ensure_unique_ids``. Other columns are ignored, and empty input gives empty output.
    """
    return _with_spans(docs.select("doc_id", "text"), min_length, max_overlap).select(
        "doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "spans",
        _span_removal_udf(as_text=False)("row.text", "spans").alias("kept"),
    )


def strip_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns.

    Partial UTF-8 characters left at span boundaries are also removed. Documents that become empty
    are dropped. Documents without repeats are unchanged, even if their text is null or empty.
    """
    df = _with_spans(docs, min_length, MAX_OVERLAP)
    df = df.withColumn("kept", _span_removal_udf(as_text=True)("row.text", "spans"))
    df = df.where("kept != '' OR size(spans) = 0")
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    return df.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _with_spans(docs: DataFrame, min_length: int, max_overlap: int) -> DataFrame:
    docs = ensure_unique_ids(docs)
    spans = checkpoint_and_cleanup(find_repeated_spans(docs, min_length, max_overlap))
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _span_removal_udf(as_text: bool):
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        stripped_texts = []
        for text, doc_spans in zip(
            texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
        ):
            bounds = [
                0,
                *(span[field] for span in doc_spans for field in ("start", "end")),
                None,
            ]
            segments = [
                (text or b"")[start:end]
                for start, end in zip(bounds[::2], bounds[1::2])
            ]
            if as_text:
                stripped_texts.append(
                    "".join(segment.decode(errors="ignore") for segment in segments)
                )
            else:
                stripped_texts.append(b"".join(segments))
        return pa.array(stripped_texts, pa.string() if as_text else pa.binary())

    # Mark the UDF nondeterministic so Spark does not run it for both a filter and the projection.
    return F.arrow_udf(
        remove_spans, "string" if as_text else "binary"
    ).asNondeterministic()
