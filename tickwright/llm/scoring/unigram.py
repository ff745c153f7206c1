"""Unigram language model with add-one (Laplace) smoothing, a baseline for stronger models."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.corpus import checkpoint_and_cleanup
from tickwright.llm.scoring.units import (
    BROADCAST_UNITS,
    count_units,
    sum_unit_values,
    training_texts,
)


def unigram_scores(
    docs: DataFrame, training: Column, broadcast_units: int = BROADCAST_UNITS
) -> DataFrame:
    """Train a unigram model and return ``doc_id, n_tokens, n_known, train_tokens, base_score``.

    Tokens are a text's ASCII-lowercased words plus an end-of-text marker; null or empty text has
    only the marker. The score sums ``log10((c + 1) / (N + V + 1))`` over the tokens, where ``c`` is
    the token's count, ``N`` the total token count and ``V`` the vocabulary size, all taken from the
    rows matching ``training``. Documents are identified as in ``corpus.ensure_unique_ids``.
    """
    texts_df = training_texts(docs, training)
    counts = checkpoint_and_cleanup(count_units(texts_df, _tokens, "string"))
    totals = counts.selectExpr(
        "coalesce(sum(n_training), 0)", "count_if(n_training > 0)"
    )
    n_tokens, vocab_size = totals.first()
    token_scores = counts.withColumns(
        {
            "base_score": F.log10(
                (F.col("n_training") + 1) / F.lit(n_tokens + vocab_size + 1)
            ),
            "n_known": (F.col("n_training") > 0).cast("double"),
        }
    )
    return sum_unit_values(
        texts_df, _tokens, token_scores, ["n_known", "base_score"], broadcast_units
    ).select(
        "doc_id",
        F.col("n_units").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokens(texts: pa.Array) -> pa.ListArray:
    # Append a space so the split ends with an empty string, which serves as the end-of-text marker.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), " ", ""
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
