"""Count text units, such as words, and sum per-unit values for each document.

The unit table grows with the corpus, so it stays distributed. A fixed number of the most frequent
units are broadcast and summed map-side. Only rare units go through the join, which keeps the
shuffle small and avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import lengths_to_offsets
from tickwright.llm.corpus import Columns, ensure_unique_ids, map_texts

Splitter = Callable[[pa.Array], pa.ListArray]

BROADCAST_UNITS = 400_000

_LONGEST_BROADCAST_UNIT = 64
_SLICE_BYTES = 4 << 20


def training_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return ``doc_id, text, training``. Null text becomes empty and a null flag becomes false."""
    return ensure_unique_ids(docs).select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )


def count_units(docs: DataFrame, tokenize: Splitter, unit_type: str) -> DataFrame:
    """Return ``unit, n_training, n_all``: each unit's count in training texts and in all texts."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        units = tokenize(batch["text"])
        encoded = units.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        held_out_codes = codes[
            np.repeat(~is_training, units.value_lengths().to_numpy())
        ]
        n_all = np.bincount(codes, minlength=vocab_size)
        n_training = n_all - np.bincount(held_out_codes, minlength=vocab_size)
        return {"unit": encoded.dictionary, "n_training": n_training, "n_all": n_all}

    schema = f"unit {unit_type}, n_training long, n_all long"
    counts = map_texts(
        docs.select("text", "training"), count_batch, schema, _SLICE_BYTES
    )
    return counts.groupBy("unit").agg(
        *(F.sum(c).alias(c) for c in ("n_training", "n_all"))
    )


def sum_unit_values(
    docs: DataFrame,
    tokenize: Splitter,
    unit_table: DataFrame,
    value_cols: Sequence[str],
    broadcast_units: int = BROADCAST_UNITS,
) -> DataFrame:
    """Return ``doc_id, n_units`` and the sum of each of ``value_cols`` over the document's units.

    ``unit_table`` must contain ``unit``, ``n_all`` and the value columns for every unit in
    ``docs``. Every text must have at least one unit. The sums do not depend on ``broadcast_units``.
    """
    is_frequent = _frequent_unit_filter(unit_table, broadcast_units)
    frequent_units = (
        unit_table.where(is_frequent).select("unit", *value_cols).toArrow().to_pandas()
    )
    # Workers cache broadcast variables across tasks, so this index's hash table is reused too.
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        frequent_units.set_index("unit")
    )

    def sum_frequent_units(batch: pa.RecordBatch) -> Columns:
        """Return one row of partial sums per document and one row per rare unit occurrence."""
        units = tokenize(batch["text"])
        lookup = broadcast_lookup.value
        lengths = units.value_lengths().to_numpy()
        flat_units = units.flatten()
        encoded = flat_units.dictionary_encode()
        lookup_idx = lookup.index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        lookup_idx = lookup_idx.take(encoded.indices.to_numpy())
        offsets = lengths_to_offsets(lengths)
        rare_idx = np.flatnonzero(lookup_idx < 0)
        doc_idx = np.searchsorted(offsets, rare_idx, "right") - 1
        columns = {
            "doc_id": pa.concat_arrays(
                [batch["doc_id"], batch["doc_id"].take(doc_idx)]
            ),
            "unit": pa.concat_arrays(
                [pa.nulls(len(lengths), flat_units.type), flat_units.take(rare_idx)]
            ),
            "n_units": np.pad(lengths, (0, len(rare_idx))),
        }
        for name in value_cols:
            values = np.append(lookup[name].to_numpy(), 0.0).take(lookup_idx)
            columns[f"part_{name}"] = np.pad(
                np.add.reduceat(values, offsets[:-1]), (0, len(rare_idx))
            )
        return columns

    schema = f"doc_id long, unit {unit_table.schema['unit'].dataType.simpleString()}, n_units long"
    schema += "".join(f", part_{name} double" for name in value_cols)
    partial_sums = map_texts(
        docs.select("doc_id", "text"), sum_frequent_units, schema, _SLICE_BYTES
    )
    # Salt null-unit rows with the document id so that null does not become a hot join key.
    partial_sums = partial_sums.withColumn(
        "salt", F.expr("if(unit IS NULL, doc_id, 0)")
    )
    rare_units = unit_table.where(~is_frequent).selectExpr(
        "unit", *value_cols, "least(n_all, 0) AS salt"
    )
    sum_exprs = [
        F.sum(F.coalesce(name, f"part_{name}")).alias(name) for name in value_cols
    ]
    joined = partial_sums.join(rare_units, ["unit", "salt"], "left")
    return joined.groupBy("doc_id").agg(F.sum("n_units").alias("n_units"), *sum_exprs)


def _frequent_unit_filter(unit_table: DataFrame, limit: int) -> Column:
    """Return a predicate that selects at most ``limit`` of the most frequent short units."""
    is_short = F.octet_length(F.col("unit").cast("string")) <= _LONGEST_BROADCAST_UNIT
    # Log-scale binning limits the collected histogram to 8 * 63 rows.
    frequency_bin = F.floor(8 * F.log2("n_all"))
    histogram = unit_table.where(is_short).groupBy(frequency_bin).count().collect()
    cumulative_count = 0
    for bin_idx, n_units in sorted(histogram, reverse=True):
        cumulative_count += n_units
        if cumulative_count > limit:
            return is_short & (frequency_bin > bin_idx)
    return is_short
