"""A toxicity classifier with a counterfactual penalty on sensitivity to identity terms.

The model is a logistic regression on presence and density features of words and word prefixes. It
is trained on a bounded sample of the labelled texts, plus counterfactual pairs: each labelled
sentence containing an identity term is paired with a copy that uses another identity term, and one
that uses a neutral term. Each pair is added as the difference of its feature vectors, once per
label. For a logit difference ``d``, the two losses sum to ``log(2 + 2 cosh d)``, a smooth form of
counterfactual logit pairing (Garg et al., 2019). This lets Spark's built-in solver minimise the
penalised objective.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import to_list_array, value_counts
from tickwright.llm.corpus import (
    Columns,
    ensure_unique_ids,
    map_batches,
    map_texts,
    checkpoint_and_cleanup,
    slice_by_bytes,
    select_texts,
)
from tickwright.llm.words import CharacterTable, Tokens

THRESHOLD = 0.3

# Each line lists interchangeable terms. The first term on a line is the neutral replacement.
IDENTITY_TERMS = (
    "local atheist buddhist catholic christian hindu jewish mormon muslim protestant sikh",
    "people atheists buddhists catholics christians hindus jews mormons muslims protestants sikhs",
    "local african american arab asian black chinese european hispanic indian latino mexican white",
    "people africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
    "local bisexual gay heterosexual homosexual lesbian nonbinary queer straight trans transgender",
    "local autistic blind deaf disabled elderly female male",
    "person boy girl man woman",
    "people boys gays girls lesbians men women",
)

_BUCKET_BITS = 22
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# Density is measured per this many words. It is also added to each text's length for smoothing.
_DENSITY_WORDS = 100
# Value of the constant bias feature. It is large so regularisation barely affects the intercept.
_BIAS = 10.0
# Chi-squared critical value at p = 0.001.
_CHI2_CRITICAL_VALUE = 10.83
_ROWS_PER_TASK = 2500
_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training hyperparameters. At most ``max_rows`` labelled rows are sampled by id hash.

    Feature selection keeps the ``max_features`` most significant features that are more common in
    toxic texts. ``counterfactual_weight`` is the total weight of the counterfactual pairs relative
    to the total weight of the labelled rows.
    """

    max_rows: int = 30_000
    max_features: int = 512
    penalty: float = 3e-4
    counterfactual_weight: float = 2.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: feature hash buckets, their presence and density weights, and an intercept."""

    buckets: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the whole text's toxicity probability, using only the intercept if null or empty."""
        vectorizer = _FeatureVectorizer(self.buckets)
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.intercept)
            for row_slice in slice_by_bytes(texts):
                rows, columns, values = vectorizer.of(
                    texts[row_slice].fill_null("").to_pylist()
                )
                np.add.at(logits[row_slice], rows, weights[columns] * values)
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the score.
        return F.arrow_udf(score_batch, "double").asNondeterministic()(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit a classifier for ``labels.toxic`` (0 or 1) using only the labelled documents' text.

    Labels that are null, have a null id or match no document are ignored. Conflicting labels
    resolve to toxic. If a class is missing or no feature is significant, the model is
    intercept-only and predicts the smoothed toxic rate, which is 0.1 if there are no labels.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(F.col("toxic").cast("double")).alias("label"))
    texts = select_texts(ensure_unique_ids(docs))
    valid_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        settings.max_rows
    )
    n_partitions = math.ceil(settings.max_rows / _ROWS_PER_TASK)
    sample = checkpoint_and_cleanup(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .repartition(n_partitions)
    )

    n_rows, n_toxic = sample.selectExpr("count(*)", "count_if(label = 1)").first()
    buckets = _select_feature_buckets(sample, n_rows, n_toxic, settings.max_features)
    if not buckets:
        return ToxicityModel(
            (), (), math.log((n_toxic + 0.1) / (n_rows - n_toxic + 0.9))
        )
    vectorizer = _FeatureVectorizer(buckets)
    examples = _build_feature_vectors(
        sample.withColumn("other", F.lit("")), vectorizer, _BIAS
    )
    examples = examples.withColumn("weight", F.lit(1.0))
    pairs = checkpoint_and_cleanup(
        counterfactual_pairs(sample, settings.identity_terms)
    )
    pair_weight_ratio = (
        settings.counterfactual_weight if (n_pairs := pairs.count()) else 0.0
    )
    if pair_weight_ratio:
        labelled_pairs = pairs.withColumn(
            "label", F.explode(F.array(F.lit(0.0), F.lit(1.0)))
        )
        weight = F.lit(pair_weight_ratio * n_rows / (2 * n_pairs))
        examples = examples.union(
            _build_feature_vectors(labelled_pairs, vectorizer, 0.0).withColumn(
                "weight", weight
            )
        )
    # Spark's intercept would also apply to the pairs, so use the bias feature when there are any.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=settings.penalty / (1 + pair_weight_ratio),
        fitIntercept=not pair_weight_ratio,
        standardization=False,
        tol=1e-5,
    )
    # Sort the bounded sample in one partition: a fixed summation order makes the fit reproducible.
    sorted_examples = examples.repartition(1).sortWithinPartitions(
        "digest", "label", "weight"
    )
    model = estimator.fit(checkpoint_and_cleanup(sorted_examples))
    *weights, bias_weight = model.coefficients.toArray().tolist()
    return ToxicityModel(buckets, tuple(weights), model.intercept + bias_weight * _BIAS)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, predicting 1 if ``score >= threshold``.

    Rows with null or duplicate ids are scored as usual. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score(F.col("text")) < threshold)


def counterfactual_pairs(docs: DataFrame, identity_terms: Sequence[str]) -> DataFrame:
    """Return two ``text, other`` pairs for each sentence that contains an identity term.

    One pair substitutes other identity terms, and the other substitutes neutral terms.
    """
    substitutions = {
        term: line.split() for line in identity_terms for term in line.split()[1:]
    }
    word_pattern = re.compile(r"\w+")

    def swap_identity_terms(sentence: str, to_neutral: bool) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            neutral, *terms = substitutions.get(match[0], [match[0]])
            candidates = [term for term in terms if term != match[0]]
            return (
                neutral
                if to_neutral or not candidates
                else candidates[sentence_hash % len(candidates)]
            )

        return word_pattern.sub(replace_term, sentence)

    def build_pairs(batch: pa.RecordBatch) -> Columns:
        texts = (text.lower() for text in batch["text"].to_pylist())
        matching_texts = (
            text
            for text in texts
            if not substitutions.keys().isdisjoint(word_pattern.findall(text))
        )
        sentences = [
            sentence
            for text in matching_texts
            for sentence in _SENTENCE.findall(text)
            if not substitutions.keys().isdisjoint(word_pattern.findall(sentence))
        ]
        counterfactuals = [
            swap_identity_terms(sentence, to_neutral)
            for to_neutral in (False, True)
            for sentence in sentences
        ]
        return {"text": sentences * 2, "other": counterfactuals}

    return map_texts(docs.select("text"), build_pairs, "text string, other string")


class _FeatureVectorizer:
    """Converts texts to a sparse matrix with a presence and a density column for each bucket."""

    def __init__(self, buckets: Sequence[int]) -> None:
        self._buckets = buckets
        self._alphabet = CharacterTable()
        self.width = 2 * len(buckets)
        self._ranked = np.array(buckets, np.int64)
        self._is_kept = np.zeros(1 << _BUCKET_BITS, bool)
        self._is_kept[self._ranked] = True

    def __reduce__(self) -> tuple:
        return _FeatureVectorizer, (self._buckets,)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature matrix in COO format: row indices, column indices and values."""
        tokens = Tokens(texts, self._alphabet)
        rows, buckets = _hash_features(tokens)
        is_selected = self._is_kept.take(buckets)
        packed_keys, counts = value_counts(
            rows[is_selected] << _BUCKET_BITS | buckets[is_selected]
        )
        rows, buckets = np.divmod(packed_keys, 1 << _BUCKET_BITS)
        columns = 2 * np.searchsorted(self._ranked, buckets)
        density = np.log1p(
            4 * counts * _DENSITY_WORDS / (tokens.counts[rows] + _DENSITY_WORDS)
        )
        values = np.concatenate((np.full(len(rows), 0.5), density))
        return np.tile(rows, 2), np.concatenate((columns, columns + 1)), values


def _hash_features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every word and word prefix."""
    feature_groups = [
        (tokens.rows, tokens.hashes),
        *map(tokens.prefixes, _PREFIX_LENGTHS),
    ]
    rows, hashes = (np.concatenate(arrays) for arrays in zip(*feature_groups))
    return rows, (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _select_feature_buckets(
    sample: DataFrame, n_rows: int, n_toxic: int, limit: int
) -> tuple[int, ...]:
    """Return the buckets most associated with toxicity by a G-test, in ascending order."""
    if not 0 < n_toxic < n_rows:
        return ()
    char_table = CharacterTable()
    toxic_rate = n_toxic / n_rows

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        rows, buckets = _hash_features(Tokens(batch["text"].to_pylist(), char_table))
        buckets, rows = np.divmod(value_counts(buckets << 32 | rows)[0], 1 << 32)
        unique_buckets, n_texts = value_counts(buckets)
        toxic_counts = np.add.reduceat(
            batch["label"].to_numpy()[rows], np.cumsum(n_texts) - n_texts
        )
        return {"bucket": unique_buckets, "n": n_texts, "toxic": toxic_counts}

    def compute_g_statistic(toxic: Column, n: Column) -> Column:
        cells = ((toxic, n * toxic_rate), (n - toxic, n * (1 - toxic_rate)))
        return sum(
            F.when(observed > 0, 2 * observed * F.ln(observed / expected)).otherwise(0)
            for observed, expected in cells
        )

    counts = map_texts(
        sample, count_doc_frequencies, "bucket int, n int, toxic double", 1 << 20
    )
    counts = counts.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    toxic, n = F.col("toxic"), F.col("n")
    scored = counts.where(toxic > n * toxic_rate).withColumn(
        "evidence",
        compute_g_statistic(toxic, n)
        + compute_g_statistic(n_toxic - toxic, n_rows - n),
    )
    significant = scored.where(F.col("evidence") > _CHI2_CRITICAL_VALUE).orderBy(
        F.desc("evidence"), "bucket"
    )
    return tuple(sorted(row.bucket for row in significant.limit(limit).collect()))


def _build_feature_vectors(
    examples: DataFrame, vectorizer: _FeatureVectorizer, bias: float
) -> DataFrame:
    """Return ``label, digest, features`` for each example.

    The vector is the features of ``text`` minus those of ``other``, with ``bias`` appended.
    """
    n_features = vectorizer.width + 1

    def vectorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for input_batch in batches:
            for start in range(0, input_batch.num_rows, 256):
                batch = input_batch.slice(start, 256)
                matrix = np.zeros((batch.num_rows, n_features), np.float32)
                for name, sign in (("text", 1), ("other", -1)):
                    rows, columns, values = vectorizer.of(batch[name].to_pylist())
                    matrix[rows, columns] += sign * values
                matrix[:, -1] = bias
                dense = to_list_array(np.full(len(matrix), n_features), matrix.ravel())
                yield {"label": batch["label"], "dense": dense}

    dense_df = map_batches(
        examples, vectorize_batches, "label double, dense array<float>"
    )
    vector_col = array_to_vector("dense").alias(
        "dense", metadata={"ml_attr": {"num_attrs": n_features}}
    )
    assembler = VectorAssembler(inputCols=["dense"], outputCol="features")
    digest = F.xxhash64("dense").alias("digest")
    return assembler.transform(dense_df.select("label", digest, vector_col)).drop(
        "dense"
    )
