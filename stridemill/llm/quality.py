"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Training rows are hash-partitioned into shards. Each shard is fitted independently on an executor,
and Spark averages the resulting sparse weights. Scoring is a sparse dot product during the scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from stridemill.llm import ragged
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.tables import text_or_empty
from stridemill.operators.joins import broadcast_if_small

ACCEPTANCE_THRESHOLD = 0.5

# Word shape replacements for runs of lowercase letters, uppercase letters and digits.
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
# Fibonacci hashing multiplier (the 64-bit golden ratio constant).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Feature extraction settings and FTRL hyperparameters.

    Training uses up to ``max_rows`` labelled documents, sampled with ``seed``, in shards of about
    ``shard_rows``. The per-feature learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``.
    """

    max_rows: int = 20_000
    shard_rows: int = 1000
    feature_bits: int = 20
    max_gram: int = 2
    n_epochs: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1
    seed: int = 42

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extract sparse features in CSR form: indices, values and row offsets.

        Features are n-grams of lowercased words and of word shapes, which generalise to unseen
        words. ``Hello,`` has the shape ``Aa,``, and a word that repeats the previous one gets a
        distinct shape. Values are the square root of the n-gram's relative frequency, to normalise
        for text length. Every text also has a bias feature and a log-scale length bucket feature.
        """
        words, offsets = ragged.split_words(texts)
        row_indices = ragged.offsets_to_row_indices(offsets)
        n_words = np.diff(offsets)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        is_repeat = (np.diff(word_ids, prepend=-1) == 0) & (
            np.diff(row_indices, prepend=-1) == 0
        )

        keys = []
        for tokens in (
            _hash_words(pc.utf8_lower(encoded.dictionary), seed=0)[word_ids],
            _hash_word_shapes(encoded.dictionary)[word_ids] + is_repeat,
        ):
            ngrams = tokens
            keys.append(self._keys(row_indices, ngrams))
            for shift in range(1, self.max_gram):
                ngrams = ngrams[:-1] * _HASH_MULTIPLIER + tokens[shift:]
                keys.append(
                    self._keys(row_indices[shift:], ngrams)[
                        row_indices[shift:] == row_indices[:-shift]
                    ]
                )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        values = np.sqrt(counts / n_words[keys >> self.feature_bits])
        starts = np.searchsorted(keys, np.arange(len(offsets)) << self.feature_bits)

        n_hashed = 1 << self.feature_bits
        extra_features = n_hashed + np.stack(
            [np.zeros_like(n_words), 1 + np.frexp(n_words)[1]], axis=1
        )
        insert_positions = np.repeat(starts[:-1], 2)
        return (
            np.insert(keys % n_hashed, insert_positions, extra_features.ravel()),
            np.insert(values, insert_positions, 1.0),
            starts + 2 * np.arange(len(starts)),
        )

    @property
    def n_features(self) -> int:
        """Total number of features: hashed n-grams, bias and length buckets."""
        return (1 << self.feature_bits) + 64

    def _keys(self, row_indices: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        features = (
            ngrams * _HASH_MULTIPLIER >> np.uint64(64 - self.feature_bits)
        ).astype(np.int64)
        return row_indices << self.feature_bits | features

    def fit(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Run ``n_epochs`` online passes over the texts in input order and return the weights."""
        examples = []
        for batch in ragged.iter_slices(texts):
            features, values, offsets = self.features(texts[batch])
            splits = offsets[1:-1]
            examples += zip(
                np.split(features, splits), np.split(values, splits), strict=True
            )

        linear_terms, sq_grad_sums = np.zeros((2, self.n_features))
        for _ in range(self.n_epochs):
            for (features, values), label in zip(examples, labels, strict=True):
                linear_term = linear_terms[features]
                sq_grad_sum = sq_grad_sums[features]
                weights = self._leader(linear_term, sq_grad_sum)
                gradient = (_sigmoid(weights @ values) - label) * values
                sq_grad_sums[features] = new_sq_grad_sum = sq_grad_sum + gradient**2
                sigma = (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum)) / self.alpha
                linear_terms[features] = linear_term + gradient - sigma * weights
        return self._leader(linear_terms, sq_grad_sums)

    def _leader(self, linear_terms: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Solve for the weights that minimise cumulative linearised loss plus regularisation."""
        thresholded = np.clip(linear_terms, -self.l1, self.l1) - linear_terms
        return thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


def _hash_words(words: pa.Array, seed: int) -> np.ndarray:
    # Unlike to_pylist, to_numpy avoids creating an Arrow scalar per word.
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(words)
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape, deduplicating after every rule to avoid repeated work."""
    # Lowercase ASCII words always have the shape "a", so mask them as null to skip the regex.
    is_ascii_lower = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
    shapes = pc.if_else(is_ascii_lower, None, words)
    shape_ids = np.arange(len(words))
    for pattern, replacement in _WORD_SHAPE_RULES:
        replaced = pc.replace_substring_regex(shapes, pattern, replacement)
        encoded = replaced.fill_null("a").dictionary_encode()
        shapes = encoded.dictionary
        shape_ids = encoded.indices.to_numpy()[shape_ids]
    return _hash_words(shapes, seed=1)[shape_ids]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class QualityModel:
    """Sparse model of nonzero weights. ``feature_bits`` bounds its size regardless of the data."""

    training: TrainingConfig
    features: np.ndarray
    weights: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Predict the probability of label 1. Texts are never truncated; null scores as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            weights = np.bincount(self.features, self.weights, self.training.n_features)
            features, values, offsets = self.training.features(texts)
            return pa.array(
                _sigmoid(ragged.row_sums(weights[features] * values, offsets))
            )

        return ragged.make_batched_text_udf(score_batch, "double")(
            text_or_empty(column)
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to rows that score at least ``ACCEPTANCE_THRESHOLD``, preserving all columns.

        The score depends only on ``text``, so duplicate rows are kept or dropped together. Empty
        input produces empty output.
        """
        return docs.filter(self.score() >= ACCEPTANCE_THRESHOLD)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig | None = None
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    Labels other than 0 and 1, null ids and unmatched labels are skipped, and null text is treated
    as empty. Rows are deduplicated; a document with both labels yields one example per label. Other
    columns are ignored. With no training examples, every text scores 0.5. The model is independent
    of input partitioning and row order.
    """
    config = config or TrainingConfig()
    sample_hash = xxhash64(lit(config.seed), "doc_id")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("order", "text", "quality")]
        )
        weights = config.fit(
            shard["text"].combine_chunks(), shard["quality"].to_numpy()
        )
        features = np.flatnonzero(weights)
        return pa.table({"feature": features, "weight": weights[features]})

    with CheckpointManager() as checkpoints:
        sample, n_rows = checkpoints.counted(
            valid_labels.orderBy(sample_hash, "quality").limit(config.max_rows)
        )
        n_shards = max(1, math.ceil(n_rows / config.shard_rows))
        # Sum as decimals so the result does not depend on aggregation order.
        mean_weight = (
            F.sum(col("weight").cast("decimal(18, 9)")).cast("double") / n_shards
        )
        weights = (
            docs.select("doc_id", "text")
            .join(broadcast_if_small(sample, n_rows), "doc_id")
            .select(
                xxhash64(sample_hash).alias("order"),
                text_or_empty().alias("text"),
                "quality",
            )
            .distinct()
            .withColumn("shard", pmod("order", lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature long, weight double")
            .groupBy("feature")
            .agg(mean_weight.alias("weight"))
            .toArrow()
        )
    return QualityModel(
        config, weights["feature"].to_numpy(), weights["weight"].to_numpy()
    )
