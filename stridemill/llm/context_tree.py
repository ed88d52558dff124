"""Byte-level context-tree weighting (CTW), computed from n-gram counts.

A byte is modelled as eight binary decisions. Each decision, given the preceding bits, has a tree of
contexts: the last 0, 1, ... ``depth`` bytes. Every node has a Krichevsky-Trofimov (KT) estimate of
the bits observed there, and its weighted probability is the mean of that estimate and the product
of its children's weighted probabilities. A bit's prediction mixes the estimates along its context
path, weighted by how well each fits the training texts.

The model depends only on counts, not on the order of the texts. An n-gram packs a byte and its
context into one integer, with the most recent context byte most significant and the predicted byte
least significant. A subtree is therefore a range of n-grams whose size is bounded by the alphabet,
regardless of corpus size. Executors compute the subtree weights from depth 2 down; the top two
levels have at most 65,536 n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from stridemill.llm import ragged

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
START, END = 0xFE, 0xFF

NGRAMS_PER_SHARD = 50_000

_TOP_LEVELS = 2
_EVIDENCE = [f"evidence_{bit}" for bit in range(8)]


class Mixture(NamedTuple):
    """Mixture terms for each n-gram, from a range of levels in one bit's context trees.

    The probability of the n-gram's bit is ``own + deferred * p``, where ``p`` is its probability
    under the deeper levels. ``evidence`` is the top node's log weighted probability, divided
    equally among that node's n-grams.
    """

    own: np.ndarray
    deferred: np.ndarray
    evidence: np.ndarray


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the packed n-gram for every byte and end marker, along with the texts' offsets."""
    data, offsets = ragged.to_byte_buffer(texts)
    symbols = np.insert(data, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    ngram_bytes = np.zeros((len(symbols), 8), np.uint8)
    ngram_bytes[:, 0] = symbols
    for lag in range(depth):
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = START
        ngram_bytes[:, depth - lag] = symbols
    return pa.array(ngram_bytes.view("<i8").ravel()), offsets


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[inverse]


def _log_kt_estimate(n_ones: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a bit sequence."""
    log_numerator = _log_gamma(n_ones + 0.5) + _log_gamma(n_bits - n_ones + 0.5)
    return log_numerator - _log_gamma(n_bits + 1) - math.log(math.pi)


def compute_mixtures(
    ngrams: np.ndarray,
    counts: np.ndarray,
    n_levels: int,
    evidence: np.ndarray | None = None,
) -> Iterator[Mixture]:
    """Yield one mixture per bit position, over the n-grams' deepest ``n_levels`` context levels.

    ``evidence`` comes from deeper levels, one row per bit. If omitted, the deepest nodes are leaves.
    """
    for bit in range(8):
        is_one = ngrams >> (7 - bit) & 1
        keys = ngrams >> (8 - bit)
        node_idx = np.arange(len(ngrams))
        n_bits, n_ones = counts, counts * is_one
        log_weighted = None if evidence is None else evidence[bit]
        partial_prob = np.zeros(len(ngrams))
        backoff_weight = np.ones(len(ngrams))
        for _ in range(n_levels):
            nodes, inverse = np.unique(keys, return_inverse=True)
            node_idx = inverse[node_idx]
            n_bits = np.bincount(inverse, n_bits)
            n_ones = np.bincount(inverse, n_ones)
            log_kt = _log_kt_estimate(n_ones, n_bits)
            if log_weighted is None:
                log_weighted, kt_weight = log_kt, 1.0
            else:
                log_sum = np.logaddexp(log_kt, np.bincount(inverse, log_weighted))
                log_weighted = log_sum - math.log(2)
                kt_weight = np.exp(log_kt - log_sum)[node_idx]
            n_matching = np.where(is_one, n_ones[node_idx], (n_bits - n_ones)[node_idx])
            partial_prob = (
                kt_weight * (n_matching + 0.5) / (n_bits[node_idx] + 1)
                + (1 - kt_weight) * partial_prob
            )
            backoff_weight = (1 - kt_weight) * backoff_weight
            # The parent key drops the oldest context byte, which is just above the bit prefix.
            keys = nodes >> (bit + 8) << bit | nodes & ((1 << bit) - 1)
        yield Mixture(
            partial_prob,
            backoff_weight,
            (log_weighted / np.bincount(node_idx))[node_idx],
        )


def score_ngrams(counts: DataFrame, n_ngrams: int, depth: int) -> DataFrame:
    """Fit on the ``n_train`` counts and return each n-gram's ``unit``, ``n_all`` and ``score``.

    The score is the log10 probability of the predicted byte given its context.
    """
    if not _TOP_LEVELS <= depth <= 6:
        raise ValueError(f"depth must be from {_TOP_LEVELS} to 6")
    n_deep_levels = depth + 1 - _TOP_LEVELS
    subtree_key = shiftright("unit", 8 * n_deep_levels)
    n_shards = max(1, math.ceil(n_ngrams / NGRAMS_PER_SHARD))
    shard_no = pmod(xxhash64(subtree_key), lit(n_shards))
    shards = counts.withColumn("shard_no", shard_no).groupBy("shard_no")

    def compute_subtree_mixtures(
        shard: pa.Table,
    ) -> tuple[np.ndarray, Iterator[Mixture]]:
        ngrams = shard["unit"].to_numpy()
        bigrams = ngrams >> (8 * depth) << 8 | ngrams & 0xFF
        return bigrams, compute_mixtures(
            ngrams, shard["n_train"].to_numpy(), n_deep_levels
        )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        bigrams, mixtures = compute_subtree_mixtures(shard)
        distinct, inverse = np.unique(bigrams, return_inverse=True)
        measures = [
            shard["n_train"].to_numpy(),
            *(mixture.evidence for mixture in mixtures),
        ]
        columns = [distinct, *(np.bincount(inverse, values) for values in measures)]
        return pa.table(columns, ["unit", "n_train", *_EVIDENCE])

    sum_cols = ["n_train", *_EVIDENCE]
    bigram_totals = (
        shards.applyInArrow(
            aggregate_shard,
            ", ".join(["unit long", *(f"{n} double" for n in sum_cols)]),
        )
        .groupBy("unit")
        .sum(*sum_cols)
        .toArrow()
        .sort_by("unit")
    )
    sorted_bigrams, bigram_counts, *evidence = (
        column.to_numpy() for column in bigram_totals.columns
    )
    top_mixtures = list(
        compute_mixtures(sorted_bigrams, bigram_counts, _TOP_LEVELS, np.array(evidence))
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        bigrams, mixtures = compute_subtree_mixtures(shard)
        bigram_idx = np.searchsorted(sorted_bigrams, bigrams)
        score = sum(
            np.log10(top.own[bigram_idx] + top.deferred[bigram_idx] * subtree.own)
            for top, subtree in zip(top_mixtures, mixtures, strict=True)
        )
        return shard.select(["unit", "n_all"]).append_column("score", pa.array(score))

    return shards.applyInArrow(score_shard, "unit long, n_all long, score double")
