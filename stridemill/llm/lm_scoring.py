"""Score texts with a language model trained on the corpus itself and with a unigram baseline."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from stridemill.llm import context_tree, ragged
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.tables import text_or_empty
from stridemill.llm.unit_tables import UnitTokenizer


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, smoothing: float = 0.1
) -> DataFrame:
    """Train on the rows that aren't ``held_out`` and score every row, ignoring ASCII case.

    Returns ``doc_id``, ``held_out`` and the output of two models:

    - ``score`` is the log10 probability of the text's bytes and end-of-text token under
      context-tree weighting over ``depth`` bytes. ``bits_per_byte`` is the code length per byte,
      counting the end-of-text token as one byte.
    - ``base_score`` is the unigram log10 probability of the text's ``n_tokens`` tokens (its words
      plus end-of-text), with additive ``smoothing``. ``n_known`` of them occur in the training
      data, which has ``train_tokens`` tokens.

    Null text is treated as empty and has only the end-of-text token. Texts are never truncated. A
    null ``held_out`` counts as true, and a null ``doc_id`` is a valid id. Duplicate rows each count
    in training and are each returned. With no training data, every byte costs 8 bits. Other columns
    are ignored, and empty input produces empty output.
    """
    held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash"), held_out).alias(
            "document"
        ),
        text_or_empty().alias("text"),
        held_out,
    )
    with CheckpointManager() as checkpoints:
        word_scores, n_train_tokens = _compute_word_scores(
            texts, smoothing, checkpoints
        )
        scored = word_scores.join(
            _compute_byte_scores(texts, depth, checkpoints), "document"
        )
        return checkpoints.result(
            scored.withColumn("row_no", explode(sequence(lit(1), "n_rows"))).select(
                "document.doc_id",
                "document.held_out",
                F.round("n_units").cast("long").alias("n_tokens"),
                F.round("n_known").cast("long").alias("n_known"),
                lit(n_train_tokens).cast("long").alias("train_tokens"),
                "base_score",
                "score",
                "bits_per_byte",
            )
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty string as the end-of-text token."""
    words, offsets = ragged.split_words(pc.ascii_lower(texts))
    indices = np.insert(np.arange(len(words)), offsets[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([""], words.type)]).take(indices)
    return tokens, offsets + np.arange(len(offsets))


def _aggregate_per_document(partial_sums: DataFrame, *columns: str) -> DataFrame:
    """Return the number of identical rows and the per-row totals for each ``document``."""
    n_rows = F.sum("n_rows")
    totals = ((F.sum(name) / n_rows).alias(name) for name in ("n_units", *columns))
    return partial_sums.groupBy("document").agg(n_rows.alias("n_rows"), *totals)


def _compute_word_scores(
    texts: DataFrame, smoothing: float, checkpoints: CheckpointManager
) -> tuple[DataFrame, int]:
    tokenizer = UnitTokenizer(_tokenize, "string")
    counts = checkpoints.store(tokenizer.count(texts))
    count = col("n_train")
    n_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum(count)), count_if(count > 0)
    ).first()
    metrics = {
        "n_known": (count > 0).cast("double"),
        "base_score": log10(
            (count + smoothing) / (n_tokens + smoothing * (vocab_size + 1))
        ),
    }
    sums = tokenizer.partial_sums(
        texts, counts.withColumns(metrics), list(metrics), checkpoints
    )
    return _aggregate_per_document(sums, *metrics), n_tokens


def _compute_byte_scores(
    texts: DataFrame, depth: int, checkpoints: CheckpointManager
) -> DataFrame:
    tokenizer = UnitTokenizer(
        lambda batch: context_tree.extract_ngrams(pc.ascii_lower(batch), depth), "long"
    )
    counts, n_ngrams = checkpoints.counted(tokenizer.count(texts))
    model = checkpoints.store(context_tree.score_ngrams(counts, n_ngrams, depth))
    sums = _aggregate_per_document(
        tokenizer.partial_sums(texts, model, ["score"], checkpoints), "score"
    )
    bits_per_byte = -col("score") * math.log2(10) / col("n_units")
    return sums.select("document", "score", bits_per_byte.alias("bits_per_byte"))
