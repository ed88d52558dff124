"""Queries that run each corpus operator on a full table, using production parameters."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    floor,
    length,
    lower,
    lpad,
    transform,
    when,
)

from stridemill.llm import (
    embedding_dedup,
    line_dedup,
    lm_scoring,
    main_text,
    mixing,
    quality,
    simhash,
    token_counts,
    unigram,
    vector_search,
)
from stridemill.llm.tables import is_in_fold, read_corpus

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.json"
CONTEXT_LENGTH = 512

QUANTISATION_STEPS = 256
QUERY_ID_STRIDE = 50
N_NEIGHBOURS = 5

# (number of folds, index of the fold held out from training)
QUALITY_HOLD_OUT = (3, 1)
LANGUAGE_MODEL_HOLD_OUT = (10, 0)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether the encoding round-trips."""
    model = unigram.PieceModel.load(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return unigram.encode_documents(read_corpus(spark, data_dir, "documents"), model)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text as a single line, with its character count."""
    pages = main_text.extract_main_text(read_corpus(spark, data_dir, "pages"))
    texts = pages.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and BPE tokens per document and flag those exceeding the context length."""
    tokenizer = token_counts.ByteBpe.load(
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    counts = token_counts.count_tokens(
        read_corpus(spark, data_dir, "documents"), tokenizer
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and count the lines removed per document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, removed_column="n_lines_removed")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate cluster, flagging the representative."""
    clustered = embedding_dedup.cluster_similar_vectors(
        read_corpus(spark, data_dir, "embeddings")
    )
    return clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampled word counts per document, with source weights cycling through 5, 2, 1."""
    plan = mixing.plan_mix(read_corpus(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by integer inner product for embedding ids 0, 50, 100, etc."""

    def quantise(value: Column) -> Column:
        return when(
            F.abs(value) < math.inf, floor(value.cast("double") * QUANTISATION_STEPS)
        )

    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return vector_search.top_k(vectors, query_vectors, N_NEIGHBOURS)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on labelled documents outside the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(
        ~is_in_fold(*QUALITY_HOLD_OUT)
    )
    return quality.train_classifier(read_corpus(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        is_in_fold(*QUALITY_HOLD_OUT).alias("held_out"),
        quality_model(spark, data_dir).score().alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.ACCEPTANCE_THRESHOLD).cast("int")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on 90% of the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    return lm_scoring.score_texts(docs, is_in_fold(*LANGUAGE_MODEL_HOLD_OUT))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clustered = simhash.cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents")
    )
    return clustered.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
