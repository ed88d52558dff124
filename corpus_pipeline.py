"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns,
whatever their names, and all return an empty DataFrame for empty input. See the operator
docstrings in ``stridemill.llm`` for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stridemill.llm import line_dedup, mixing, queries, simhash, unigram
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.tables import read_corpus


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labels in ``sf_dir``; null text counts as empty."""
    return queries.quality_model(spark, sf_dir).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    All rows are preserved, even if their text is null or becomes empty.
    """
    docs = line_dedup.dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row by ``doc_id`` in each SimHash cluster; empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the target source weights; copies keep their id."""
    return mixing.mix_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids (none for null text) and check the round trip."""
    model = unigram.PieceModel.load(
        queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    return unigram.encode_documents(docs, model)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet in shared storage.

    Each stage's checkpoint is deleted once the next is written, so at most two are on disk.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with CheckpointManager() as checkpoints:
        for _, stage in upstream_stages:
            previous_docs, docs = docs, checkpoints.store(stage(spark, docs, sf_dir))
            checkpoints.release(previous_docs)
        return checkpoints.result(final_stage(spark, docs, sf_dir))
