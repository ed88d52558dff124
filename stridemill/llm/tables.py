"""Corpus table schemas, the table reader, and document expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from stridemill.sources.storage import resolve_hadoop_path
from stridemill.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REPARTITION_BYTES_PER_TASK = 512 << 10
_SCAN_BYTES_PER_TASK = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting the declared schema columns that are present.

    A table of a few MB often has a single row group and would run as one task, so it is
    repartitioned across the cores. Larger tables keep their scan partitioning.
    """
    path = table_path(data_dir, table_name)
    raw_df = spark.read.parquet(path)
    schema_columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    df = raw_df.select(
        [column for column in schema_columns if column in raw_df.columns]
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    n_bytes = file_system.getContentSummary(hadoop_path).getLength()
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(n_cores, n_bytes // _REPARTITION_BYTES_PER_TASK)
    is_small = n_bytes < n_cores * _SCAN_BYTES_PER_TASK
    return (
        df.repartition(n_tasks)
        if is_small and n_tasks > len(raw_df.inputFiles())
        else df
    )


def text_or_empty(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key() -> Column:
    """Build a composite key that distinguishes documents even when ids are null or reused.

    Duplicate rows share a key. Keys sort by ``doc_id``, nulls last.
    """
    sortable_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return struct(sortable_id.alias("number"), xxhash64("text").alias("text_hash"))


def digest(value: Column | str) -> Column:
    """Compute a 128-bit hash to shuffle in place of a large value."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string; true for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def key_by_document(docs: DataFrame) -> DataFrame:
    """Pair each ``document`` key with a ``row`` struct to avoid column name collisions in joins."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))
