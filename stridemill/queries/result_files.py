"""Ingestion of result documents from historical, untracked runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stridemill.sources import result_documents
from stridemill.sources.tables import read_table, write_table
from stridemill.sources.workspace import cached, resolve_output_dir


def flatten_result_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the nested metrics as a long-format table and quarantine unreadable documents."""
    out_dir = resolve_output_dir(spark, out_dir)
    documents = result_documents.parse_documents(
        read_table(spark, data_dir, "result_files")
    )
    is_unreadable = col("status") != "ok"
    documents = documents.withColumn("json_text", when(is_unreadable, col("json_text")))
    with cached(documents):
        unreadable_documents = documents.filter(is_unreadable).drop("models")
        write_table(unreadable_documents, f"{out_dir}/quarantined_results.parquet")
        metrics = result_documents.document_metrics(documents)
        return write_table(metrics, f"{out_dir}/result_metrics.parquet")


def result_file_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored result document and return its best model."""
    documents = result_documents.parse_documents(
        read_table(spark, data_dir, "result_files")
    )
    return result_documents.document_winners(documents)
