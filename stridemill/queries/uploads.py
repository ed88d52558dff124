"""Batch and streaming ingestion of CSV files uploaded by subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from stridemill.functions.channels import channels_not_null
from stridemill.settings import DEFAULTS, Settings
from stridemill.sources import subject_files
from stridemill.sources.subject_files import READING_COLUMNS, SubjectFiles
from stridemill.sources.tables import read_table, table_path, write_table
from stridemill.sources.workspace import checkpoint, resolve_output_dir
from stridemill.streaming.runner import stream_table
from stridemill.streaming.uploads import UploadTable


def ingest_subject_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each subject's latest upload into one typed table, skipping unreadable files."""
    out_dir = resolve_output_dir(spark, out_dir)
    with SubjectFiles.load(spark, table_path(data_dir, "subject_files")) as files:
        write_table(
            subject_files.unreadable(files.report), f"{out_dir}/skipped_files.parquet"
        )
        return write_table(
            files.readings().select(READING_COLUMNS), f"{out_dir}/readings.parquet"
        )


def file_load_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every upload, report skip reasons, and quarantine unreadable files."""
    uploads = read_table(spark, data_dir, "subject_files")
    report = checkpoint(subject_files.check_uploads(uploads))
    quarantine_path = f"{resolve_output_dir(spark, out_dir)}/quarantined_files.parquet"
    write_table(subject_files.quarantined(uploads, report), quarantine_path)
    latest_uploads = subject_files.newest_uploads(report).select(
        "file_id", lit(True).alias("is_latest")
    )
    return report.join(latest_uploads, "file_id", "left").select(
        "file_id",
        "subject_id",
        "status",
        "n_lines",
        "first_bad_row",
        "absent_columns",
        col("is_latest").isNotNull().alias("is_latest"),
    )


def upsert_subject_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each subject's readings as new uploads arrive and return a per-subject summary."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/uploaded_readings"
    table = UploadTable.of_readings(spark, job_dir)
    readings = table.job(
        stream_table(spark, data_dir, "subject_files", job_dir)
    ).catch_up()
    counts = readings.groupBy("subject_id").agg(
        count("*").alias("n_rows"),
        count("label").alias("n_labelled"),
        count_if(channels_not_null()).alias("n_complete"),
    )
    current_uploads = table.in_force().select("subject_id", "file_id")
    return current_uploads.join(counts, "subject_id", "left").fillna(0)


def stream_file_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute windows as files arrive; a newer readable upload overwrites the subject's windows."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/uploaded_windows"
    table = UploadTable.of_windows(spark, job_dir, settings.data)
    return table.job(stream_table(spark, data_dir, "subject_files", job_dir)).catch_up()
