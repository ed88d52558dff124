"""Small-file I/O and folder listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of immediate subfolders, or an empty list if the folder is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, parts: Iterable[str]) -> None:
    """Write ``parts`` to a temporary file and rename it, so readers never see a partial write."""
    file_system, target = resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        for part in parts:
            stream.write(part.encode("utf-8"))
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(temp_path), file_system.makeQualified(target), options
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or a small folder to a new path, without passing the data through Python."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        file_system,
        hadoop_path,
        *resolve_hadoop_path(spark, target),
        False,
        file_system.getConf(),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it doesn't exist."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small, indented JSON file."""
    write_text(spark, path, [json.dumps(content, indent=2) + "\n"])


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or modified.

    File paths, sizes and modification times are hashed on the executors; no content is read.
    """
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return "absent"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]
