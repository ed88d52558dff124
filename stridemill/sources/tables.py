"""Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stridemill.errors import InvalidInputError, MissingInputError
from stridemill.schemas import TABLES
from stridemill.sources import storage


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``; it may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLES`` using its declared schema."""
    path = table_path(data_dir, name)
    if not storage.exists(spark, path):
        raise MissingInputError(f"table {name} is not at {path}")
    return spark.read.schema(TABLES[name]).parquet(path).select(TABLES[name].names)


def validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``InvalidInputError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in TABLES[name]
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise InvalidInputError(f"table {name}: {'; '.join(mismatches)}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python worker task."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
