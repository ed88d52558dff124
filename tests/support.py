"""Helpers for building small test tables and comparing results."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stridemill.schemas import CHANNELS, TABLES
from stridemill.settings import Settings

HEADER = ",".join(["timestamp", *CHANNELS, "label"])

# For pipeline integration tests, where model quality doesn't matter.
FAST_SETTINGS = Settings().updated(
    {"models.random_forest.n_estimators": 4, "models.logistic_regression.max_iter": 15}
)

# Plan small tables like large ones (no partition coalescing or automatic broadcast joins)
# and use a non-UTC session time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kolkata",
    "spark.sql.maxMetadataStringLength": "1000",
}


def at(seconds):
    """Return the UTC timestamp ``seconds`` after midnight on the base test date."""
    return datetime(2025, 3, 3, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def reading(subject_id, seq_no, label=1, value=0.5, recorded=None, received=None):
    """Build a ``sensor_readings`` row with six equal channels. Times are offsets in seconds."""
    recorded = seq_no / 50 if recorded is None else recorded
    received = recorded + 1 if received is None else received
    return (
        subject_id,
        seq_no,
        at(recorded),
        *[value] * len(CHANNELS),
        label,
        at(received),
    )


def make_window_row(window_id, label, subject_id=501):
    """Build a ``feature_windows`` row with channels near its label, so classes are separable."""
    rng = random.Random(window_id)
    return (
        window_id,
        subject_id,
        *[label + rng.uniform(-0.2, 0.2) for _ in CHANNELS],
        label,
    )


def make_unusable_windows():
    """Build ``feature_windows`` rows, with negative IDs, that must be excluded from training."""
    invalid_channels = [
        (0.5, 0.5, value, 0.5, 0.5, 0.5, 1) for value in (None, math.nan, -math.inf)
    ]
    invalid_labels = [(*[0.5] * len(CHANNELS), label) for label in (None, 8, 12)]
    return [
        (-i, 501, *values)
        for i, values in enumerate(invalid_channels + invalid_labels, start=1)
    ]


def csv_text(labels, value=0.5):
    """Return the text of a well-formed subject CSV file with one row per label."""
    cells = ",".join([str(value)] * len(CHANNELS))
    return "\n".join(
        [HEADER, *(f"{i},{cells},{label}" for i, label in enumerate(labels))]
    )


def add_rows(data_dir, table_name, rows):
    """Append rows to a table as one Parquet file and return the data directory."""
    schema = to_arrow_schema(TABLES[table_name])
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for table_name in TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{source}')"
            )
    return connection.sql(statement).to_arrow_table()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sort_rows([tuple(row) for row in df.select(*columns or "*").collect()])


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(map(_is_close, got, wanted)), f"{got} is not {wanted}"


def _columns(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_sorted_rows(table):
    return _sort_rows(
        list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    )


def _sort_rows(rows):
    """Sort rows by non-float values first, so floating-point error can't reorder them."""

    def sort_key(row):
        exact_key = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [str(round(v, 9) + 0.0) for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
