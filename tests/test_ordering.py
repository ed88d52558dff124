import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stridemill.operators import ordering
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows():
    rng = random.Random(1)
    return [
        (rng.choice("aaaaaabc"), seq_no, rng.choice([None, 1, 5, -2, 40]))
        for seq_no in range(300)
    ]


@pytest.fixture
def sliced(spark, rows, as_on_a_cluster):
    df = spark.createDataFrame(rows, "name string, no long, value long")
    return ordering.assign_range_partitions(df, "name", "no")


def get_preceding_values(rows, name, seq_no):
    return [
        value
        for row_name, row_seq_no, value in rows
        if row_name == name and row_seq_no < seq_no
    ]


def test_large_group_spans_multiple_partitions(sliced):
    max_partition_size = (
        sliced.groupBy(ordering.PARTITION_COL).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < sliced.filter("name = 'a'").count() / 3


def test_running_sum_and_max_carry_across_partitions(sliced, rows):
    result = ordering.with_preceding_sum(sliced, ["name"], ["no"], col("value"), "sum")
    result = ordering.with_preceding_max(result, ["name"], ["no"], col("value"), "max")
    expected = []
    for name, seq_no, _ in rows:
        values = [
            value
            for value in get_preceding_values(rows, name, seq_no)
            if value is not None
        ]
        expected.append((seq_no, sum(values), max(values, default=None)))
    assert collect_sorted_tuples(result, "no", "sum", "max") == expected


def test_previous_row_does_not_skip_null_values(sliced, rows):
    result = ordering.with_previous_row(sliced, ["name"], ["no"], "value")
    expected = [
        (seq_no, [None, *get_preceding_values(rows, name, seq_no)][-1])
        for name, seq_no, _ in rows
    ]
    assert collect_sorted_tuples(result, "no", "previous.value") == expected


def test_row_indices_are_contiguous(spark, as_on_a_cluster):
    indexed_df, count = ordering.with_row_index(
        spark.range(0, -300, -3), ["id"], "position"
    )
    assert count == 100
    assert collect_sorted_tuples(indexed_df) == [
        (-297 + 3 * position, position) for position in range(100)
    ]
