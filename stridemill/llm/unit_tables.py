"""Count units (such as words) in a corpus and sum their lookup table values for each text.

The lookup table grows with the corpus, so it is never collected in full. Up to
``MAX_FREQUENT_UNITS`` of the most frequent units are shipped in the task closure and summed
map-side; all other units are joined to the table. The sums are exact, and frequent units never
become shuffle keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, log2

from stridemill.llm import ragged
from stridemill.llm.steps import CheckpointManager

MAX_FREQUENT_UNITS = 500_000

_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class UnitTokenizer:
    """A function that splits texts into a ragged array of units, plus the units' Spark type."""

    cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    spark_type: str

    def count(self, texts: DataFrame) -> DataFrame:
        """Count each ``unit`` in ``text``, overall (``n_all``) and in training rows (``n_train``).

        Training rows are those not marked ``held_out``.
        """

        def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                units, offsets = self.cut(batch["text"])
                encoded = units.dictionary_encode()
                indices = encoded.indices.to_numpy()
                n_distinct = len(encoded.dictionary)
                held_out = np.repeat(
                    batch["held_out"].to_numpy(False), np.diff(offsets)
                )
                n_all = np.bincount(indices, minlength=n_distinct)
                n_train = n_all - np.bincount(indices[held_out], minlength=n_distinct)
                columns = {
                    "unit": encoded.dictionary,
                    "n_all": n_all,
                    "n_train": n_train,
                }
                yield pa.record_batch(columns)

        return (
            texts.select("text", "held_out")
            .mapInArrow(
                count_units, f"unit {self.spark_type}, n_all long, n_train long"
            )
            .groupBy("unit")
            .agg(F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train"))
        )

    def partial_sums(
        self,
        texts: DataFrame,
        lookup: DataFrame,
        columns: Sequence[str],
        checkpoints: CheckpointManager,
    ) -> DataFrame:
        """Return partial sums of the ``lookup`` values over the units of each ``document``.

        ``lookup`` is the output of ``count`` plus the double-typed ``columns``. Sum the result by
        ``document`` to get the totals; ``n_units`` and ``n_rows`` then give the document's unit
        count and its row count in ``texts``.
        """
        is_frequent = col("n_all") > _rare_unit_threshold(lookup)
        frequent = (
            lookup.filter(is_frequent)
            .select("unit", *columns)
            .toArrow()
            .combine_chunks()
        )

        def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            frequent_units = frequent["unit"].combine_chunks()
            values = {
                name: np.append(frequent[name].to_numpy(), 0.0) for name in columns
            }
            for batch in _slice_batches(batches):
                units, offsets = self.cut(batch["text"])
                indices = (
                    pc.index_in(units, frequent_units)
                    .fill_null(len(frequent_units))
                    .to_numpy()
                )
                sums = {
                    name: ragged.row_sums(v[indices], offsets)
                    for name, v in values.items()
                }
                rare = np.flatnonzero(indices == len(frequent_units))
                rare_counts = _count_units_per_row(
                    units.take(rare), np.searchsorted(rare, offsets)
                )
                base_columns = {
                    "document": batch["document"],
                    "n_units": np.diff(offsets),
                }
                yield pa.record_batch(base_columns | sums | {"rare": rare_counts})

        schema = [
            f"document {texts.schema['document'].dataType.simpleString()}, n_units long",
            *(f"{name} double" for name in columns),
            f"rare array<struct<unit: {self.spark_type}, n: long>>",
        ]
        frequent_sums = checkpoints.store(
            texts.select("document", "text").mapInArrow(sum_frequent, ", ".join(schema))
        )
        rare_sums = (
            frequent_sums.select("document", inline("rare"))
            .join(lookup.filter(~is_frequent), "unit")
            .groupBy("document")
            .agg(*(F.sum(col("n") * col(name)).alias(name) for name in columns))
        )
        return (
            frequent_sums.drop("rare")
            .withColumn("n_rows", lit(1))
            .unionByName(checkpoints.store(rare_sums), allowMissingColumns=True)
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in ragged.iter_slices(batch["text"], _SLICE_BYTES)
    )


def _rare_unit_threshold(unit_counts: DataFrame) -> int:
    """Find a count that at most ``MAX_FREQUENT_UNITS`` units exceed, using a log-scale histogram."""
    bucket = floor(8 * log2("n_all"))
    histogram = unit_counts.groupBy(bucket).agg(F.max("n_all"), F.count("*")).collect()
    cumulative_units = 0
    for _, max_count, n_units in sorted(histogram, reverse=True):
        cumulative_units += n_units
        if cumulative_units > MAX_FREQUENT_UNITS:
            return max_count
    return 0


def _count_units_per_row(units: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return the distinct units and their counts for each row of a ragged array."""
    encoded = units.dictionary_encode()
    keys = ragged.offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    entries = [encoded.dictionary.take(keys & 0xFFFFFFFF), counts]
    starts = np.searchsorted(keys, np.arange(len(offsets)) << 32)
    return pa.ListArray.from_arrays(
        starts, pa.StructArray.from_arrays(entries, ["unit", "n"])
    )
