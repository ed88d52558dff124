"""Exact top-k inner product search using vector-approximation files (VA-files).

Candidates are packed into blocks. Each block's VA-file stores the quantile cell of every vector
component. Scanning the cells gives bounds on each distance (the negated score). Exact vectors are
then scored in ascending order of lower bound, until no remaining one can displace the k-th result.
Every query block is joined to every candidate block, and each query keeps its global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from stridemill.llm import ragged
from stridemill.operators.joins import broadcast_if_small

BLOCK_VALUES = 1 << 19
BLOCKS_PER_STRIPE = 16

_N_CELLS = 64
_BOUNDS_BATCH_SIZE = 1 << 20
_MAX_READ_AHEAD = 64
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file for a block of integer vectors. ``marks`` holds the cell boundaries per dimension."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> ApproximationFile:
        """Quantize each dimension into approximately equal-frequency cells."""
        marks = np.sort(vectors, axis=0)[
            np.arange(_N_CELLS + 1) * (len(ids) - 1) // _N_CELLS
        ]
        cells = np.empty(vectors.shape, np.uint8)
        for dimension, values in enumerate(vectors.T):
            cells[:, dimension] = np.searchsorted(marks[1:-1, dimension], values)
        return cls(ids, marks, cells, vectors)

    def packed(self) -> pa.RecordBatch:
        """Serialize the block as a single row of binary columns."""
        return pa.record_batch(
            {f.name: [getattr(self, f.name).tobytes()] for f in fields(self)}
        )

    @classmethod
    def unpacked(
        cls, ids: bytes, marks: bytes, cells: bytes, vectors: bytes
    ) -> ApproximationFile:
        """Deserialize a block from the binary columns produced by ``packed``."""
        vec_ids = np.frombuffer(ids, np.int64)
        return cls(
            vec_ids,
            np.frombuffer(marks, np.int64).reshape(_N_CELLS + 1, -1),
            np.frombuffer(cells, np.uint8).reshape(len(vec_ids), -1),
            np.frombuffer(vectors, np.int64).reshape(len(vec_ids), -1),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` matches in this block for each query, excluding the query's own id."""
        lows = np.take_along_axis(self.marks[:-1], self.cells, axis=0).astype(
            np.float64
        )
        highs = np.take_along_axis(self.marks[1:], self.cells, axis=0).astype(
            np.float64
        )
        centers = (lows + highs) / 2
        # Add a small tolerance so the bounds hold despite floating-point rounding.
        radii = (highs - lows) / 2 + 1e-9 * (np.abs(lows) + np.abs(highs))
        values_per_query = max(len(self.ids), _MAX_READ_AHEAD * queries.shape[1])
        batch_size = max(1, _BOUNDS_BATCH_SIZE // values_per_query)
        for start in range(0, len(queries), batch_size):
            ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size]
            estimates = batch @ centers.T
            errors = np.abs(batch) @ radii.T
            estimates[ids[:, None] == self.ids] = -np.inf
            rows, columns, scores = self.refine(
                batch, estimates - errors, estimates + errors, k
            )
            order = np.lexsort((self.ids[columns], -scores, rows))
            top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            results = [
                ids[rows[top_indices]],
                self.ids[columns[top_indices]],
                scores[top_indices],
            ]
            yield pa.record_batch(results, ["query_id", "vec_id", "score"])

    def refine(
        self,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute exact scores until the top ``k`` of each query is determined.

        Returns the query indices, vector indices and scores of all evaluated pairs.
        """
        k = min(k, len(self.ids))
        thresholds = np.partition(lower_bounds, -k, axis=1)[:, -k, None]
        rows, columns = np.nonzero(
            (upper_bounds >= thresholds) & (upper_bounds > -np.inf)
        )
        columns = columns[np.lexsort((-upper_bounds[rows, columns], rows))]
        offsets = np.searchsorted(rows, np.arange(len(queries) + 1))
        cursors, ends = offsets[:-1].copy(), offsets[1:]

        scores = np.full(len(rows), _NO_SCORE)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        active = np.flatnonzero(cursors < ends)
        step = min(k, _MAX_READ_AHEAD)
        while len(active):
            positions = cursors[active, None] + np.arange(step)
            in_range = positions < ends[active, None]
            idx = positions[in_range]
            scores[idx] = np.einsum(
                "ij,ij->i", queries[rows[idx]], self.vectors[columns[idx]]
            )
            new_scores = np.where(
                in_range, scores.take(positions, mode="clip"), _NO_SCORE
            )
            top_scores[active] = np.sort(np.hstack([top_scores[active], new_scores]))[
                :, -k:
            ]
            cursors[active] += step
            active = active[cursors[active] < ends[active]]
            active = active[
                upper_bounds[active, columns[cursors[active]]] >= top_scores[active, 0]
            ]
            step = min(2 * step, _MAX_READ_AHEAD)
        is_scored = scores != _NO_SCORE
        return rows[is_scored], columns[is_scored], scores[is_scored]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(col("vec_id").isNotNull() & (squared_norm < 9e18))


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``
    candidates.

    Both inputs have ``vec_id`` and an integer ``vector``. The score is the exact inner product, ties
    are broken by the smaller ``vec_id``, and candidates with the query's own id are excluded. A
    query with fewer than ``k`` candidates returns all of them.

    A row is dropped if its id, vector or any component is null, or if its norm is so large that a
    score might overflow a long. Shorter vectors are zero-padded. Duplicate candidates are ranked
    once per row, and queries with the same id share one ranking. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (n_candidates, dim), (n_queries, query_dim) = (
        df.agg(count("*"), F.max(array_size("vector"))).first()
        for df in (candidates, queries)
    )
    dim = max(dim or 1, query_dim or 1)
    block_rows = max(1, BLOCK_VALUES // dim)
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    n_stripes = max(1, math.ceil(n_candidates / block_rows / BLOCKS_PER_STRIPE))
    file_columns = [field.name for field in fields(ApproximationFile)]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                ids, vectors = batch[start : start + block_rows].columns
                matrix = ragged.to_padded_matrix(vectors, dim)
                yield ApproximationFile.build(ids.to_numpy(), matrix).packed()

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, *packed in zip(*batch.columns, strict=True):
                ids, vectors = query_block.values.flatten()
                block = ApproximationFile.unpacked(
                    *(column.as_py() for column in packed)
                )
                yield from block.search(
                    ids.to_numpy(), ragged.to_padded_matrix(vectors, dim), k
                )

    va_files = (
        _filter_valid_vectors(candidates)
        .mapInArrow(build_blocks, ", ".join(f"{name} binary" for name in file_columns))
        .withColumn("stripe", pmod(F.hash("ids"), lit(n_stripes)))
        .withColumn("query_block", explode(sequence(lit(0), lit(n_query_blocks - 1))))
    )
    query_blocks = (
        _filter_valid_vectors(queries)
        .distinct()
        .groupBy(pmod(F.hash("vec_id"), lit(n_query_blocks)).alias("query_block"))
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("stripe", explode(sequence(lit(0), lit(n_stripes - 1))))
    )
    n_query_values = n_queries * dim * n_stripes
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        va_files.join(
            broadcast_if_small(query_blocks, n_query_values), ["query_block", "stripe"]
        )
        .select("queries", *file_columns)
        .mapInArrow(search_blocks, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
