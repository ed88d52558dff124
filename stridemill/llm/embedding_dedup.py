"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each tree recursively partitions the vectors with random hyperplanes. A vector close to a hyperplane
spills to both sides. Vectors that share a leaf are compared exactly, and union-find merges the
matches into connected components.

Each leaf task emits one count and one edge per vector rather than all matching pairs. Each vector
carries all of its leaf ids, so a pair is counted only in the first leaf that contains both.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
)

from stridemill.llm import ragged
from stridemill.llm.skew import salted_join, split_skewed_groups
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.tables import digest
from stridemill.llm.union_find import find_roots, union_pairs, with_component_minima

PART_VECTORS = 2048

_ROWS_AT_ONCE = 256
_PLANES_PER_LEVEL = 31
_MAX_SPILLS = 2
_PATHS = 2**_MAX_SPILLS


@dataclass(frozen=True)
class SpillForest:
    """Spill trees fully determined by a seed, so any task can route vectors through them.

    Hyperplanes pass through the origin, so each separates two vectors with probability
    ``angle / pi`` regardless of the data distribution. A vector spills if its projection is within
    ``margin`` of 0, at most twice per path, and so reaches up to four leaves per tree.
    """

    n_trees: int
    depth: int
    margin: float
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, leaf_size: int, seed: int
    ) -> SpillForest:
        """Size a forest to achieve ``recall`` for pairs at the threshold, even without spills."""
        depth = max(1, math.ceil(math.log2(max(1, n_vectors / leaf_size))))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** depth
        n_trees = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        return cls(n_trees, depth, math.sqrt(2 - 2 * threshold) / 3, seed)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ids reached by each vector's four paths, ordered by tree.

        Leaf ids are unique across the forest. At its ``k``-th spill, path ``p`` takes the side
        given by bit ``k`` of ``p``.
        """
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        leaf_ids = []
        for tree in range(self.n_trees):
            rng = np.random.default_rng([self.seed, tree])
            nodes = np.full((len(unit_vectors), _PATHS), tree)
            n_spills = np.zeros_like(nodes)
            for _ in range(self.depth):
                planes = rng.standard_normal((unit_vectors.shape[1], _PLANES_PER_LEVEL))
                projections = np.take_along_axis(
                    unit_vectors @ planes, nodes % _PLANES_PER_LEVEL, axis=1
                )
                spills = (np.abs(projections) < self.margin) & (n_spills < _MAX_SPILLS)
                sides = np.where(
                    spills, np.arange(_PATHS) >> n_spills & 1, projections > 0
                )
                nodes = 2 * nodes + sides
                n_spills = n_spills + spills
            leaf_ids.append(nodes)
        return np.hstack(leaf_ids)


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.95,
    leaf_size: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Cluster rows by ``embedding`` and return ``vec_id``, ``n_links`` and ``component_id``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is found with probability at least ``recall``, which spills raise to
    about 0.99. ``component_id`` is the smallest ``vec_id`` in the row's connected component,
    including its own.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Identical vectors, including duplicate rows, are
    searched once but linked to each other. A row with a null ``vec_id`` is linked normally but never
    supplies the component id. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    with CheckpointManager() as checkpoints:
        nodes, n_nodes = checkpoints.counted(
            vectors.filter(is_valid)
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("id"), count("*").alias("n_copies"))
            .withColumns(
                {"node": monotonically_increasing_id(), "digest": digest("embedding")}
            )
        )
        forest = SpillForest.sized_for(n_nodes, threshold, recall, leaf_size, seed)
        matches = checkpoints.store(
            _search_leaves(nodes, n_nodes, forest, threshold, checkpoints)
        )
        roots = find_roots(matches.select("node", "root"), checkpoints)
        match_counts = matches.groupBy("node").agg(
            F.sum("n_partners").alias("n_partners")
        )
        n_links = coalesce("n_partners", lit(0)) + col("n_copies") - 1
        components = (
            with_component_minima(nodes, n_nodes, roots, component_id="id")
            .join(match_counts, "node", "left")
            .select("digest", n_links.alias("n_links"), "component_id")
        )
        valid_df, n_valid = checkpoints.counted(
            vectors.filter(is_valid).select(
                "vec_id", digest("embedding").alias("digest")
            )
        )
        invalid_df = vectors.filter(~is_valid.eqNullSafe(True)).select(
            "vec_id",
            lit(0).cast("long").alias("n_links"),
            col("vec_id").alias("component_id"),
        )
        clustered_df = salted_join(
            valid_df, components, "digest", "vec_id", n_valid
        ).select(invalid_df.columns)
        return checkpoints.result(clustered_df.union(invalid_df))


def _scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a float64 matrix with each row scaled by a power of two so squares can't overflow."""
    matrix = ragged.to_padded_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _search_leaves(
    nodes: DataFrame,
    n_nodes: int,
    forest: SpillForest,
    threshold: float,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Find the matches in each leaf. Skewed leaves are split, with one task per pair of parts."""

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        leaves = np.empty((len(vectors), forest.n_trees * _PATHS), np.int64)
        for length in np.unique(lengths):
            length_mask = lengths == length
            leaves[length_mask] = forest.leaves(
                _scaled_matrix(vectors.filter(length_mask))
            )
        offsets = np.arange(len(leaves) + 1) * leaves.shape[1]
        return pa.ListArray.from_arrays(offsets, leaves.ravel())

    def compare_parts(key: tuple, group: pa.Table) -> pa.Table:
        leaf, _, left_part, right_part = (value.as_py() for value in key)
        return _compare_leaf_parts(
            group, leaf, left_part, right_part, forest.depth, threshold
        )

    leaves = arrow_udf(assign_leaves, "array<long>")("embedding")
    routed_df = nodes.select("node", "n_copies", "embedding")
    routed_df = checkpoints.store(
        routed_df.withColumns({"n_dims": size("embedding"), "leaves": leaves})
    )
    assignments = routed_df.withColumn("leaf", explode(array_distinct("leaves")))
    max_assignments = n_nodes * forest.n_trees * _PATHS
    return (
        split_skewed_groups(
            assignments, ["leaf", "n_dims"], "node", max_assignments, PART_VECTORS
        )
        .withColumn("facing", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumns(
            {"first": least("part", "facing"), "second": greatest("part", "facing")}
        )
        .drop("n_parts", "facing")
        .groupBy("leaf", "n_dims", "first", "second")
        .applyInArrow(compare_parts, "node long, root long, n_partners long")
    )


def _compare_leaf_parts(
    group: pa.Table,
    leaf: int,
    left_part: int,
    right_part: int,
    depth: int,
    threshold: float,
) -> pa.Table:
    """Compare two parts of a leaf and return each matched vector's local root and match count."""
    vectors = _scaled_matrix(group["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    paths = ragged.to_padded_matrix(group["leaves"].combine_chunks()).reshape(
        len(group), -1, _PATHS
    )
    nodes, n_copies, parts = (
        group[name].to_numpy() for name in ("node", "n_copies", "part")
    )
    left_idx = np.flatnonzero(parts == left_part)
    right_idx = np.flatnonzero(parts == right_part)

    roots = np.arange(len(group))
    n_matches = np.zeros(len(group), np.int64)
    for start in range(0, len(left_idx), _ROWS_AT_ONCE):
        rows = left_idx[start : start + _ROWS_AT_ONCE]
        columns = right_idx[start:] if left_part == right_part else right_idx
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        row_idx, column_idx = np.divmod(
            np.flatnonzero(cosines >= threshold), max(1, len(columns))
        )
        is_new = (row_idx < column_idx) | (left_part != right_part)
        src = rows[row_idx[is_new]]
        dst = columns[column_idx[is_new]]
        for tree in range((leaf >> depth) + 1):
            src_leaves = paths[src, tree, :, None]
            dst_leaves = paths[dst, tree, None, :]
            is_new = ~((src_leaves == dst_leaves) & (src_leaves < leaf)).any(
                axis=(1, 2)
            )
            src, dst = src[is_new], dst[is_new]
        np.add.at(n_matches, src, n_copies[dst])
        np.add.at(n_matches, dst, n_copies[src])
        union_pairs(roots, src, dst)
    matched = np.flatnonzero(n_matches)
    return pa.table(
        {
            "node": nodes[matched],
            "root": nodes[roots[matched]],
            "n_partners": n_matches[matched],
        }
    )
