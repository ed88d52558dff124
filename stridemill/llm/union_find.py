"""Union-find, both distributed over an edge DataFrame and in memory within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, greatest, least, lit, when

from stridemill.llm.skew import salted_join
from stridemill.llm.steps import CheckpointManager


def find_roots(pairs: DataFrame, checkpoints: CheckpointManager) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is an edge list with two columns of any orderable type. Each iteration hooks every node
    to its smallest neighbor, repoints it to that neighbor's parent (path halving), and relabels the
    other edges with the parents of their endpoints. The iteration count is therefore logarithmic in
    component size, the edge count never grows, and no task holds an entire component.
    """
    edges = _canonicalize_edges(
        pairs, *(F.col(name) for name in pairs.columns), lit(True)
    )
    edges, n_edges = checkpoints.counted(edges)
    n_changed = n_edges
    while n_changed:
        parents = checkpoints.store(edges.groupBy("node").agg(F.min("other")))
        joined = salted_join(
            edges, parents.toDF("node", "parent"), "node", "other", n_edges
        )
        joined = salted_join(
            joined, parents.toDF("other", "other_parent"), "other", "node", n_edges
        )
        is_parent_edge = F.col("other") == F.col("parent")
        edges = _canonicalize_edges(
            joined,
            when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            coalesce("other_parent", "other"),
            ~is_parent_edge | F.col("other_parent").isNotNull(),
        )
        edges, n_changed = checkpoints.counted(edges, F.col("has_moved"))
    return edges.select("node", F.col("other").alias("root"))


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, has_moved: Column
) -> DataFrame:
    """Drop self-loops, orient edges from the larger ``node`` to ``other``, and deduplicate."""
    return (
        edges.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("other"))
        .agg(bool_and(has_moved).alias("has_moved"))
    )


def with_component_minima(
    nodes: DataFrame, n_nodes: int, roots: DataFrame, **columns: str
) -> DataFrame:
    """Add per-component minimums to each ``node``, specified as ``output_name="input_column"``."""
    labeled = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    minima = labeled.groupBy("root").agg(
        *(F.min(col).alias(name) for name, col in columns.items())
    )
    return salted_join(labeled, minima, "root", "node", n_nodes).drop("root")


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs of sets in place; ``roots`` maps each element to the minimum of its set.

    Merging locally first lets a task emit one edge per element, however many edges it found.
    """
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
