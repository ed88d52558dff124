"""Random forest stored as node arrays and scored on Arrow batches.

Thousands of nodes are too many for a generated column expression, and a Spark ML forest can't be
built from a stored model file. Arrays are also far cheaper to send to tasks than a tree of objects.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

from stridemill.schemas import CHANNELS

# A tree is an array of these nodes, root first. A split node routes a row to index ``left`` if the
# channel at index ``feature`` is at most ``threshold``, otherwise to ``right``. A leaf has
# ``feature`` set to LEAF and votes for the class at index ``vote``.
NODE = np.dtype(
    [
        ("threshold", "f8"),
        ("feature", "i4"),
        ("left", "i4"),
        ("right", "i4"),
        ("vote", "i4"),
    ]
)
LEAF = -1


def leaf(class_index: int) -> tuple:
    """Create a leaf node that votes for the class at ``class_index``."""
    return (0.0, LEAF, 0, 0, class_index)


def make_split_node(feature: int, threshold: float, left: int, right: int) -> tuple:
    """Create a split node that routes a row to one of two children later in the array."""
    return (threshold, feature, left, right, 0)


@dataclass(frozen=True, eq=False)
class ForestModel:
    """Random forest classifier holding label codes in ascending order and a node array per tree."""

    classes: tuple[int, ...]
    trees: Sequence[np.ndarray]

    @property
    def n_nodes(self) -> int:
        """Total number of nodes across all trees, including leaves."""
        return sum(len(tree) for tree in self.trees)

    def prediction(self) -> Column:
        """Predict the class with the most votes, breaking ties by smallest label."""
        classes = np.array(self.classes, np.int32)
        trees = self.trees

        @arrow_udf("int")
        def forest_vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predictors = [_TreePredictor(tree) for tree in trees]
            for batch in batches:
                features = (
                    batch.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(-1, len(CHANNELS))
                )
                yield pa.array(
                    classes[
                        _count_votes(predictors, features, len(classes)).argmax(axis=1)
                    ]
                )

        return forest_vote(array(*CHANNELS))


class _TreePredictor:
    """Single-tree predictor backed by contiguous arrays, built once per task for all batches."""

    def __init__(self, tree: np.ndarray):
        self._feature = tree["feature"].astype(np.intp)
        self._threshold = tree["threshold"].copy()
        self._children = np.column_stack([tree["right"], tree["left"]]).astype(np.intp)
        self._vote = tree["vote"].copy()

    def votes(self, features: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Predict class indices for the given rows with a vectorized, level-by-level traversal."""
        node_by_row = np.zeros(len(features), np.intp)
        active_rows = row_indices
        nodes = np.zeros(len(row_indices), np.intp)
        while len(non_leaf := np.flatnonzero(self._feature.take(nodes) != LEAF)):
            active_rows = active_rows.take(non_leaf)
            nodes = nodes.take(non_leaf)
            values = features.take(
                active_rows * features.shape[1] + self._feature.take(nodes)
            )
            goes_left = values <= self._threshold.take(nodes)
            node_by_row[active_rows] = nodes = self._children.take(
                2 * nodes + goes_left
            )
        return self._vote.take(node_by_row.take(row_indices))


def _count_votes(
    trees: Sequence[_TreePredictor], features: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count votes per row and class, stopping early for rows that reach an absolute majority."""
    votes = np.zeros((len(features), n_classes), np.int32)
    active_rows = np.arange(len(features))
    for tree in trees:
        flat_indices = active_rows * n_classes + tree.votes(features, active_rows)
        votes.reshape(-1)[flat_indices] += 1
        active_rows = active_rows[2 * votes.take(flat_indices) <= len(trees)]
    return votes
