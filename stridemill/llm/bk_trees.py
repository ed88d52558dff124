"""Hamming-radius search over 64-bit fingerprints using sharded BK-trees.

Fingerprints that differ in at most ``r`` bits match in at least ``m`` of ``r + m`` bit blocks.
For each combination of ``m`` blocks, matching fingerprints share a tree, so no pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from stridemill.llm import ragged
from stridemill.llm.skew import split_skewed_groups
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.union_find import union_pairs
from stridemill.operators.joins import broadcast_if_small

PART_NODES = 4096

_TARGET_TREE_NODES = 256
_PROBE_BATCH_SIZE = 256
_ROOT = -1


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)


def _encode_edge_keys(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * 65 + np.clip(distances, 0, 64)


@dataclass(frozen=True)
class BkForest:
    """A forest with one BK-tree per distinct value of ``fingerprint & mask``.

    ``edges`` encodes each node's parent and Hamming distance to that parent as a unique key. All
    of a node's descendants are at the same distance from that parent as the node itself.
    """

    mask: int
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, mask: int, fingerprints: np.ndarray) -> BkForest:
        """Build the forest by bulk-inserting the fingerprints, one tree level at a time."""
        edges = np.full(len(fingerprints), _ROOT)
        pending = np.arange(len(fingerprints))
        branches = fingerprints & mask
        while len(pending):
            _, first_idx, branch_idx = np.unique(
                branches, return_index=True, return_inverse=True
            )
            parents = pending[first_idx][branch_idx]
            is_descendant = parents != pending
            pending = pending[is_descendant]
            parents = parents[is_descendant]
            branches = _encode_edge_keys(
                parents, _distances(fingerprints[pending], fingerprints[parents])
            )
            edges[pending] = branches
        return cls(mask, fingerprints, edges)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe indices, node indices) for matches within ``radius`` in each probe's tree.

        For a probe at distance ``d`` from a node, only edges from ``d - radius`` to ``d + radius``
        can lead to a match.
        """
        edge_order = np.argsort(self.edges)
        edges = self.edges[edge_order]
        roots = edge_order[edges == _ROOT]
        roots = roots[np.argsort(self.fingerprints[roots] & self.mask)]
        root_keys = self.fingerprints[roots] & self.mask
        candidate_idx = np.flatnonzero(np.isin(probes & self.mask, root_keys))
        for start in range(0, len(candidate_idx), _PROBE_BATCH_SIZE):
            probe_idx = candidate_idx[start : start + _PROBE_BATCH_SIZE]
            nodes = roots[np.searchsorted(root_keys, probes[probe_idx] & self.mask)]
            while len(probe_idx):
                distances = _distances(probes[probe_idx], self.fingerprints[nodes])
                yield probe_idx[distances <= radius], nodes[distances <= radius]
                first_edge = np.searchsorted(
                    edges, _encode_edge_keys(nodes, distances - radius)
                )
                n_edges = (
                    np.searchsorted(
                        edges, _encode_edge_keys(nodes, distances + radius), "right"
                    )
                    - first_edge
                )
                probe_idx = np.repeat(probe_idx, n_edges)
                nodes = edge_order[ragged.concat_ranges(first_edge, n_edges)]


def block_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``radius`` match under at least one.

    Larger inputs use more and wider masks to keep the trees small; the matches are unaffected.
    """
    for n_matching in range(1, 5):
        n_blocks = radius + n_matching
        if n_fingerprints <= _TARGET_TREE_NODES << (64 * n_matching // n_blocks):
            break
    bounds = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, n_matching)
    ]


def find_hamming_edges(
    nodes: DataFrame, n_nodes: int, radius: int, checkpoints: CheckpointManager
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``radius``.

    The ``node`` column holds distinct fingerprints. Trees are hashed into shards, and skewed shards
    are split into parts. Each part's fingerprints probe its own trees and those of the shard's
    earlier parts. Small forests (up to about 8 MB) are broadcast; larger ones use a shuffle join.
    """
    masks = block_masks(radius, n_nodes)
    n_entries = n_nodes * len(masks)
    n_shards = max(1, math.ceil(2 * n_nodes / PART_NODES))
    entries = nodes.select(
        "node", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    shard = pmod(xxhash64(col("node").bitwiseAND(col("mask"))), lit(n_shards))
    keys = ["mask", "shard", "part"]

    def build_forest(key: tuple, part: pa.Table) -> pa.Table:
        forest = BkForest.grow(key[0].as_py(), part["node"].to_numpy())
        row = part.select(keys)[:1].append_column(
            "fingerprints", pa.array([forest.fingerprints])
        )
        return row.append_column("edges", pa.array([forest.edges]))

    def search_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, *lists in zip(*batch.columns, strict=True):
                fingerprints, edges, probes = (
                    values.values.to_numpy() for values in lists
                )
                distinct, inverse = np.unique(
                    np.append(probes, fingerprints), return_inverse=True
                )
                roots = np.arange(len(distinct))
                for probe_idx, node_idx in BkForest(
                    mask.as_py(), fingerprints, edges
                ).search(probes, radius):
                    union_pairs(
                        roots, inverse[probe_idx], inverse[len(probes) + node_idx]
                    )
                non_roots = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.record_batch(
                    {"one": distinct[non_roots], "other": distinct[roots[non_roots]]}
                )

    trees = checkpoints.store(
        split_skewed_groups(
            entries.withColumn("shard", shard), keys[:2], "node", n_entries, PART_NODES
        )
        .groupBy(*keys)
        .applyInArrow(
            build_forest,
            "mask long, shard long, part int, fingerprints array<long>, edges array<long>",
        )
    )
    probes = trees.select(
        "mask",
        "shard",
        explode(sequence(lit(0), "part")).alias("part"),
        col("fingerprints").alias("probes"),
    )
    return (
        probes.join(broadcast_if_small(trees, n_entries), keys)
        .select("mask", "fingerprints", "edges", "probes")
        .mapInArrow(search_forests, "one long, other long")
    )
