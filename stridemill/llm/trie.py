"""A double-array trie with vectorized matching from every position of a buffer."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where slot ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.

    The root is slot 0. ``value`` holds the value of the key ending at each slot, or -1 if none does.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        children = defaultdict(set)
        for key in values:
            for depth, byte in enumerate(key):
                children[key[:depth]].add(byte)
        bases = _assign_base_offsets(children)

        def get_slot(prefix: bytes) -> int:
            return bases[prefix[:-1]] + prefix[-1] if prefix else 0

        size = max(bases.values(), default=0) + 256
        trie = cls(np.zeros(size, np.int32), *np.full((2, size), -1, np.int32))
        for prefix, base in bases.items():
            trie.base[parent := get_slot(prefix)] = base
            for byte in children[prefix]:
                trie.check[base + byte] = parent
        trie.value[[get_slot(key) for key in values]] = list(values.values())
        return trie

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and values of all keys found in ``data``, shortest first.

        A match starting at position ``p`` must end at or before ``limits[p]``.
        """
        starts = np.arange(len(data), dtype=np.int32)
        ends = starts
        slots = np.zeros(len(data), np.int32)
        while len(starts):
            targets = self.base[slots] + data[ends]
            has_transition = self.check[targets] == slots
            ends = ends + 1
            matched = np.flatnonzero(has_transition & (self.value[targets] >= 0))
            yield starts[matched], ends[matched], self.value[targets[matched]]
            active = np.flatnonzero(has_transition & (ends < limits[starts]))
            starts = starts[active]
            ends = ends[active]
            slots = targets[active]


def _assign_base_offsets(children: Mapping[bytes, set[int]]) -> dict[bytes, int]:
    """Assign each internal node a base offset such that no two children share a slot.

    Nodes are placed in descending order of fan-out, so smaller nodes fill the remaining gaps.
    """

    def count_children(prefix: bytes) -> int:
        return len(children[prefix])

    bases, used = {}, set()
    for _, prefixes in groupby(
        sorted(children, key=count_children, reverse=True), count_children
    ):
        first_slot = 256
        for prefix in prefixes:
            min_byte = min(children[prefix])
            offsets = [byte - min_byte for byte in children[prefix]]
            while first_slot in used or any(
                first_slot + offset in used for offset in offsets
            ):
                first_slot += 1
            used.update(first_slot + offset for offset in offsets)
            bases[prefix] = first_slot - min_byte
    return bases
