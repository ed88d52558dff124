import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stridemill.llm import bk_trees, queries
from stridemill.llm.bk_trees import BkForest, block_masks, find_hamming_edges
from stridemill.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from stridemill.llm.steps import CheckpointManager
from stridemill.operators import joins
from stridemill.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_component_roots,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_clusters(texts):
    fingerprints = [fingerprint(text) for text in texts]
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    roots = find_component_roots(doc_ids, edges)
    return [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in doc_ids]


def make_clustered_fingerprints(n_clusters, cluster_size):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), i % 6)) for i in range(10**6)
    )
    return sorted(
        {
            (centre ^ next(flip_masks)) - 2**63
            for centre in centres
            for _ in range(cluster_size)
        }
    )


def test_bk_tree_finds_all_matches_without_visiting_all_nodes(monkeypatch):
    fingerprints = make_clustered_fingerprints(60, 12)
    forest = BkForest.grow(0, np.array(fingerprints))
    visit_counts = []
    original_distances = bk_trees._distances

    def spy_distances(left, right):
        visit_counts.append(len(left))
        return original_distances(left, right)

    monkeypatch.setattr(bk_trees, "_distances", spy_distances)
    matches = np.hstack(list(forest.search(np.array(fingerprints), 3))).T
    within_radius = [
        [distance(left, right) <= 3 for right in fingerprints] for left in fingerprints
    ]
    assert sorted(matches.tolist()) == np.argwhere(within_radius).tolist()
    assert sum(visit_counts) < len(fingerprints) ** 2 / 3


@pytest.mark.parametrize("n_fingerprints", [10, 10**9, 10**11])
def test_near_duplicate_fingerprints_share_a_blocking_key(n_fingerprints):
    masks = block_masks(3, n_fingerprints)
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_splitting_skewed_shards_preserves_connected_components(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(bk_trees, "PART_NODES", 40)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    fingerprints = make_clustered_fingerprints(2, 400)
    with CheckpointManager() as checkpoints:
        nodes = create_local_dataframe(spark, zip(fingerprints), "node long")
        edges = find_hamming_edges(nodes, len(fingerprints), 3, checkpoints).collect()
    all_edges = [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3]
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, all_edges
    )


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = generate_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " one more",
        "ONE",
        "two\twords",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "node", "fingerprint", "component_id"
    )
    actual = [
        (doc_id, signed % 2**64, root)
        for doc_id, signed, root in collect_sorted_tuples(cluster_near_duplicates(docs))
    ]
    assert actual == brute_force_clusters(texts)
    assert actual[-3][2] == actual[-4][0]


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [(None, "a b c"), (7, "A B C"), (7, "A B C"), (7, "other")]
    rows += [(3, None), (4, ""), (None, "z")]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "row", "document", "repeat_no"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (3, None),
        (7, "A B C"),
        (7, "other"),
        (None, "z"),
    ]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, tiny_dir):
    expected = brute_force_clusters(list(read_pandas_table(tiny_dir, "documents").text))
    assert any(doc_id != root for doc_id, _, root in expected)
    actual = collect_sorted_tuples(queries.simhash_components(spark, tiny_dir))
    assert actual == [(doc_id, f"{bits:016x}", root) for doc_id, bits, root in expected]
