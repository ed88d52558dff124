import math

import numpy as np

from stridemill.llm import embedding_dedup, queries
from stridemill.llm.embedding_dedup import cluster_similar_vectors
from stridemill.sources.tables import create_local_dataframe
from tests.llm.support import (
    find_component_roots,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [(i, adjacency[i].sum() - 1, roots[i]) for i in range(len(vectors))]


def run_link_near_vectors(spark, vectors, **options):
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    return collect_sorted_tuples(cluster_similar_vectors(df, **options))


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(1000, 48)))
    above_threshold = make_vectors_at_cosine(originals[:600], 0.9 + 1e-9, rng)
    below_threshold = make_vectors_at_cosine(originals[600:], 0.9 - 1e-9, rng)
    vectors = np.vstack([originals, 3 * above_threshold, below_threshold])
    n_links = np.array(run_link_near_vectors(spark, vectors, leaf_size=16))[:, 1]
    expected = np.array(brute_force_clusters(vectors))[:, 1]
    assert (n_links <= expected).all() and n_links.sum() >= 0.98 * expected.sum() > 1000


def test_splits_dense_cluster_without_double_counting_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_VECTORS", 100)
    monkeypatch.setattr(embedding_dedup, "_ROWS_AT_ONCE", 32)
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.normal(size=(200, 16)))
    dense_cluster = make_vectors_at_cosine(np.tile(background[0], (300, 1)), 0.99, rng)
    angles = 0.3 * np.arange(8)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)])
    vectors = np.vstack(
        [background, dense_cluster, np.tile(dense_cluster[0], (200, 1)), chain]
    )
    assert run_link_near_vectors(spark, vectors, leaf_size=64) == brute_force_clusters(
        vectors
    )


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [
        *enumerate(invalid),
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (21, [1e300, 1.0]),
    ]
    rows += [(None, [1e-300, 0.0]), (22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0])]
    vectors = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "node", "n_links", "digest"
    )
    assert collect_sorted_tuples(cluster_similar_vectors(vectors)) == [
        *[(vec_id, 0, vec_id) for vec_id in range(len(invalid))],
        *[(vec_id, 3, 20) for vec_id in (20, 20, 21)],
        (22, 0, 22),
        (23, 0, 23),
        (None, 3, 20),
    ]
    assert cluster_similar_vectors(vectors.limit(0)).count() == 0


def test_sample_embeddings_match_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        np.stack(read_pandas_table(data_dir, "embeddings").embedding).astype(float)
    )
    assert collect_sorted_tuples(queries.embedding_components(spark, data_dir)) == [
        (vec_id, n_links, root, vec_id == root) for vec_id, n_links, root in expected
    ]
