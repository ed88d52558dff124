import math

import numpy as np
import pytest

from stridemill.llm import queries, queries_sql, vector_search
from stridemill.llm.vector_search import ApproximationFile, top_k
from stridemill.operators import joins
from stridemill.sources.tables import create_local_dataframe
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_tuples

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(candidate_rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in candidate_rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return results


@pytest.mark.parametrize("largest", [1, 100, 10**9])
def test_many_blocks_ties_and_large_values_match_brute_force(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 6 * 80)
    monkeypatch.setattr(vector_search, "BLOCKS_PER_STRIPE", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (400, 6))
    vectors[100:250] = vectors[0]
    vectors[200:250, 0] += np.arange(50) % 3
    rows = list(enumerate(vectors.tolist()))
    df = create_local_dataframe(spark, rows[::-1], SCHEMA).coalesce(2)
    assert collect_sorted_tuples(
        top_k(df, df.filter("vec_id % 2 = 0"), 5)
    ) == brute_force_top_k(rows, rows[::2], 5)


def test_score_bounds_prune_most_exact_vector_reads(monkeypatch):
    vectors = np.random.default_rng(0).normal(0, 32, (5000, 64)).astype(np.int64)
    read_counts = []
    original_refine = ApproximationFile.refine

    def spy_refine(*args):
        refined = original_refine(*args)
        read_counts.append(len(refined[0]))
        return refined

    monkeypatch.setattr(ApproximationFile, "refine", spy_refine)
    block = ApproximationFile.build(np.arange(5000), vectors)
    assert sum(map(len, block.search(np.arange(20), vectors[:20], 5))) == 100
    assert sum(read_counts) < 0.02 * 20 * 5000


def test_top_k_handles_edge_cases_and_skips_invalid_rows(spark):
    valid_rows = [(0, [1, 2]), (1, [3]), (2, []), (3, [-1, -1, 9]), (3, [-1, -1, 9])]
    invalid_rows = [(None, [9, 9]), (4, None), (5, [1, None]), (6, [2**62, 2**62])]
    df = with_conflicting_columns(
        create_local_dataframe(spark, valid_rows + invalid_rows, SCHEMA),
        "score",
        "rank",
    )
    assert collect_sorted_tuples(top_k(df, df, 9)) == brute_force_top_k(
        valid_rows, valid_rows[:-1], 9
    )
    single_row_df = df.filter("vec_id = 0")
    for candidates_df, queries_df in (
        (single_row_df, single_row_df),
        (df.limit(0), df),
        (df, df.limit(0)),
    ):
        assert top_k(candidates_df, queries_df, 5).count() == 0


def test_floors_embeddings_and_drops_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.999]),
        (2, [math.nan, 1.0]),
        (50, [-math.inf, 1.0]),
    ]
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_sorted_tuples(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * 128 - 255)
    ]


def test_sample_embeddings_match_sql(spark, data_dir):
    expected = run_sql(data_dir, queries_sql.NEAREST_EMBEDDINGS)
    assert_same_table(queries.nearest_embeddings(spark, data_dir).toArrow(), expected)
