import random
from itertools import pairwise
from pathlib import Path

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from stridemill.llm import skew
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.union_find import find_roots, union_pairs
from stridemill.sources.tables import create_local_dataframe
from tests.llm.support import find_component_roots
from tests.support import collect_sorted_tuples


def test_converges_quickly_on_path_star_and_random_graphs(spark, written_plans):
    rng = random.Random(3)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        (7, 7),
        (0, 1),
    ]
    edges += [(999, leaf) for leaf in range(500, 900)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]
    with CheckpointManager() as checkpoints:
        actual = dict(
            find_roots(
                create_local_dataframe(spark, edges, "a long, b long"), checkpoints
            ).collect()
        )
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in roots.items() if node != root}
    assert len(written_plans) <= 1 + 2 * 10


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_pairs_finds_connected_components(edges):
    roots = np.arange(20)
    union_pairs(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == find_component_roots(range(20), edges)


def test_salting_and_splitting_distribute_hot_key_without_losing_rows(
    spark, monkeypatch, as_on_a_cluster
):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")
    lookup_df = spark.range(2950).selectExpr("id AS key", "-id AS value")
    monkeypatch.setattr(skew, "MAX_ROWS_PER_JOIN_KEY", 50)
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", "id", 3000)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 1000
    )

    part_counts_df = (
        skew.split_skewed_groups(skewed_df, ["key"], "id", 3000, 300)
        .groupBy("key", "part")
        .count()
    )
    sizes = [size for *_, size in part_counts_df.collect()]
    assert (sum(sizes), len(sizes)) == (3000, 110) and max(sizes) < 360


def test_checkpoint_cleanup_deletes_intermediates_and_keeps_result(spark):
    with CheckpointManager() as checkpoints:
        intermediate_df = checkpoints.store(spark.range(3))
        result = checkpoints.result(intermediate_df)
    assert not any(
        Path(path.removeprefix("file:")).exists()
        for path in intermediate_df.inputFiles()
    )
    assert result.count() == 3
