import re

import pytest

from stridemill.llm import mixing, queries, queries_sql
from stridemill.llm.mixing import MixConfig, mix_sources, plan_mix
from stridemill.sources.tables import create_local_dataframe
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_tuples

SCHEMA = "doc_id long, source string, text string"


def make_corpus(spark, sizes_by_source):
    source_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return create_local_dataframe(
        spark, [(i, s, "w " * n) for i, (s, n) in enumerate(source_sizes)], SCHEMA
    )


def assert_near_targets(plan):
    for _, rows in plan.groupby("source", dropna=False):
        target = rows.target.iloc[0]
        source_size = rows.source_size.iloc[0]
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2 + 1e-6
        assert (abs(rows.n_copies - target / max(source_size, 1)) < 1).all()
    assert (
        plan.taken == plan["size"] * plan.n_copies
    ).all() and plan.n_copies.max() <= 3


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 5, 2, 1, 5 and 2. Capping "Z" and "é" then pushes
    # "a" over its cap.
    sizes = {None: [10] * 42, "é": [0], "b": [10] * 50, "a": [10] * 7, "Z": [10]}
    plan = plan_mix(make_corpus(spark, sizes)).toPandas()
    targets = plan.fillna({"source": "null"}).groupby("source").target.first().to_dict()
    assert targets == pytest.approx(
        {"Z": 30, "a": 210, "b": 760 / 3, "é": 0, "null": 1520 / 3}
    )
    assert_near_targets(plan)


def test_deep_tree_meets_target_without_size_bias(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(mixing, "FAN_IN", 10)
    docs = make_corpus(spark, {"hot": [1, 5, 40] * 2000, "cold": [23] * 4000})
    config = MixConfig({"hot": 0.3, "cold": 1.7})
    plan = plan_mix(docs, config).sort("doc_id").toPandas()
    assert_near_targets(plan)
    rates = plan.groupby("size").n_copies.mean().to_dict()
    assert rates == pytest.approx({1: 0.3, 5: 0.3, 40: 0.3, 23: 1.7}, abs=0.035)
    assert plan_mix(docs.repartition(5), config).sort("doc_id").toPandas().equals(plan)


def test_edge_case_rows_are_upsampled_with_all_columns(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        (None, "a", "x\xa0y"),
        *[(3, "a", "x\vy")] * 2,
    ]
    rows += [(4, None, "w " * 200_000), (5, "b", "unwanted")]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "unit", "row", "n_copies"
    )
    config = MixConfig({"a": 1, None: 1}, share=9)
    sizes = collect_sorted_tuples(plan_mix(docs, config), "doc_id", "size", "n_copies")
    assert sizes[:4] == [(1, 0, 3), (2, 0, 3), (3, 2, 3), (3, 2, 3)]
    assert sizes[4:] == [(4, 200_000, 3), (5, 1, 0), (None, 1, 3)]
    included = docs.where("NOT source <=> 'b'")
    assert collect_sorted_tuples(mix_sources(docs, config)) == collect_sorted_tuples(
        included.union(included).union(included)
    )
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixes_sample_documents_without_python_udfs(spark, data_dir, written_plans):
    plan = queries.source_mix(spark, data_dir).toArrow()
    sizes = run_sql(data_dir, queries_sql.DOCUMENT_SIZES)
    assert_same_table(plan.select(sizes.column_names), sizes)
    plan = plan.to_pandas()
    assert_near_targets(plan)
    targets = plan.groupby("source").target.first()
    weights = ([5, 2, 1] * 7)[: len(targets)]
    assert list(targets) == pytest.approx(
        [plan["size"].sum() * w / sum(weights) for w in weights]
    )
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )
