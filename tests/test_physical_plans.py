"""Check the physical plan properties that let queries scale to large, skewed tables."""

import re

import pytest
from stridemill.queries import (
    datasets,
    evaluations,
    readings,
    result_files,
    runs,
    windows,
)
from stridemill.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

QUERIES = [
    windows.global_row_index,
    windows.window_features,
    windows.window_label_votes,
    windows.subject_windows,
    windows.window_size_sweep,
    readings.validate_readings,
    readings.channel_stats_by_label,
    readings.activity_bouts,
    readings.daily_activity_time,
    readings.feed_drift,
    evaluations.confusion_matrix,
    evaluations.report_averages,
    evaluations.model_comparison,
    evaluations.model_disagreement,
    evaluations.ensemble_vote,
    runs.run_overview,
    runs.metric_changes,
    runs.accuracy_by_parameter,
    runs.evaluation_lineage,
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_single_partition_cartesian_broadcast_or_python_nodes(
    spark, tiny_dir, query
):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert not re.findall("SinglePartition|Cartesian|Broadcast|Python", plan)


def test_windowing_shuffles_readings_once_and_never_by_subject_alone(spark, tiny_dir):
    plan = get_physical_plan(windows.window_features(spark, tiny_dir))
    plan_above_scan = re.sub(r"#\w+", "", plan[: plan.index("FileScan")])
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", plan_above_scan
    )
    assert shuffle_keys[1:] == ["subject_id, stretch_no"]


def test_label_votes_prune_channel_columns(spark, tiny_dir):
    plan = get_physical_plan(windows.window_label_votes(spark, tiny_dir))
    assert "ReadSchema: struct<subject_id:bigint,seq_no:bigint,label:int>" in plan


@pytest.mark.parametrize(
    "query", [datasets.undersample_balanced, datasets.stratified_split]
)
def test_sampling_pushes_down_label_filter_without_a_shuffle(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert "Exchange" not in plan and "PushedFilters: [In(label, [1,6,7])]" in plan


def test_leaderboard_applies_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(runs.experiment_leaderboard(spark, tiny_dir))
    assert re.search("WindowGroupLimit .* 3, Partial", plan)


def test_documents_are_parsed_once_without_a_shuffle(spark, tiny_dir):
    plan = get_physical_plan(result_files.result_file_winners(spark, tiny_dir))
    assert "Exchange" not in plan and plan.count("model_results") == 1
