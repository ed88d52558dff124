"""Compare each query that has an exact result against its DuckDB SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stridemill.errors import MissingInputError
from stridemill.queries import (
    datasets,
    datasets_sql,
    evaluations,
    evaluations_sql,
    readings,
    readings_sql,
    result_files,
    result_files_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
    windows,
    windows_sql,
)
from stridemill.schemas import TABLES
from stridemill.session import session_settings
from tests.support import CLUSTER_LIKE_CONF, add_rows, assert_same_table, run_sql

SQL_BY_QUERY = {
    uploads.ingest_subject_files: uploads_sql.LATEST_FILE_READINGS,
    uploads.file_load_report: uploads_sql.FILE_STATUSES,
    uploads.upsert_subject_files: uploads_sql.CURRENT_UPLOADS,
    uploads.stream_file_windows: uploads_sql.FILE_WINDOWS,
    windows.global_row_index: windows_sql.READING_POSITIONS,
    windows.windowed_dataset: windows_sql.SELECTED_WINDOWS,
    windows.window_features: windows_sql.WINDOW_MEANS,
    windows.window_label_votes: windows_sql.WINDOW_VOTES,
    windows.subject_windows: windows_sql.SUBJECT_WINDOWS,
    windows.label_distribution: windows_sql.LABEL_SHARES,
    windows.stage_sizes: windows_sql.STAGE_SIZES,
    windows.preprocessing_run_log: windows_sql.PREPROCESSING_METRICS,
    windows.window_size_sweep: windows_sql.WINDOW_SIZE_YIELDS,
    datasets.processed_csv_roundtrip: datasets_sql.PROCESSED_ROWS,
    datasets.encoded_feature_matrix: datasets_sql.ENCODED_FEATURES,
    evaluations.accuracy_by_model: evaluations_sql.MODEL_ACCURACIES,
    evaluations.confusion_matrix: evaluations_sql.CONFUSION_MATRICES,
    evaluations.class_report: evaluations_sql.CLASS_SCORES,
    evaluations.report_averages: evaluations_sql.SCORE_AVERAGES,
    evaluations.best_model: evaluations_sql.BEST_MODELS,
    evaluations.model_comparison: evaluations_sql.MODEL_COMPARISON,
    evaluations.accuracy_by_subject: evaluations_sql.SUBJECT_ACCURACIES,
    evaluations.model_disagreement: evaluations_sql.PAIRWISE_OUTCOMES,
    evaluations.ensemble_vote: evaluations_sql.ENSEMBLE_ACCURACIES,
    evaluations.evaluation_results_json: evaluations_sql.DOCUMENT_METRIC_VALUES,
    evaluations.report_metrics_log: evaluations_sql.REPORT_ENTRIES,
    evaluations.evaluation_run_log: evaluations_sql.EVALUATION_ENTRIES,
    readings.validate_readings: readings_sql.FAULT_COUNTS,
    readings.subject_label_sets: readings_sql.LABEL_SETS,
    readings.channel_stats_by_label: readings_sql.CHANNEL_STATISTICS,
    readings.activity_bouts: readings_sql.BOUTS,
    readings.activity_transitions: readings_sql.TRANSITIONS,
    readings.sensor_outages: readings_sql.OUTAGES,
    readings.daily_activity_time: readings_sql.DAILY_DURATIONS,
    runs.merge_run_entries: runs_sql.CURRENT_ENTRIES,
    runs.run_overview: runs_sql.RUN_OVERVIEW,
    runs.experiment_leaderboard: runs_sql.LEADERBOARD,
    runs.metric_changes: runs_sql.METRIC_CHANGES,
    runs.param_changes: runs_sql.PARAM_CHANGES,
    runs.accuracy_by_parameter: runs_sql.PARAMETER_ACCURACIES,
    runs.evaluation_lineage: runs_sql.LINEAGE,
    result_files.flatten_result_files: result_files_sql.DOCUMENT_METRICS,
    result_files.result_file_winners: result_files_sql.DOCUMENT_BEST_MODELS,
    streams.stream_ingest_readings: streams_sql.STORED_READING_COUNTS,
    streams.stream_subject_windows: streams_sql.COMPLETE_BLOCKS,
    streams.stream_label_counts: streams_sql.HOURLY_LABEL_COUNTS,
    streams.stream_model_accuracy: streams_sql.SLIDING_ACCURACIES,
    streams.stream_recording_sessions: streams_sql.RECORDING_SESSIONS,
}

QUERIES_REQUIRING_INPUT = {uploads.ingest_subject_files, windows.windowed_dataset}

pytestmark = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        add_rows(tables_dir, table_name, [])
    return str(tables_dir)


def run_selected(request, spark, data_dir, test_func):
    """Run a test's selected queries concurrently, as small jobs spend most of their time idle."""
    items = [item for item in request.session.items if item.function is test_func]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_func: query_func(spark, data_dir).toArrow(), query
            )
            for query in (item.callspec.params["query"] for item in items)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, data_dir):
    return run_selected(request, spark, data_dir, test_on_sample_tables)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        return run_selected(request, spark, odd_dir, test_on_odd_tables)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected(request, spark, empty_dir, test_on_empty_tables)


def test_on_sample_tables(query, on_sample, data_dir):
    assert_same_table(on_sample[query].result(), run_sql(data_dir, SQL_BY_QUERY[query]))


def test_on_odd_tables(query, on_odd, odd_dir):
    expected = run_sql(odd_dir, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_table(on_odd[query].result(), expected)


def test_on_empty_tables(query, on_empty, empty_dir):
    if query in QUERIES_REQUIRING_INPUT:
        with pytest.raises(MissingInputError):
            on_empty[query].result()
    else:
        assert_same_table(
            on_empty[query].result(), run_sql(empty_dir, SQL_BY_QUERY[query])
        )
