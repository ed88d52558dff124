"""DuckDB reference SQL for the ``runs`` queries."""

_CURRENT_ENTRY_CTES = """entries AS (
    SELECT run_id, kind, entry_key, entry_id,
        CASE WHEN NOT isnan(value_double) THEN value_double END AS value_double,
        value_string, logged_at
    FROM run_entries
    QUALIFY row_number() OVER (
        PARTITION BY run_id, kind, entry_key ORDER BY logged_at DESC, entry_id DESC
    ) = 1
),
metrics AS (
    SELECT run_id, entry_key, value_double AS value
    FROM entries WHERE kind = 'metric' AND isfinite(value_double)
),
params AS (
    SELECT run_id, entry_key, value_string AS value
    FROM entries WHERE kind = 'param' AND value_string IS NOT NULL
),
runs AS (
    SELECT r.*,
        (SELECT value FROM params WHERE run_id = r.run_id AND entry_key = 'model_type') model_type,
        (SELECT value FROM metrics WHERE run_id = r.run_id AND entry_key = 'accuracy') accuracy
    FROM tracking_runs r
),
successive AS (
    SELECT run_id, lag(run_id) OVER (
        PARTITION BY experiment_name, run_name ORDER BY started_at, run_id
    ) AS previous_run_id
    FROM tracking_runs WHERE status = 'FINISHED' AND run_name IS NOT NULL
    QUALIFY previous_run_id IS NOT NULL
)"""


def _build_run_comparison_sql(cte_name: str) -> str:
    return f"""
    SELECT run_id, entry_key, previous_run_id, old_value, new_value
    FROM (
        SELECT s.*, entry_key, value AS old_value
        FROM successive s JOIN {cte_name} v ON v.run_id = s.previous_run_id
    ) FULL JOIN (
        SELECT s.*, entry_key, value AS new_value FROM successive s JOIN {cte_name} USING (run_id)
    ) USING (run_id, previous_run_id, entry_key)"""


CURRENT_ENTRIES = f"WITH {_CURRENT_ENTRY_CTES} SELECT * FROM entries"

RUN_OVERVIEW = f"""
WITH {_CURRENT_ENTRY_CTES}
SELECT run_id, experiment_name, run_name, status,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    (SELECT count(*) FROM entries WHERE run_id = r.run_id AND kind = 'param') AS n_params,
    (SELECT count(*) FROM entries WHERE run_id = r.run_id AND kind = 'metric') AS n_metrics,
    (SELECT count(*) FROM entries WHERE run_id = r.run_id AND kind = 'artifact') AS n_artifacts,
    model_type, accuracy,
    (SELECT value FROM metrics WHERE run_id = r.run_id AND entry_key = 'train_size') AS train_size,
    (SELECT value FROM metrics WHERE run_id = r.run_id AND entry_key = 'test_size') AS test_size
FROM runs r
"""

LEADERBOARD = f"""
WITH {_CURRENT_ENTRY_CTES}
SELECT experiment_name,
    (row_number() OVER (
        PARTITION BY experiment_name ORDER BY accuracy DESC, started_at, run_id
    ))::INT AS place,
    run_id, model_type, accuracy
FROM runs WHERE status = 'FINISHED' AND accuracy IS NOT NULL QUALIFY place <= 3
"""

METRIC_CHANGES = f"""
WITH {_CURRENT_ENTRY_CTES} SELECT *, new_value - old_value AS delta FROM ({_build_run_comparison_sql("metrics")})
"""

PARAM_CHANGES = f"""
WITH {_CURRENT_ENTRY_CTES} SELECT * FROM ({_build_run_comparison_sql("params")}) WHERE old_value IS DISTINCT FROM new_value
"""

PARAMETER_ACCURACIES = f"""
WITH {_CURRENT_ENTRY_CTES}
SELECT model_type, entry_key AS param_key, value AS param_value, count(*) AS n_runs,
    avg(accuracy) AS mean_accuracy, max(accuracy) AS best_accuracy,
    first(run_id ORDER BY accuracy DESC, run_id) AS best_run_id
FROM runs JOIN params USING (run_id)
WHERE status = 'FINISHED' AND accuracy IS NOT NULL AND model_type IS NOT NULL
    AND entry_key <> 'model_type'
GROUP BY ALL
"""

LINEAGE = f"""
WITH {_CURRENT_ENTRY_CTES},
finished AS (FROM tracking_runs WHERE status = 'FINISHED'),
sources AS (
    SELECT r.run_id, s.run_name AS source_name, s.run_id AS source_id
    FROM finished r
    JOIN finished s ON s.experiment_name = r.experiment_name AND s.ended_at <= r.started_at
    QUALIFY row_number() OVER (
        PARTITION BY r.run_id, s.run_name ORDER BY s.ended_at DESC, s.run_id DESC
    ) = 1
),
evaluated AS (
    SELECT run_id, unnest(['random_forest', 'logistic_regression', 'svm']) AS model_name
    FROM finished WHERE run_name = 'model_evaluation'
)
SELECT e.run_id, e.model_name, t.source_id AS training_run_id, p.source_id AS preprocessing_run_id,
    own.value AS evaluation_accuracy, trained.value AS training_accuracy,
    sized.value AS processed_data_size, own.value = trained.value AS agrees
FROM evaluated e
LEFT JOIN sources t ON t.run_id = e.run_id AND t.source_name = 'training_' || e.model_name
LEFT JOIN sources p ON p.run_id = t.source_id AND p.source_name = 'data_preprocessing'
LEFT JOIN metrics own ON own.run_id = e.run_id AND own.entry_key = e.model_name || '_accuracy'
LEFT JOIN metrics trained ON trained.run_id = t.source_id AND trained.entry_key = 'accuracy'
LEFT JOIN metrics sized ON sized.run_id = p.source_id AND sized.entry_key = 'processed_data_size'
"""
