"""DuckDB reference SQL for the ``evaluations`` queries."""

_MODEL_ORDER = """
    list_position(['random_forest', 'logistic_regression', 'svm'], model_name) NULLS LAST,
    model_name
"""

SCORABLE_CTE = """scorable AS (
    SELECT DISTINCT *, label = prediction AS is_right
    FROM window_predictions WHERE label IS NOT NULL AND prediction IS NOT NULL
)"""

_ACCURACY_CTES = f"""{SCORABLE_CTE},
accuracies AS (
    SELECT eval_id, model_name, count(*) AS n, count(*) FILTER (is_right) AS n_correct,
        n_correct / n AS accuracy
    FROM scorable GROUP BY eval_id, model_name
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY eval_id ORDER BY accuracy DESC, {_MODEL_ORDER}) AS place,
        (count(*) OVER (PARTITION BY eval_id))::INT AS n_models,
        (count(*) OVER (PARTITION BY eval_id, accuracy))::INT AS n_tied
    FROM accuracies
)"""

_REPORT_CTES = f"""{_ACCURACY_CTES},
classes AS (
    SELECT eval_id, model_name, label AS code FROM scorable
    UNION SELECT eval_id, model_name, prediction FROM scorable
),
cells AS (SELECT eval_id, model_name, label, prediction, count(*) AS n FROM scorable GROUP BY ALL),
grid AS (
    SELECT eval_id, model_name, label, prediction, coalesce(n, 0) AS n
    FROM (SELECT eval_id, model_name, code AS label FROM classes)
    JOIN (SELECT eval_id, model_name, code AS prediction FROM classes) USING (eval_id, model_name)
    LEFT JOIN cells USING (eval_id, model_name, label, prediction)
),
margins AS (
    SELECT eval_id, model_name, code,
        sum(n) FILTER (label = code AND prediction = code) AS hits,
        sum(n) FILTER (prediction = code) AS predicted,
        (sum(n) FILTER (label = code))::BIGINT AS support
    FROM classes JOIN grid USING (eval_id, model_name) GROUP BY ALL
),
scores AS (
    SELECT eval_id, model_name, code AS label,
        if(hits = 0, 0, hits / predicted) AS precision_score,
        if(hits = 0, 0, hits / support) AS recall_score,
        if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score,
        support
    FROM margins
),
averages AS (
    SELECT eval_id, model_name, scope,
        sum(weight * precision_score) / sum(weight) AS precision_score,
        sum(weight * recall_score) / sum(weight) AS recall_score,
        sum(weight * f1_score) / sum(weight) AS f1_score,
        sum(support)::BIGINT AS support
    FROM (
        SELECT *, 'macro avg' AS scope, 1 AS weight FROM scores
        UNION ALL SELECT *, 'weighted avg', support FROM scores
    )
    GROUP BY eval_id, model_name, scope
)"""

MODEL_ACCURACIES = f"WITH {_ACCURACY_CTES} SELECT * FROM accuracies"

CONFUSION_MATRICES = f"""
WITH {_REPORT_CTES} SELECT grid.*, accuracy FROM grid JOIN accuracies USING (eval_id, model_name)
"""

CLASS_SCORES = f"WITH {_REPORT_CTES} SELECT * FROM scores"

SCORE_AVERAGES = f"WITH {_REPORT_CTES} SELECT * FROM averages"

REPORT_ENTRIES = f"""
WITH {_REPORT_CTES},
report AS (
    SELECT * FROM averages
    UNION ALL SELECT * REPLACE (label::VARCHAR AS label) FROM scores
)
SELECT eval_id, model_name,
    scope || '_' || unnest(['precision', 'recall', 'f1-score', 'support']) AS entry_key,
    unnest([precision_score, recall_score, f1_score, support::DOUBLE]) AS value_double
FROM report
"""

BEST_MODELS = f"""
WITH {_ACCURACY_CTES}
SELECT eval_id, model_name, accuracy, n_models, n_tied FROM ranked WHERE place = 1
"""

MODEL_COMPARISON = f"""
WITH {_ACCURACY_CTES}
SELECT model_name,
    sum(n_correct) / sum(n) AS accuracy,
    printf('%.4f', (20000 * sum(n_correct) + sum(n)) // (2 * sum(n)) / 10000) AS accuracy_text,
    count(*) AS n_evals,
    avg(ranked.accuracy) AS mean_accuracy,
    min(ranked.accuracy) AS worst_accuracy,
    max(ranked.accuracy) AS best_accuracy,
    count(*) FILTER (place = 1) AS wins
FROM ranked GROUP BY model_name
"""

DOCUMENT_METRIC_VALUES = f"""
WITH {_REPORT_CTES},
matrix_rows AS (
    SELECT eval_id, model_name, label, list(n ORDER BY prediction) AS counts FROM grid GROUP BY ALL
),
matrices AS (
    SELECT eval_id, model_name,
        replace(list(label ORDER BY label)::VARCHAR, ' ', '') AS class_list,
        replace(list(counts ORDER BY label)::VARCHAR, ' ', '') AS matrix_text
    FROM matrix_rows GROUP BY ALL
),
f1 AS (
    SELECT eval_id, model_name,
        max(f1_score) FILTER (scope = 'macro avg') AS macro_f1,
        max(f1_score) FILTER (scope = 'weighted avg') AS weighted_f1
    FROM averages GROUP BY ALL
)
SELECT eval_id, model_name, accuracy, macro_f1, weighted_f1, class_list, matrix_text
FROM accuracies JOIN f1 USING (eval_id, model_name) JOIN matrices USING (eval_id, model_name)
"""

EVALUATION_ENTRIES = f"""
WITH {_ACCURACY_CTES}
SELECT eval_id, model_name || '_accuracy' AS entry_key, 'metric' AS kind,
    accuracy AS value_double, NULL::VARCHAR AS value_string
FROM ranked WHERE model_name <> 'best'
UNION ALL SELECT eval_id, 'best_accuracy', 'metric', accuracy, NULL FROM ranked WHERE place = 1
UNION ALL SELECT eval_id, 'best_model', 'param', NULL, model_name FROM ranked WHERE place = 1
"""

SUBJECT_ACCURACIES = f"""
WITH {SCORABLE_CTE},
totals AS (
    SELECT model_name, subject_id, count(*) AS n, avg(is_right::INT) AS accuracy
    FROM scorable WHERE subject_id IS NOT NULL GROUP BY ALL
),
mistakes AS (
    SELECT model_name, subject_id, label, prediction, count(*) AS times
    FROM scorable WHERE NOT is_right GROUP BY model_name, subject_id, label, prediction
    QUALIFY row_number() OVER (
        PARTITION BY model_name, subject_id ORDER BY times DESC, label, prediction
    ) = 1
)
SELECT totals.*, label AS error_label, prediction AS error_prediction,
    coalesce(times, 0) AS error_count
FROM totals LEFT JOIN mistakes USING (model_name, subject_id)
"""

PAIRWISE_OUTCOMES = f"""
WITH {SCORABLE_CTE}
SELECT eval_id, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    count(*) FILTER (a.prediction <> b.prediction) AS n_differ
FROM scorable a JOIN scorable b USING (eval_id, window_no, label)
WHERE a.model_name < b.model_name GROUP BY ALL
"""

ENSEMBLE_ACCURACIES = f"""
WITH {_ACCURACY_CTES},
votes AS (
    SELECT eval_id, label = prediction AS is_right, count(*) OVER one_window = 1 AS unanimous
    FROM (SELECT eval_id, window_no, label, prediction, count(*) AS n FROM scorable GROUP BY ALL)
    WINDOW one_window AS (PARTITION BY eval_id, window_no, label)
    QUALIFY row_number() OVER (one_window ORDER BY n DESC, prediction) = 1
),
singles AS (SELECT eval_id, max(accuracy) AS best FROM accuracies GROUP BY eval_id)
SELECT eval_id, count(*) AS n_windows, count(*) FILTER (unanimous) AS n_unanimous,
    avg(is_right::INT) AS vote_accuracy, max(best) AS best_single_accuracy
FROM votes JOIN singles USING (eval_id) GROUP BY eval_id
"""
