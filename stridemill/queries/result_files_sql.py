"""DuckDB reference SQL for the ``result_files`` queries. Assumes no duplicate JSON keys."""

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT')"

_MODEL_RESULT_CTES = f"""documents AS (
    SELECT result_id, json_text,
        CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\\s*\\{{')
            THEN json_text END AS document
    FROM result_files
),
models AS (
    SELECT result_id, member.key AS model_name, member.id AS place, member.value AS result,
        CASE WHEN json_type(member.value, '$.accuracy') IN {_NUMBER_TYPES}
            THEN json_extract(member.value, '$.accuracy')::DOUBLE END AS accuracy
    FROM documents, json_each(document) AS member WHERE member.type = 'OBJECT'
)"""

DOCUMENT_METRICS = f"""
WITH {_MODEL_RESULT_CTES}
SELECT result_id, model_name, 'overall' AS scope, 'accuracy' AS metric, accuracy AS metric_value
FROM models WHERE accuracy IS NOT NULL
UNION ALL
SELECT result_id, model_name, entry.key, figure.key, figure.value::DOUBLE
FROM models,
    json_each(json_extract(result, '$.classification_report')) AS entry,
    json_each(entry.value) AS figure
WHERE json_type(result, '$.classification_report') = 'OBJECT'
    AND figure.key IN ('precision', 'recall', 'f1-score', 'support')
    AND figure.type IN {_NUMBER_TYPES}
"""

DOCUMENT_BEST_MODELS = f"""
WITH {_MODEL_RESULT_CTES}
SELECT result_id,
    CASE WHEN json_text IS NULL THEN 'missing' WHEN document IS NULL THEN 'malformed' ELSE 'ok' END
        AS status,
    count(accuracy)::INT AS n_models,
    first(model_name ORDER BY accuracy DESC, place) FILTER (accuracy IS NOT NULL) AS best_model,
    max(accuracy) AS best_accuracy
FROM documents LEFT JOIN models USING (result_id) GROUP BY ALL
"""
