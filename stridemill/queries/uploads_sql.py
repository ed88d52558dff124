"""DuckDB SQL equivalents of the queries in ``uploads``."""

from stridemill.queries.windows_sql import CHANNEL_LIST, build_window_ctes
from stridemill.schemas import CHANNELS

_NUMERIC_COLUMNS = (*CHANNELS, "label")
_RAW_CELL_EXPRS = ", ".join(
    f"nullif(nullif(cells[list_position(names, '{name}')], ''), 'NaN') AS {name}_cell"
    for name in ("timestamp", *_NUMERIC_COLUMNS)
)
_CHANNEL_CAST_EXPRS = ", ".join(
    f"try_cast({name}_cell AS DOUBLE) AS {name}" for name in CHANNELS
)
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_HAS_INVALID_DECIMAL = " OR ".join(
    f"NOT regexp_full_match({name}_cell, '{_DECIMAL_PATTERN}')"
    for name in _NUMERIC_COLUMNS
)
_ALL_CHANNELS_PRESENT = " AND ".join(f"{name} IS NOT NULL" for name in CHANNELS)

_PARSED_UPLOAD_CTES = rf"""
files AS (
    SELECT *,
        list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r?\n'),
            lambda line: line <> ''
        ) AS text_lines,
        string_split(text_lines[1], ',') AS names,
        row_number() OVER (PARTITION BY subject_id ORDER BY uploaded_at DESC, file_id DESC) AS age
    FROM subject_files
),
split_lines AS (
    SELECT file_id, names,
        string_split(unnest(text_lines[2:]), ',') AS cells,
        unnest(range(len(text_lines) - 1)) AS row_no
    FROM files
),
lines AS (
    SELECT file_id, row_no, timestamp_cell AS time_text, {_CHANNEL_CAST_EXPRS},
        try_cast(try_cast(label_cell AS DOUBLE) AS INT) AS label,
        len(cells) > len(names) AS surplus,
        {_HAS_INVALID_DECIMAL} OR label IS DISTINCT FROM try_cast(label_cell AS DOUBLE) AS bad
    FROM (SELECT *, {_RAW_CELL_EXPRS} FROM split_lines)
),
faults AS (
    SELECT file_id, count(*) AS n_lines, bool_or(surplus) AS any_surplus,
        min(row_no) FILTER (surplus OR bad) AS first_bad_row
    FROM lines GROUP BY file_id
),
report AS (
    SELECT file_id, subject_id, age, names, coalesce(n_lines, 0) AS n_lines, first_bad_row,
        CASE WHEN csv_text IS NULL THEN 'missing'
             WHEN names IS NULL THEN 'empty'
             WHEN any_surplus THEN 'surplus_fields'
             WHEN first_bad_row IS NOT NULL THEN 'bad_value'
             ELSE 'readable' END AS status
    FROM files LEFT JOIN faults USING (file_id)
),
in_force AS (
    SELECT subject_id, arg_min(file_id, age) AS file_id
    FROM report WHERE status = 'readable' GROUP BY subject_id
)"""

LATEST_FILE_READINGS = f"""
WITH {_PARSED_UPLOAD_CTES}
SELECT subject_id, row_no, time_text, {CHANNEL_LIST}, label
FROM report JOIN lines USING (file_id) WHERE age = 1 AND status = 'readable'
"""

FILE_STATUSES = f"""
WITH {_PARSED_UPLOAD_CTES}
SELECT file_id, subject_id, status, n_lines, first_bad_row,
    CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(
        list_filter({list(_NUMERIC_COLUMNS)}, lambda name: NOT list_contains(names, name)), ','
    ), '') END AS absent_columns,
    age = 1 AS is_latest
FROM report
"""

CURRENT_UPLOADS = f"""
WITH {_PARSED_UPLOAD_CTES}
SELECT subject_id, file_id, count(row_no) AS n_rows, count(label) AS n_labelled,
    count(*) FILTER ({_ALL_CHANNELS_PRESENT}) AS n_complete
FROM in_force LEFT JOIN lines USING (file_id) GROUP BY subject_id, file_id
"""

_CURRENT_WINDOW_CTES = build_window_ctes(
    "SELECT *, row_no // 20 AS window_no FROM in_force JOIN lines USING (file_id)",
    "subject_id, window_no, file_id",
)

FILE_WINDOWS = f"""
WITH {_PARSED_UPLOAD_CTES}, {_CURRENT_WINDOW_CTES}
SELECT subject_id, window_no, file_id, {CHANNEL_LIST}, label FROM windows WHERE label IN (1, 6, 7)
"""
