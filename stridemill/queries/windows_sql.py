"""DuckDB SQL equivalents of the queries in ``windows``, and CTEs shared with other queries."""

from stridemill.schemas import CHANNELS

CHANNEL_LIST = ", ".join(CHANNELS)
ALL_FINITE = " AND ".join(f"coalesce(isfinite({name}), false)" for name in CHANNELS)
CHANNEL_MEAN_EXPRS = ", ".join(
    f"avg({name}) FILTER (NOT isnan({name})) AS {name}" for name in CHANNELS
)
_VALUE_COUNT_EXPR = " + ".join(
    f"count({name}) FILTER (NOT isnan({name}))" for name in CHANNELS
)

READINGS_CTE = "readings AS (SELECT DISTINCT * FROM sensor_readings)"

NUMBERED_READING_CTES = f"""{READINGS_CTE},
numbered AS (
    SELECT *,
        row_number() OVER (ORDER BY subject_id, seq_no) - 1 AS row_index,
        row_number() OVER (PARTITION BY subject_id ORDER BY seq_no) - 1 AS subject_row
    FROM readings
)"""


def build_window_ctes(
    source_sql: str, key: str, extra_aggs: str = "", size: str = "20"
) -> str:
    """Build the CTEs that aggregate the rows of ``source_sql`` by ``key`` into ``windows``."""
    return f"""
members AS ({source_sql}),
tallies AS (
    SELECT {key}, label, count(*) AS votes FROM members WHERE label IS NOT NULL GROUP BY ALL
),
winners AS (
    SELECT * FROM tallies
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY votes DESC, label) = 1
),
means AS (
    SELECT {key}, {CHANNEL_MEAN_EXPRS}, count(*) - count(label) AS n_unlabelled, {extra_aggs}
    FROM members GROUP BY {key} HAVING count(*) = {size}
),
windows AS (
    SELECT means.*, votes, CASE WHEN n_unlabelled = 0 THEN label END AS label
    FROM means LEFT JOIN winners USING ({key})
)"""


def _build_feed_window_ctes(extra_aggs: str = "") -> str:
    source_sql = "SELECT *, row_index // 20 AS window_id FROM numbered"
    return f"{NUMBERED_READING_CTES}, {build_window_ctes(source_sql, 'window_id', extra_aggs)}"


_CLASS_SIZE_CTES = f"""{_build_feed_window_ctes()},
selected AS (SELECT label, count(*) AS n FROM windows WHERE label IN (1, 6, 7) GROUP BY label),
balanced AS (SELECT label, min(n) OVER () AS n FROM selected)"""

SUBJECT_WINDOW_CTES = f"{NUMBERED_READING_CTES}, " + build_window_ctes(
    "SELECT *, subject_row // 20 AS window_no FROM numbered",
    "subject_id, window_no",
    "min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no",
)

READING_POSITIONS = f"""
WITH {NUMBERED_READING_CTES} SELECT subject_id, seq_no, row_index, subject_row FROM numbered
"""

SELECTED_WINDOWS = f"""
WITH {_build_feed_window_ctes()}
SELECT window_id, {CHANNEL_LIST}, label FROM windows WHERE label IN (1, 6, 7)
"""

_WINDOW_ORIGIN_EXPRS = f"""
    arg_min(subject_id, row_index) AS first_subject_id,
    arg_min(seq_no, row_index) AS first_seq_no,
    count(DISTINCT subject_id)::INT AS n_subjects,
    (120 - ({_VALUE_COUNT_EXPR}))::INT AS n_missing"""

WINDOW_MEANS = f"""
WITH {_build_feed_window_ctes(_WINDOW_ORIGIN_EXPRS)}
SELECT window_id, first_subject_id, first_seq_no, n_subjects, {CHANNEL_LIST}, n_missing
FROM windows
"""

WINDOW_VOTES = f"""
WITH {_build_feed_window_ctes()}
SELECT w.window_id, w.label,
    coalesce(w.votes, 0)::INT AS votes,
    count(t.label)::INT AS n_labels,
    w.n_unlabelled::INT AS n_unlabelled,
    count(*) FILTER (t.votes = w.votes) > 1 AS tied
FROM windows w LEFT JOIN tallies t USING (window_id)
GROUP BY w.window_id, w.label, w.votes, w.n_unlabelled
"""

SUBJECT_WINDOWS = f"""
WITH {SUBJECT_WINDOW_CTES}
SELECT subject_id, window_no, first_seq_no, last_seq_no, {CHANNEL_LIST}, label FROM windows
"""

LABEL_SHARES = f"""
WITH {_CLASS_SIZE_CTES},
counts AS (
    SELECT 'raw' AS stage, label, count(*) AS n FROM readings WHERE label IS NOT NULL GROUP BY label
    UNION ALL SELECT 'selected', * FROM selected
    UNION ALL SELECT 'balanced', * FROM balanced
)
SELECT *, n / sum(n) OVER (PARTITION BY stage) AS share FROM counts
"""

STAGE_SIZES = f"""
WITH {_CLASS_SIZE_CTES},
total AS (SELECT coalesce(sum(n), 0)::BIGINT AS n FROM balanced)
SELECT 'delivered' AS stage, count(*) AS n_rows FROM sensor_readings
UNION ALL SELECT 'raw', count(*) FROM readings
UNION ALL SELECT 'windowed', count(*) FROM windows
UNION ALL SELECT 'selected', coalesce(sum(n), 0)::BIGINT FROM selected
UNION ALL SELECT 'balanced', n FROM total
UNION ALL SELECT 'train', 7 * n // 10 FROM total
UNION ALL SELECT 'test', (3 * n + 9) // 10 FROM total
"""

PREPROCESSING_METRICS = f"""
WITH {_CLASS_SIZE_CTES},
figures AS (
    SELECT 'raw_data_size' AS entry_key, count(*) AS n FROM readings
    UNION ALL SELECT 'processed_data_size', coalesce(sum(n), 0) FROM balanced
    UNION ALL SELECT 'class_' || label || '_count', n FROM balanced
)
SELECT entry_key, 'data_preprocessing' AS run_name, 'metric' AS kind, n::DOUBLE AS value_double
FROM figures
"""

_MULTI_SIZE_WINDOW_CTES = build_window_ctes(
    """SELECT *, row_index // window_size AS window_id
    FROM (SELECT *, unnest([10, 20, 50, 100]) AS window_size FROM numbered)""",
    "window_size, window_id",
    size="window_size",
)

WINDOW_SIZE_YIELDS = f"""
WITH {NUMBERED_READING_CTES}, {_MULTI_SIZE_WINDOW_CTES},
counts AS (
    SELECT window_size, label IN (1, 6, 7) AS chosen, count(*) AS n,
        count(*) FILTER (votes = window_size) AS n_pure
    FROM windows GROUP BY window_size, label
)
SELECT window_size,
    coalesce(sum(n), 0)::BIGINT AS n_windows,
    coalesce(sum(n_pure), 0)::BIGINT AS n_pure,
    coalesce(sum(n) FILTER (chosen), 0)::BIGINT AS n_selected,
    coalesce(min(n) FILTER (chosen) * count(*) FILTER (chosen), 0) AS n_balanced
FROM (SELECT unnest([10, 20, 50, 100]) AS window_size) LEFT JOIN counts USING (window_size)
GROUP BY window_size
"""
