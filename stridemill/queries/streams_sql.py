"""DuckDB reference SQL for the final output of the ``streams`` jobs."""

from stridemill.queries.evaluations_sql import SCORABLE_CTE
from stridemill.queries.windows_sql import CHANNEL_LIST, READINGS_CTE, build_window_ctes
from stridemill.schemas import CHANNELS

_ALL_CHANNELS_PRESENT = " AND ".join(f"NOT isnan({name})" for name in CHANNELS)

STORED_READING_COUNTS = f"""
WITH {READINGS_CTE}
SELECT subject_id, count(*) AS n_rows, min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no,
    count(label) AS n_labelled, count(*) FILTER ({_ALL_CHANNELS_PRESENT}) AS n_complete,
    max(received_at) AS last_received_at
FROM readings GROUP BY subject_id
"""

_BLOCK_CTES = build_window_ctes(
    "SELECT *, seq_no // 20 - (seq_no % 20 < 0)::BIGINT AS block_no FROM readings",
    "subject_id, block_no",
    "max(received_at) AS completed_at",
)

COMPLETE_BLOCKS = f"""
WITH {READINGS_CTE}, {_BLOCK_CTES}
SELECT subject_id, block_no, {CHANNEL_LIST}, label, completed_at FROM windows
"""

HOURLY_LABEL_COUNTS = f"""
WITH {READINGS_CTE}
SELECT to_timestamp(floor(epoch(recorded_at) / 3600) * 3600) AS hour_start, label,
    count(*) AS n_readings,
    count(*) FILTER (epoch_us(received_at) - epoch_us(recorded_at) > 60e6) AS n_late
FROM readings WHERE label IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL
"""

SLIDING_ACCURACIES = f"""
WITH {SCORABLE_CTE}
SELECT to_timestamp((floor(epoch(scored_at) / 21600) - steps_back) * 21600) AS period_start,
    model_name, count(*) AS n, count(*) FILTER (is_right) AS n_correct,
    avg(is_right::INT) AS accuracy
FROM (SELECT *, unnest(range(4)) AS steps_back FROM scorable) GROUP BY ALL
"""

RECORDING_SESSIONS = f"""
WITH {READINGS_CTE},
pauses AS (
    SELECT *, epoch_us(recorded_at) - epoch_us(
        lag(recorded_at) OVER (PARTITION BY subject_id ORDER BY recorded_at)
    ) AS pause
    FROM readings WHERE recorded_at IS NOT NULL
),
members AS (
    SELECT *,
        count(*) FILTER (pause > 60e6) OVER (PARTITION BY subject_id ORDER BY recorded_at)
            AS session_no
    FROM pauses
)
SELECT subject_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
    count(*) AS n_readings, count(label) AS n_labelled
FROM members GROUP BY subject_id, session_no
"""
