"""DuckDB reference SQL for the exact (non-approximate) ``readings`` queries."""

from stridemill.queries.windows_sql import (
    ALL_FINITE,
    CHANNEL_LIST,
    NUMBERED_READING_CTES,
    READINGS_CTE,
)
from stridemill.schemas import CHANNELS

FAULT_COUNTS = f"""
WITH readings AS (SELECT *, count(*) AS deliveries FROM sensor_readings GROUP BY ALL),
steps AS (
    SELECT *, {ALL_FINITE} AS finite,
        seq_no > lag(seq_no) OVER recording + 1 AS after_gap,
        recorded_at < lag(recorded_at) OVER recording AS clock_back
    FROM readings WINDOW recording AS (PARTITION BY subject_id ORDER BY seq_no)
)
SELECT subject_id, sum(deliveries)::BIGINT AS n_delivered, count(*) AS n_readings,
    count(*) FILTER (NOT finite) AS n_bad_channel,
    count(*) FILTER (label IS NULL) AS n_unlabelled,
    count(*) FILTER (label NOT BETWEEN 1 AND 8) AS n_unknown_label,
    count(*) FILTER (recorded_at IS NULL) AS n_no_clock,
    count(*) FILTER (after_gap) AS n_gaps,
    count(*) FILTER (clock_back) AS n_clock_back,
    count(*) FILTER (finite AND label BETWEEN 1 AND 8) AS n_valid
FROM steps GROUP BY subject_id
"""

LABEL_SETS = """
SELECT subject_id,
    coalesce(string_agg(label::VARCHAR, ',' ORDER BY label), '') AS label_list,
    count(label)::INT AS n_labels,
    count(*) FILTER (label IN (1, 6, 7)) = 3 AS has_all_selected
FROM (SELECT DISTINCT subject_id, label FROM sensor_readings) GROUP BY subject_id
"""

CHANNEL_STATISTICS = f"""
WITH {READINGS_CTE},
cells AS (
    SELECT label, unnest({list(CHANNELS)}) AS channel, unnest([{CHANNEL_LIST}]) AS cell
    FROM readings WHERE label IS NOT NULL
)
SELECT label, channel, count(x) AS n_values, count(*) - count(x) AS n_missing,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(cell) THEN cell END AS x FROM cells) GROUP BY label, channel
"""

BOUTS = f"""
WITH {NUMBERED_READING_CTES},
islands AS (
    SELECT *,
        subject_row - row_number() OVER (PARTITION BY subject_id, label ORDER BY seq_no) AS run
    FROM numbered WHERE label IS NOT NULL
),
bouts AS (
    SELECT subject_id, label, min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no,
        count(*) AS n_readings
    FROM islands GROUP BY subject_id, label, run
)
SELECT subject_id, row_number() OVER recording - 1 AS bout_no, label, first_seq_no, last_seq_no,
    n_readings, lead(label) OVER recording AS next_label
FROM bouts WINDOW recording AS (PARTITION BY subject_id ORDER BY first_seq_no)
"""

TRANSITIONS = f"""
SELECT label, next_label, count(*) AS n_changes, count(DISTINCT subject_id) AS n_subjects,
    avg(n_readings) AS mean_readings_before,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM ({BOUTS}) WHERE next_label <> label GROUP BY label, next_label
"""

OUTAGES = f"""
WITH {NUMBERED_READING_CTES},
states AS (
    SELECT *,
        (isfinite(back_x) OR isfinite(back_y) OR isfinite(back_z)) IS NOT TRUE AS back,
        (isfinite(thigh_x) OR isfinite(thigh_y) OR isfinite(thigh_z)) IS NOT TRUE AS thigh,
        CASE WHEN back AND thigh THEN 'both' WHEN back THEN 'back' WHEN thigh THEN 'thigh' END
            AS sensor
    FROM numbered
),
islands AS (
    SELECT *,
        subject_row - row_number() OVER (PARTITION BY subject_id, sensor ORDER BY seq_no) AS run
    FROM states WHERE sensor IS NOT NULL
)
SELECT subject_id, min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no, sensor,
    count(*) AS n_readings
FROM islands GROUP BY subject_id, sensor, run
"""

DAILY_DURATIONS = f"""
WITH {READINGS_CTE},
counts AS (
    SELECT subject_id, make_timestamp(epoch_us(recorded_at))::DATE AS recorded_on, label,
        count(*) AS n_readings
    FROM readings WHERE label IS NOT NULL AND recorded_at IS NOT NULL GROUP BY ALL
)
SELECT *, n_readings / 50 AS duration_seconds,
    n_readings / sum(n_readings) OVER (PARTITION BY subject_id, recorded_on) AS share
FROM counts
"""
