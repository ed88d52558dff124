"""DuckDB reference SQL for the preprocessing stage, before random undersampling."""

from stridemill.queries.uploads_sql import LATEST_FILE_READINGS
from stridemill.queries.windows_sql import CHANNEL_LIST, build_window_ctes

_WINDOW_ASSIGNMENTS = f"""
SELECT *, (row_number() OVER (ORDER BY subject_id, row_no) - 1) // 20 AS window_id
FROM ({LATEST_FILE_READINGS})"""

WINDOWS_BEFORE_BALANCING = f"""
WITH {build_window_ctes(_WINDOW_ASSIGNMENTS, "window_id")}
SELECT window_id, {CHANNEL_LIST}, label FROM windows WHERE label IN (1, 6, 7)
"""
