"""DuckDB reference SQL for the ``datasets`` queries that do not depend on random sampling."""

from stridemill.queries.windows_sql import ALL_FINITE, CHANNEL_LIST
from stridemill.schemas import CHANNELS

_WITHOUT_NAN = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in CHANNELS
)

PROCESSED_ROWS = f"SELECT {_WITHOUT_NAN}, label FROM feature_windows"

ENCODED_FEATURES = f"""
SELECT window_id, {CHANNEL_LIST},
    (dense_rank() OVER (ORDER BY label) - 1)::INT AS class_index,
    (count(DISTINCT label) OVER ())::INT AS n_classes,
    label AS decoded_label
FROM feature_windows WHERE label IS NOT NULL AND {ALL_FINITE}
"""
