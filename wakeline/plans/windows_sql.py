"""DuckDB SQL reference queries for the jobs in `windows`."""

from wakeline.plans.features_sql import (
    INPUTS,
    MEASUREMENTS,
    OUTPUTS,
    STACK_ORDER,
    STACKED,
    TRACK_FEATURES,
    expand_template,
)
from wakeline.sources.tables_sql import LATEST_FIRST_WINDOW, REPORTS, TRACK_WINDOW

ROW_ORDER = "PARTITION BY vessel_id ORDER BY row_time, row_id"
_STANDARDIZED = "if(min(@) OVER () = max(@) OVER (), 0, (@ - avg(@) OVER ()) / stddev_pop(@) OVER ()) AS @"
_MIN_MAX_SCALED = "(@ - min(@) OVER ()) / coalesce(nullif(max(@) OVER () - min(@) OVER (), 0), 1) AS @"


def _build_windows_query(
    source_query: str, input_cols: str, output_cols: str, length: int
) -> str:
    return f"""
    WITH cut AS (
        SELECT vessel_id, row_time, row_id, [{output_cols}] AS y,
            flatten(list([{input_cols}]) OVER (track ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING)) AS x
        FROM ({source_query})
        WINDOW track AS ({ROW_ORDER})
        QUALIFY row_number() OVER track > {length} AND lead(row_id) OVER track IS NOT NULL
    ), numbered AS (
        SELECT *, row_number() OVER (ORDER BY vessel_id, row_time, row_id) - 1 AS window_id, count(*) OVER () AS n
        FROM cut
    )
    SELECT window_id, vessel_id, row_id AS target_id,
        if(window_id >= n - ceil(n / 5), 'validation', 'train') AS subset, x, y
    FROM numbered
    """


_STANDARDIZED_ROWS = f"""
SELECT * REPLACE ({expand_template(_STANDARDIZED, "time_diff, " + OUTPUTS)}) FROM ({TRACK_FEATURES}) WHERE complete
"""
TRAINING_WINDOWS = _build_windows_query(_STANDARDIZED_ROWS, INPUTS, OUTPUTS, 8)

_COMPLETE_ROWS = f"SELECT * FROM ({TRACK_FEATURES}) WHERE complete"
UNSCALED_SHORT_WINDOWS = _build_windows_query(_COMPLETE_ROWS, INPUTS, OUTPUTS, 3)

_ABSOLUTE_ROWS = f"""
SELECT * REPLACE ({expand_template(_MIN_MAX_SCALED, "time_diff, " + MEASUREMENTS)})
FROM (
    SELECT *, (epoch_us(lead(row_time) OVER ({STACK_ORDER})) - epoch_us(row_time)) // 1000000 AS time_diff
    FROM {STACKED}
)
WHERE origin = 'report'
"""
ABSOLUTE_WINDOWS = _build_windows_query(
    _ABSOLUTE_ROWS, f"time_diff, {MEASUREMENTS}", MEASUREMENTS, 32
)

STAGE_RUNS = f"""
WITH runs (run_no, window_length, outcome) AS (
    VALUES (1, 8, 'built'), (2, 8, 'reused'), (3, 3, 'built'), (4, 3, 'built'), (5, 3, 'reused')
), fleet AS (
    SELECT count(*) FILTER (complete) AS usable,
        count(*) FILTER (origin = 'report') AS reports, count(*) FILTER (origin = 'request') AS requests
    FROM ({TRACK_FEATURES}) GROUP BY vessel_id
), totals AS (
    SELECT *,
        (SELECT sum(greatest(0, usable - window_length - 1)) FROM fleet) AS n,
        (SELECT sum(requests + least(reports, window_length)) FROM fleet WHERE requests > 0) AS listed
    FROM runs
)
SELECT run_no, window_length, outcome, (n - ceil(n / 5))::BIGINT AS train_windows,
    ceil(n / 5)::BIGINT AS validation_windows, listed::BIGINT AS forecast_rows
FROM totals
"""

MULTI_STEP_WINDOWS = f"""
SELECT vessel_id, row_number() OVER track - 1 AS start_no,
    report_id AS first_id, lead(report_id, 8) OVER track AS target_id,
    list([{MEASUREMENTS}]) OVER (track ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS x,
    list([{MEASUREMENTS}]) OVER (track ROWS BETWEEN 8 FOLLOWING AND 10 FOLLOWING) AS y
FROM {REPORTS}
WINDOW track AS ({TRACK_WINDOW})
QUALIFY start_no <= count(*) OVER (PARTITION BY vessel_id) - 12
"""

NEXT_STEP_PAIRS = f"""
SELECT row_id, vessel_id, lead(row_id) OVER track AS target_id, [{INPUTS}] AS x, lead([{OUTPUTS}]) OVER track AS y
FROM ({TRACK_FEATURES}) WHERE complete
WINDOW track AS ({ROW_ORDER})
QUALIFY lead(row_id, 2) OVER track IS NOT NULL
"""

WINDOW_INDEX = """
WITH counts AS (
    SELECT vessel_id, count(*) AS reports, greatest(0, count(*) - 33) AS windows FROM ais_train GROUP BY vessel_id
)
SELECT vessel_id, reports, windows, windows = 0 AS dropped,
    if(windows > 0, through - windows, NULL) AS min_id, if(windows > 0, through - 1, NULL) AS max_id
FROM (SELECT *, (sum(windows) OVER (ORDER BY vessel_id))::BIGINT AS through FROM counts)
"""

LONG_TRACKS = f"""
SELECT report_id, vessel_id, report_time, latitude, longitude, count(*) OVER (PARTITION BY vessel_id) AS track_length
FROM {REPORTS}
QUALIFY track_length > 33
"""

SEED_WINDOWS = f"""
WITH seeds AS (
    SELECT vessel_id, list(report_id ORDER BY report_time, report_id) AS ids,
        flatten(list([{MEASUREMENTS}] ORDER BY report_time, report_id)) AS states
    FROM (SELECT * FROM {REPORTS} QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) <= 16)
    GROUP BY vessel_id
)
SELECT vessel_id, forecast_steps, coalesce(len(ids) = 16, false) AS seed_complete, coalesce(ids, []) AS seed_ids,
    coalesce(states, []) AS seed, states[-2] AS last_latitude, states[-1] AS last_longitude
FROM (SELECT vessel_id, count(*) AS forecast_steps FROM ais_test GROUP BY vessel_id) LEFT JOIN seeds USING (vessel_id)
"""

ORDERED_SPLITS = """
WITH numbered AS (
    SELECT report_id, row_number() OVER fleet - 1 AS row_no, count(*) OVER () AS n, ntile(5) OVER fleet AS block
    FROM ais_train
    WINDOW fleet AS (ORDER BY vessel_id, report_time, report_id)
)
SELECT report_id, row_no, row_no >= n - ceil(n / 5) AS holdout_20, row_no >= n - ceil(n / 10) AS holdout_10,
    row_no >= n - ceil(n / 20) AS holdout_5, (block - 1)::INT AS fold
FROM numbered
"""

RECENT_DAYS = """
SELECT *, [0.3, 0.25, 0.2, 0.15, 0.1][recency + 1]::DOUBLE AS coefficient
FROM (
    SELECT report_id, vessel_id, report_time::DATE AS report_date,
        (dense_rank() OVER (PARTITION BY vessel_id ORDER BY report_time::DATE DESC) - 1)::INT AS recency
    FROM ais_train
)
WHERE recency < 5
"""
