"""DuckDB reference queries for the results of the streaming jobs after all input is processed."""

from wakeline.plans.evaluation_sql import SPHERE_ERRORS
from wakeline.plans.features_sql import MEASUREMENTS, SCALER_STATISTICS, unpivot_columns
from wakeline.plans.ingest_sql import VALIDATED_REPORT_LINES
from wakeline.sources.tables_sql import (
    LATEST_FIRST_WINDOW,
    VALID_POSITION_REPORTS,
    REPORTS,
    TRACK_WINDOW,
)

DISTINCT_REPORTS = f"""
SELECT DISTINCT * EXCLUDE (line_id, file_name, status) FROM ({VALIDATED_REPORT_LINES}) WHERE status = 'ok'
"""

PREVIOUS_POSITIONS = f"""
SELECT report_id, vessel_id, lag(report_id) OVER track AS previous_id,
    lag(latitude) OVER track AS previous_lat, lag(longitude) OVER track AS previous_lon,
    (epoch_us(report_time) - epoch_us(lag(report_time) OVER track)) // 1000000 AS elapsed_seconds
FROM {REPORTS}
WINDOW track AS ({TRACK_WINDOW})
"""

SLIDING_WINDOW_SPEEDS = f"""
SELECT vessel_id, (report_time::DATE - days_back)::TIMESTAMP AS span_start, count(*) AS reports,
    count(nullif(sog, 1023)) AS speeds, avg(nullif(sog, 1023)) / 10 AS avg_knots
FROM (SELECT *, unnest([0, 1, 2]) AS days_back FROM {REPORTS} WHERE navstat IS DISTINCT FROM 5)
GROUP BY ALL
"""

TRACK_SEGMENTS = f"""
WITH marked AS (
    SELECT *, report_time > lag(report_time) OVER ({TRACK_WINDOW}) + INTERVAL 480 HOURS AS after_silence FROM {REPORTS}
)
SELECT vessel_id, min(report_time) AS first_time, max(report_time) AS last_time, count(*) AS reports,
    count(*) FILTER (navstat = 5) AS moored_reports
FROM (SELECT *, count(*) FILTER (after_silence) OVER ({TRACK_WINDOW}) AS segment FROM marked)
GROUP BY vessel_id, segment
"""

MEASUREMENT_STATISTICS = f"""
SELECT feature, count(value) AS value_count, count(*) - count(value) AS missing, {SCALER_STATISTICS}
FROM (SELECT {unpivot_columns(MEASUREMENTS)} FROM {REPORTS}) GROUP BY feature
"""

RUNNING_SCORES = f"""
SELECT submission_name, count(*) AS pairs, max(km) AS max_km, avg(km * scaling_factor) AS score_km
FROM {SPHERE_ERRORS} GROUP BY submission_name
"""

REQUEST_FORECASTS = f"""
WITH source AS (SELECT * FROM {VALID_POSITION_REPORTS} QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1),
timed AS (
    SELECT *, trunc(epoch(request_time - report_time))::BIGINT AS elapsed_seconds
    FROM ais_test LEFT JOIN source USING (vessel_id)
)
SELECT request_id,
    CASE WHEN report_id IS NULL THEN 'unknown' WHEN elapsed_seconds > 1728000 THEN 'stale' ELSE 'ok' END AS status,
    report_id AS source_id, elapsed_seconds,
    if(status = 'ok', longitude, NULL) AS longitude_predicted, if(status = 'ok', latitude, NULL) AS latitude_predicted
FROM timed
"""
