"""DuckDB reference queries for the `states` jobs."""

from wakeline.plans.features_sql import expand_template, previous_state, trailing_mean
from wakeline.sources.tables_sql import (
    PORTS,
    VALID_POSITION_REPORTS,
    REPORTS,
    TRACK_WINDOW,
    VESSELS,
)

STATE_COLUMNS = "cog, sog, rot, heading, navstat, latitude, longitude, port_id"
_LAST_NON_NULL = "last(@ ORDER BY report_time, report_id) FILTER (@ IS NOT NULL) AS @"

VESSEL_STATES = f"""
SELECT vessel_id, count(*) AS reports, max(report_time) AS last_time, {expand_template(_LAST_NON_NULL, STATE_COLUMNS)}
FROM {REPORTS} GROUP BY vessel_id
"""

LAST_KNOWN_STATE = f"""
SELECT vessel_id, count(*) AS reports, max(report_time) AS last_time,
    {expand_template(_LAST_NON_NULL, "cog, sog, rot, heading, navstat, eta_raw, latitude, longitude, port_id")},
    {expand_template(_LAST_NON_NULL, "previous_lat, previous_lon")}
FROM (
    SELECT *, lag(latitude) OVER ({TRACK_WINDOW}) AS previous_lat, lag(longitude) OVER ({TRACK_WINDOW}) AS previous_lon FROM {REPORTS}
)
GROUP BY vessel_id
"""

REQUEST_STATES = f"""
SELECT request_id, vessel_id, request_time, last_time,
    trunc(epoch(request_time - last_time))::BIGINT AS elapsed_seconds, {STATE_COLUMNS}
FROM ais_test LEFT JOIN ({VESSEL_STATES}) USING (vessel_id)
"""

HORIZON_STATES = f"""
WITH source AS (
    SELECT * FROM {VALID_POSITION_REPORTS} QUALIFY report_id = max(report_id) OVER (PARTITION BY vessel_id, report_time)
), probe AS (
    SELECT *, report_time - to_days(horizon_days) AS known_by
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon_days FROM {VALID_POSITION_REPORTS})
)
SELECT probe.report_id, horizon_days, source.report_id AS source_id,
    (epoch_us(probe.report_time) - epoch_us(source.report_time)) // 1000000 AS elapsed_seconds,
    source.latitude AS prev_lat, source.longitude AS prev_lon, source.sog AS prev_speed, source.cog AS prev_course,
    probe.latitude, probe.longitude
FROM probe ASOF JOIN source ON probe.vessel_id = source.vessel_id AND probe.known_by >= source.report_time
WHERE elapsed_seconds <= 1728000
"""

ENRICHED_REPORTS = f"""
SELECT report_id, r.vessel_id, r.port_id, v.vessel_id IS NOT NULL AS vessel_known, p.port_id IS NOT NULL AS port_known,
    shipping_line_id, ceu, dwt, gt, nt, breadth, home_port, platitude, plongitude
FROM ais_train r LEFT JOIN {VESSELS} v ON r.vessel_id = v.vessel_id LEFT JOIN {PORTS} p ON r.port_id = p.port_id
"""

LABEL_CODES = f"""
WITH texts (column_name, text) AS (
    SELECT 'vessel_id', vessel_id FROM ais_train
    UNION ALL SELECT 'port_id', port_id FROM ais_train
    UNION ALL SELECT 'shipping_line_id', shipping_line_id FROM {VESSELS}
    UNION ALL SELECT 'home_port', home_port FROM {VESSELS}
)
SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code, uses
FROM (SELECT column_name, coalesce(text, 'nan') AS label, count(*) AS uses FROM texts GROUP BY ALL)
"""


def _label_encode(column: str) -> str:
    return f"dense_rank() OVER (ORDER BY coalesce({column}, 'nan')) - 1"


TABULAR_ROWS = f"""
SELECT report_id, cog, sog, lag(latitude) OVER track AS previous_lat, lag(longitude) OVER track AS previous_lon,
    {_label_encode("port_id")} AS port_code, heading, {_label_encode("vessel_id")} AS vessel_code,
    {_label_encode("shipping_line_id")} AS line_code, ceu, dwt, gt, nt, breadth, {_label_encode("home_port")} AS home_port_code,
    platitude, plongitude, latitude, longitude
FROM {REPORTS} LEFT JOIN {VESSELS} USING (vessel_id) LEFT JOIN {PORTS} USING (port_id)
WHERE navstat IS DISTINCT FROM 5
WINDOW track AS ({TRACK_WINDOW})
"""

FOREST_ROWS = f"""
WITH lagged AS (
    SELECT report_id, vessel_id, report_time, {previous_state(1)}, latitude, longitude
    FROM {REPORTS} WHERE navstat IS DISTINCT FROM 5
    WINDOW track AS ({TRACK_WINDOW})
)
SELECT lagged.* EXCLUDE (latitude, longitude), mean AS avg_speed_3d, latitude, longitude
FROM lagged JOIN {trailing_mean("lagged", "prev_speed")} USING (report_id)
WHERE time_diff_seconds <= 1728000
    AND abs(latitude) <= 90 AND abs(prev_lat) <= 90 AND abs(longitude) <= 180 AND abs(prev_lon) <= 180
    AND prev_speed BETWEEN 0 AND 1022 AND abs(prev_rotation) <= 127
    AND prev_course >= 0 AND prev_course < 360 AND prev_heading >= 0 AND prev_heading < 360
"""
