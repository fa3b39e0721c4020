"""DuckDB reference queries for the `audit` jobs."""

from wakeline.functions.geo_sql import great_circle_km
from wakeline.plans.features_sql import FILLED_STATUS
from wakeline.sources.tables_sql import VALID_POSITION_REPORTS, REPORTS, TRACK_WINDOW

_GAP_MICROS = "epoch_us(report_time) - epoch_us(lag(report_time) OVER track)"
_LEG_KM = great_circle_km(
    "(lag(latitude) OVER track)", "(lag(longitude) OVER track)", "latitude", "longitude"
)

REQUEST_COVERAGE = """
SELECT vessel_id, coalesce(sent, 0) AS reports, coalesce(asked, 0) AS requests,
    vessel_id IN (SELECT vessel_id FROM vessels) AS registered, last_report_time, first_request_time,
    trunc(epoch(first_request_time - last_report_time))::BIGINT AS silence_seconds,
    CASE WHEN asked IS NULL THEN 'not_requested' WHEN sent IS NULL THEN 'no_history'
         WHEN sent < 32 THEN 'short_history' ELSE 'ready' END AS coverage
FROM (SELECT vessel_id, count(*) AS sent, max(report_time) AS last_report_time FROM ais_train GROUP BY ALL)
FULL JOIN (SELECT vessel_id, count(*) AS asked, min(request_time) AS first_request_time FROM ais_test GROUP BY ALL)
    USING (vessel_id)
"""

VESSEL_QUALITY = f"""
WITH timed AS (
    SELECT *, ({_GAP_MICROS}) // 1000000 AS gap,
        max(report_time) OVER (PARTITION BY vessel_id ORDER BY report_id) AS newest_on_arrival
    FROM {REPORTS}
    WINDOW track AS ({TRACK_WINDOW})
)
SELECT vessel_id, count(*) AS reports, count(*) - count(DISTINCT report_time) AS repeated_times,
    count(*) FILTER (newest_on_arrival > report_time) AS late_reports,
    count(*) FILTER (latitude + longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180) AS bad_positions,
    count(*) FILTER (sog IS NULL OR sog = 1023) AS unknown_speeds,
    count(*) FILTER (heading IS NULL OR heading = 511) AS unknown_headings,
    count(*) FILTER (navstat = 5) AS moored_reports,
    count(*) FILTER (gap > 1728000) AS long_gaps, max(gap) AS max_gap, median(gap::DOUBLE) AS median_gap
FROM timed GROUP BY vessel_id
"""

DAILY_DISTANCE = f"""
WITH measured AS (
    SELECT vessel_id, report_time::DATE AS report_date, CASE WHEN {_GAP_MICROS} <= 1728000e6 THEN {_LEG_KM} END AS km
    FROM {VALID_POSITION_REPORTS}
    WINDOW track AS ({TRACK_WINDOW})
), daily AS (
    SELECT vessel_id, report_date, count(*) AS reports, count(km) AS legs, coalesce(sum(km), 0) AS distance_km
    FROM measured GROUP BY ALL
)
SELECT *, sum(distance_km) OVER (PARTITION BY vessel_id ORDER BY report_date) AS total_km FROM daily
"""

POSITION_JUMPS = f"""
WITH fixes AS (
    SELECT * FROM {VALID_POSITION_REPORTS} QUALIFY report_id = min(report_id) OVER (PARTITION BY vessel_id, report_time)
), moves AS (
    SELECT *, {_LEG_KM} AS km, 1 + 102.2 * 1.852 * (({_GAP_MICROS}) / 3600e6) AS reach
    FROM fixes
    WINDOW track AS ({TRACK_WINDOW})
)
SELECT report_id, vessel_id, report_time, latitude, longitude, km AS km_before, lead(km) OVER track AS km_after
FROM moves
WINDOW track AS ({TRACK_WINDOW})
QUALIFY km > reach AND lead(km > reach) OVER track
"""

MOORED_STAYS = f"""
WITH marked AS (
    SELECT *, navstat_filled = 5 AND NOT coalesce(
        lag(navstat_filled) OVER track = 5
            AND lag(port_filled) OVER track IS NOT DISTINCT FROM port_filled
            AND {_GAP_MICROS} <= 1728000e6,
        false
    ) AS arrives
    FROM ({FILLED_STATUS}) JOIN (SELECT report_id, report_time FROM ais_train) USING (report_id)
    WINDOW track AS ({TRACK_WINDOW})
), numbered AS (
    SELECT *, count(*) FILTER (arrives) OVER ({TRACK_WINDOW}) AS stay_no FROM marked
)
SELECT vessel_id, stay_no, port_filled AS port_id, port_name,
    min(report_time) AS first_time, max(report_time) AS last_time,
    (epoch_us(max(report_time)) - epoch_us(min(report_time))) // 1000000 AS stay_seconds, count(*) AS reports
FROM numbered LEFT JOIN ports ON port_filled = ports.port_id
WHERE navstat_filled = 5
GROUP BY vessel_id, stay_no, port_filled, port_name
"""
