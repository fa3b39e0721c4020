"""DuckDB reference queries for the `maps` jobs."""

from wakeline.sources.tables_sql import VALID_POSITION_REPORTS, REPORTS, TRACK_WINDOW

_POINTS = f"""(
    SELECT * FROM (SELECT *, ((dense_rank() OVER (ORDER BY vessel_id) - 1) % 10)::INT AS color_index FROM {REPORTS})
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)"""

TRAJECTORY_LINES = f"""
SELECT vessel_id, point_no // 1000 AS piece_no, color_index, count(*)::INT AS points,
    min(report_time) AS first_time, max(report_time) AS last_time,
    list(latitude ORDER BY point_no) AS latitudes, list(longitude ORDER BY point_no) AS longitudes
FROM (SELECT *, row_number() OVER ({TRACK_WINDOW}) - 1 AS point_no FROM {_POINTS})
GROUP BY ALL
"""

TRAJECTORY_POINTS = f"""
SELECT report_id, vessel_id, latitude, longitude, color_index,
    printf(
        'ID: %s<br>Time: %s<br>Lat: %.3f<br>Lon: %.3f',
        vessel_id, replace(strftime(report_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), latitude, longitude
    ) AS hover_text
FROM {_POINTS}
"""

BUSIEST_TRACK = f"""
SELECT row_number() OVER ({TRACK_WINDOW}) - 1 AS seq_no, report_id, vessel_id, report_time, latitude, longitude, sog, cog
FROM {REPORTS}
WHERE vessel_id = (SELECT vessel_id FROM ais_train GROUP BY vessel_id ORDER BY count(*) DESC, vessel_id LIMIT 1)
"""

REBUILT_TRACKS = f"""
WITH moves AS (
    SELECT *, coalesce(latitude - lag(latitude) OVER ({TRACK_WINDOW}), 0) AS lat_move,
        coalesce(longitude - lag(longitude) OVER ({TRACK_WINDOW}), 0) AS jump
    FROM {VALID_POSITION_REPORTS}
), crossed AS (
    SELECT *, (sum(crossing) OVER ({TRACK_WINDOW}))::BIGINT AS crossings
    FROM (SELECT *, CASE WHEN jump < -180 THEN 1 WHEN jump > 180 THEN -1 ELSE 0 END AS crossing FROM moves)
)
SELECT report_id, vessel_id, lat_move, jump + 360 * crossing AS long_move, crossings,
    latitude AS lat_rebuilt, longitude + 360 * crossings AS long_rebuilt
FROM crossed
"""

FILLED_TRACKS = f"""
WITH fixes AS (
    SELECT * FROM {VALID_POSITION_REPORTS} QUALIFY report_id = max(report_id) OVER (PARTITION BY vessel_id, report_time)
), legs AS (
    SELECT *, epoch_us(lead(report_time) OVER track) - epoch_us(report_time) AS gap,
        lead(latitude) OVER track - latitude AS north,
        (lead(longitude) OVER track - longitude + 540) % 360 - 180 AS east
    FROM fixes WINDOW track AS ({TRACK_WINDOW})
), steps AS (
    SELECT *, unnest(range(3600000000, gap, 3600000000)) AS elapsed FROM legs WHERE gap <= 480 * 3600000000
)
SELECT vessel_id, report_time AS point_time, report_id AS source_id, false AS added, latitude, longitude FROM fixes
UNION ALL
SELECT vessel_id, report_time + to_microseconds(elapsed), report_id, true, latitude + north * elapsed / gap,
    (longitude + east * elapsed / gap + 540) % 360 - 180
FROM steps
"""
