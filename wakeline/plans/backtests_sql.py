"""DuckDB reference queries for backtests of the last-position baseline."""

from wakeline.functions.geo_sql import great_circle_km
from wakeline.sources.tables_sql import LATEST_FIRST_WINDOW, VALID_POSITION_REPORTS

LAST_POSITION_BACKTEST = f"""
WITH source AS (
    SELECT * FROM {VALID_POSITION_REPORTS} QUALIFY report_id = max(report_id) OVER (PARTITION BY vessel_id, report_time)
), target AS (
    SELECT *, date_trunc('week', report_time)::TIMESTAMP AS cutoff, isodow(report_time)::INT AS horizon_day
    FROM {VALID_POSITION_REPORTS} WHERE isodow(report_time) <= 5
), errors AS (
    SELECT cutoff, horizon_day,
        {great_circle_km("source.latitude", "source.longitude", "target.latitude", "target.longitude")} AS km
    FROM target ASOF LEFT JOIN source ON target.vessel_id = source.vessel_id AND target.cutoff > source.report_time
)
SELECT cutoff::DATE AS cutoff_date, horizon_day, count(*) AS targets, count(km) AS scored, avg(km) AS mean_km,
    avg(km) * [0.3, 0.25, 0.2, 0.15, 0.1][horizon_day] AS score_km
FROM errors GROUP BY cutoff, horizon_day
"""

LAST_DAYS_BASELINE = f"""
WITH dated AS (
    SELECT *, 5 - ((SELECT max(report_time)::DATE FROM ais_train) - report_time::DATE) AS horizon_day
    FROM {VALID_POSITION_REPORTS}
), source AS (
    SELECT * FROM dated WHERE horizon_day < 1
    QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1 AND bool_or(navstat IS DISTINCT FROM 5) OVER (PARTITION BY vessel_id)
), errors AS (
    SELECT [0.3, 0.25, 0.2, 0.15, 0.1][target.horizon_day] AS weight,
        {great_circle_km("source.latitude", "source.longitude", "target.latitude", "target.longitude")} AS km
    FROM dated target JOIN source USING (vessel_id) WHERE target.horizon_day >= 1
)
SELECT 'last_position' AS model_name, count(*) AS targets, median(km) AS median_km, avg(km * weight) AS score_km
FROM errors
"""
