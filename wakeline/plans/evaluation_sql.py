"""DuckDB reference queries for the `evaluation` jobs. Ellipsoidal distances are not supported."""

from wakeline.functions.geo_sql import great_circle_km
from wakeline.sources.tables_sql import OBSERVED_POSITIONS, SUBMISSIONS, VESSELS

_PAIRS = f"""(
    SELECT * FROM {SUBMISSIONS} JOIN {OBSERVED_POSITIONS} USING (request_id)
    WHERE list_count([latitude, longitude, latitude_predicted, longitude_predicted]) = 4
)"""

SPHERE_ERRORS = f"""(
    SELECT *, {great_circle_km("latitude", "longitude", "latitude_predicted", "longitude_predicted")} AS km
    FROM {_PAIRS} WHERE scaling_factor IS NOT NULL AND abs(latitude) <= 90 AND abs(latitude_predicted) <= 90
)"""

_SIGNED_ERRORS = f"""(
    SELECT submission_name, 'latitude' AS target, latitude AS actual, latitude_predicted - latitude AS e FROM {_PAIRS}
    UNION ALL
    SELECT submission_name, 'longitude', longitude, longitude_predicted - longitude FROM {_PAIRS}
)"""

REGRESSION_METRICS = f"""
WITH single AS (
    SELECT submission_name, target, count(*) AS pairs, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
        CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) END AS r2
    FROM {_SIGNED_ERRORS} GROUP BY submission_name, target
)
SELECT * FROM single
UNION ALL
SELECT submission_name, 'both', max(pairs), sum(mae), sum(mse), sqrt(sum(mse)), if(count(r2) = 2, avg(r2), NULL)
FROM single GROUP BY submission_name
"""

ERROR_HISTOGRAM = f"""
WITH bounds AS (SELECT submission_name, target, min(e) AS lo, max(e) AS hi FROM {_SIGNED_ERRORS} GROUP BY ALL),
binned AS (
    SELECT submission_name, target, e, if(hi = lo, 0, least(49, floor(50 * (e - lo) / (hi - lo)))) AS bin
    FROM {_SIGNED_ERRORS} JOIN bounds USING (submission_name, target)
)
SELECT submission_name, target, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start, count(e) AS pairs
FROM (SELECT *, unnest(range(50)) AS bin FROM bounds) LEFT JOIN binned USING (submission_name, target, bin)
GROUP BY ALL
"""

HORIZON_SCORES = f"""
SELECT *, (rank() OVER (PARTITION BY horizon_day ORDER BY round(score_km, 9)))::INT AS place
FROM (
    SELECT submission_name,
        (request_time::DATE - (SELECT min(request_time)::DATE FROM observed_positions) + 1)::INT AS horizon_day,
        count(*) AS pairs, avg(km) AS mean_km, median(km) AS median_km, avg(km * scaling_factor) AS score_km
    FROM {SPHERE_ERRORS} GROUP BY 1, 2
)
"""

COSTLIEST_VESSELS = f"""
WITH costs AS (
    SELECT submission_name, vessel_id, count(*) AS pairs, sum(km * scaling_factor) AS cost_km
    FROM {SPHERE_ERRORS} GROUP BY ALL
)
SELECT submission_name,
    (row_number() OVER (PARTITION BY submission_name ORDER BY round(cost_km, 9) DESC, vessel_id))::INT AS place,
    vessel_id, shipping_line_id, pairs, cost_km,
    cost_km / nullif(sum(cost_km) OVER (PARTITION BY submission_name), 0) AS cost_share
FROM costs LEFT JOIN {VESSELS} USING (vessel_id)
QUALIFY place <= 10
"""
