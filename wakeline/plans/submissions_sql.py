"""DuckDB reference queries for the `submissions` jobs."""

from wakeline.functions.geo_sql import wrap
from wakeline.plans.features_sql import unpivot_columns, expand_template
from wakeline.sources.tables_sql import LATEST_FIRST_WINDOW, REPORTS, SUBMISSIONS

LAST_POSITIONS = f"""(
    SELECT vessel_id, latitude, longitude FROM {REPORTS} QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1
)"""

LAST_POSITION_FORECAST = f"""
SELECT request_id, {wrap("longitude", 180)} AS longitude_predicted, {wrap("latitude", 90)} AS latitude_predicted
FROM sample_submission LEFT JOIN ais_test USING (request_id) LEFT JOIN {LAST_POSITIONS} USING (vessel_id)
"""

ALIGNED_SUBMISSIONS = f"""
WITH wanted AS (
    SELECT unnest((SELECT list(DISTINCT submission_name) FROM submissions)) AS submission_name, request_id
    FROM observed_positions
)
SELECT submission_name, request_id, given IS NOT NULL AS answered,
    {wrap("longitude_predicted", 180)} AS longitude_predicted, {wrap("latitude_predicted", 90)} AS latitude_predicted
FROM wanted LEFT JOIN (SELECT *, true AS given FROM {SUBMISSIONS}) USING (submission_name, request_id)
"""

NULL_COUNTS = f"""
SELECT submission_name, count(*) AS total_rows, count(*) - count(request_id) AS null_ids,
    count(*) - count(longitude_predicted) AS null_longitudes, count(*) - count(latitude_predicted) AS null_latitudes,
    null_ids + null_longitudes + null_latitudes = 0 AS passed
FROM {SUBMISSIONS} GROUP BY submission_name
"""

SUBMISSION_SUMMARIES = f"""
SELECT submission_name, feature AS column_name, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM (SELECT submission_name, {unpivot_columns("longitude_predicted, latitude_predicted")} FROM {SUBMISSIONS})
GROUP BY ALL
"""


def _end(side: str, sort_order: str) -> str:
    columns = "request_id, longitude_predicted, latitude_predicted"
    return f"""
    SELECT submission_name, '{side}' AS side,
        (row_number() OVER (PARTITION BY submission_name ORDER BY {expand_template("@ " + sort_order, columns)}))::INT AS place,
        {columns}
    FROM {SUBMISSIONS} QUALIFY place <= 5
    """


SUBMISSION_HEAD_TAIL = (
    _end("head", "ASC NULLS LAST") + "UNION ALL" + _end("tail", "DESC NULLS FIRST")
)
