"""DuckDB reference queries for the `features` jobs."""

from wakeline.sources.tables_sql import REPORTS, TRACK_WINDOW

STATUSES = "navstat_1, navstat_2, navstat_5, navstat_6, navstat_8, navstat_15"
SIGNALS = "cog, sog, rot_calculated, heading_cos, heading_sin"
INPUTS = f"time_diff, {STATUSES}, {SIGNALS}"
OUTPUTS = f"{SIGNALS}, long_diff, lat_diff"
MEASUREMENTS = "cog, sog, rot, heading, latitude, longitude"


def expand_template(template: str, names: str, separator: str = ", ") -> str:
    """Substitute each comma-separated name for `@` in the template, and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names.split(", "))


def unpivot_columns(columns: str) -> str:
    """Build a SELECT expression that unpivots the columns into `feature` and `value` rows."""
    structs = expand_template("{'feature': '@', 'value': @::DOUBLE}", columns)
    return f"unnest([{structs}], recursive := true)"


def trailing_mean(table: str, column: str) -> str:
    """Build a subquery for the count (`speeds`) and `mean` of `column` over each report's trailing 72 hours.

    The window is per vessel. It includes the current report and excludes reports exactly 72 hours older.
    """
    return f"""(
        SELECT own.report_id, count(other.{column}) AS speeds, avg(other.{column}) AS mean
        FROM {table} own JOIN {table} other
            ON other.vessel_id = own.vessel_id
            AND other.report_time > own.report_time - INTERVAL 72 HOURS
            AND (other.report_time, other.report_id) <= (own.report_time, own.report_id)
        GROUP BY own.report_id
    )"""


STACKED = f"""(
    SELECT 'report' AS origin, report_id AS row_id, vessel_id, report_time AS row_time, navstat, {MEASUREMENTS}
    FROM {REPORTS}
    UNION ALL BY NAME
    SELECT 'request' AS origin, request_id AS row_id, vessel_id, request_time AS row_time FROM ais_test
)"""
STACK_ORDER = "PARTITION BY vessel_id ORDER BY row_time, origin, row_id"
RECENCY_RANK = "row_number() OVER (PARTITION BY vessel_id, origin ORDER BY row_time DESC, row_id DESC)"
IS_REQUESTED = "vessel_id IN (SELECT vessel_id FROM ais_test)"

TRACK_FEATURES = f"""
WITH windowed AS (
    SELECT *,
        (epoch_us(lead(row_time) OVER track) - epoch_us(row_time)) // 1000000 AS time_diff,
        coalesce(
            last_value(navstat IGNORE NULLS) OVER track,
            first_value(navstat IGNORE NULLS) OVER (track ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
        ) AS status,
        coalesce(nullif(sog, 1023) / 10, avg(nullif(sog, 1023) / 10) OVER (PARTITION BY vessel_id)) AS knots,
        longitude - lead(longitude) OVER track AS long_diff,
        latitude - lead(latitude) OVER track AS lat_diff
    FROM {STACKED}
    WINDOW track AS ({STACK_ORDER})
), built AS (
    SELECT origin, row_id, vessel_id, row_time, time_diff, status AS navstat,
        {expand_template("coalesce(status = @, false)::DOUBLE AS navstat_@", "1, 2, 5, 6, 8, 15")},
        cog, coalesce(knots, avg(knots) OVER ()) AS sog, 4.733 * sqrt(abs(rot)) * sign(rot) AS rot_calculated,
        coalesce(cos(radians(nullif(heading, 511))), 0) AS heading_cos,
        coalesce(sin(radians(nullif(heading, 511))), 0) AS heading_sin,
        long_diff, lat_diff
    FROM windowed
)
SELECT *, time_diff + navstat + {expand_template("@", OUTPUTS, " + ")} IS NOT NULL AS complete FROM built
"""

SEED_LABELS = f"""
SELECT *, split_label <> 'test' AS in_train, split_label <> 'train' AS in_test
FROM (
    SELECT origin, row_id, vessel_id, row_time, latitude, longitude,
        CASE WHEN origin = 'request' THEN 'test'
             WHEN {RECENCY_RANK} <= 8 AND {IS_REQUESTED} THEN 'both'
             ELSE 'train' END AS split_label
    FROM {STACKED}
)
"""

FILLED_STATUS = f"""
WITH nearest AS (
    SELECT *,
        last_value(navstat IGNORE NULLS) OVER track AS earlier, first_value(navstat IGNORE NULLS) OVER ahead AS later,
        coalesce(last_value(port_id IGNORE NULLS) OVER track, first_value(port_id IGNORE NULLS) OVER ahead) AS port
    FROM {REPORTS}
    WINDOW track AS ({TRACK_WINDOW}), ahead AS ({TRACK_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT report_id, vessel_id, coalesce(earlier, later) AS navstat_filled,
    CASE WHEN navstat IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
         WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS filled_from,
    port AS port_filled,
    [coalesce(coalesce(earlier, later) = k, false)::FLOAT FOR k IN range(16)] AS indicators
FROM nearest
"""

TURN_CATEGORIES = f"""
WITH coded AS (
    SELECT *, CASE WHEN abs(rot) = 128 THEN 1 WHEN rot = 127 THEN 2 WHEN rot = -127 THEN 3
                   WHEN rot > 0 THEN 4 WHEN rot < 0 THEN 5 ELSE 6 END AS category
    FROM {REPORTS}
)
SELECT report_id, 4.733 * sqrt(abs(rot)) * sign(rot) AS rot_calculated,
    ['no_info', 'right_more_than_5_deg_per_30s', 'left_more_than_5_deg_per_30s',
     'turning_right', 'turning_left', 'no_turn'][category] AS rot_category,
    [(category = k)::FLOAT FOR k IN range(1, 7)] AS indicators
FROM coded
"""


def previous_state(offset: int) -> str:
    """Build SELECT expressions for the vessel state lagged by `offset` rows over the `track` window."""
    return f"""
        lag(latitude, {offset}) OVER track AS prev_lat, lag(longitude, {offset}) OVER track AS prev_lon,
        lag(sog, {offset}) OVER track AS prev_speed, lag(cog, {offset}) OVER track AS prev_course,
        lag(rot, {offset}) OVER track AS prev_rotation, lag(heading, {offset}) OVER track AS prev_heading,
        (epoch_us(report_time) - epoch_us(lag(report_time, {offset}) OVER track)) // 1000000 AS time_diff_seconds"""


LAGGED_STATE = f"""
SELECT report_id, vessel_id, {previous_state(5)},
    hour(report_time)::INT AS hour_of_day, (isodow(report_time) - 1)::INT AS day_of_week
FROM {REPORTS}
WINDOW track AS ({TRACK_WINDOW})
"""

ROLLING_SPEED = f"""
WITH lagged AS (SELECT *, lag(nullif(sog, 1023) / 10) OVER ({TRACK_WINDOW}) AS prev_knots FROM {REPORTS})
SELECT report_id, vessel_id, prev_knots, speeds, mean AS avg_knots_3d
FROM lagged JOIN {trailing_mean("lagged", "prev_knots")} USING (report_id)
"""

_RANGE_CHECKED_COLUMNS = "cog, sog, rot, heading, navstat, latitude, longitude"

VALUES_IN_RANGE = f"""
WITH kept AS (
    SELECT report_id, list_count([{_RANGE_CHECKED_COLUMNS}]) AS given,
        CASE WHEN cog >= 0 AND cog < 360 THEN cog END AS cog,
        CASE WHEN sog BETWEEN 0 AND 1022 THEN sog END AS sog,
        CASE WHEN abs(rot) <= 127 THEN rot END AS rot,
        CASE WHEN heading >= 0 AND heading < 360 THEN heading END AS heading,
        CASE WHEN navstat BETWEEN 0 AND 15 THEN navstat END AS navstat,
        CASE WHEN abs(latitude) <= 90 THEN latitude END AS latitude,
        CASE WHEN abs(longitude) <= 180 THEN longitude END AS longitude
    FROM {REPORTS}
)
SELECT report_id, {_RANGE_CHECKED_COLUMNS}, (given - list_count([{_RANGE_CHECKED_COLUMNS}]))::INT AS outliers, list_count([{_RANGE_CHECKED_COLUMNS}]) = 7 AS complete
FROM kept
"""

VALUES_NEAR_MEAN = f"""
WITH known AS (
    SELECT * REPLACE (nullif(sog, 1023) AS sog, nullif(heading, 511) AS heading, nullif(nullif(rot, 128), -128) AS rot)
    FROM {REPORTS}
), kept AS (
    SELECT report_id, list_count([{MEASUREMENTS}]) AS given,
        {expand_template("if(abs(@ - avg(@) OVER ()) > 3 * stddev_pop(@) OVER (), NULL, @) AS @", MEASUREMENTS)}
    FROM known
)
SELECT report_id, {MEASUREMENTS}, (given - list_count([{MEASUREMENTS}]))::INT AS outliers FROM kept
"""

SCALER_STATISTICS = """
    avg(value) AS mean_value, if(min(value) = max(value), 1, stddev_pop(value)) AS standard_scale,
    min(value) AS min_value, max(value) AS max_value"""

_UNPIVOT_SCALED_COLUMNS = unpivot_columns(f"time_diff, {OUTPUTS}")

FEATURE_SCALERS = f"""
SELECT feature, count(value) AS fitted_rows, {SCALER_STATISTICS},
    if(min(value) = max(value), 1, max(value) - min(value)) AS minmax_scale
FROM (
    SELECT feature, if(complete, value, NULL) AS value FROM (SELECT complete, {_UNPIVOT_SCALED_COLUMNS} FROM ({TRACK_FEATURES}))
)
GROUP BY feature
"""

SCALED_FORECAST_ROWS = f"""
WITH chosen AS (SELECT * FROM ({TRACK_FEATURES}) WHERE {IS_REQUESTED} QUALIFY origin = 'request' OR {RECENCY_RANK} <= 8)
SELECT origin, row_id, feature, (value - mean_value) / standard_scale AS standard_value,
    (value - min_value) / minmax_scale AS minmax_value, standard_value * standard_scale + mean_value AS restored_value
FROM (SELECT origin, row_id, {_UNPIVOT_SCALED_COLUMNS} FROM chosen) JOIN ({FEATURE_SCALERS}) USING (feature)
"""

FEATURE_CORRELATIONS = f"""
WITH long AS (SELECT origin, row_id, {unpivot_columns(INPUTS + ", long_diff, lat_diff")} FROM ({TRACK_FEATURES})),
paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM long a JOIN long b USING (origin, row_id)
)
SELECT feature_a, feature_b, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY feature_a, feature_b
"""
