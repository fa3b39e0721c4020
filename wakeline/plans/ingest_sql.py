"""DuckDB reference queries for the `ingest` jobs."""

from wakeline.sources.tables_sql import REPORT_NUMERIC_COLUMNS, REPORTS, nulled

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_VALUE_COLUMNS = (
    "cog, sog, rot, heading, navstat, eta_raw, latitude, longitude, port_id"
)


def _split_lines(table: str, separator: str) -> str:
    return f"""(
        SELECT line_id, file_name, regexp_replace(line_text, '\\r$', '') AS line, string_split(line, '{separator}') AS f
        FROM {table}
    )"""


def _is_valid_timestamp(field: str) -> str:
    return f"coalesce(regexp_full_match({field}, '{_TIMESTAMP_PATTERN}') AND year(try_cast({field} AS TIMESTAMP)) >= 1, false)"


VALIDATED_REPORT_LINES = rf"""
WITH judged AS (
    SELECT line_id, file_name,
        CASE WHEN len(f) <> 11 THEN 'field_count'
             WHEN NOT {_is_valid_timestamp("f[1]")} THEN 'bad_time'
             WHEN f[10] = '' THEN 'no_vessel'
             WHEN NOT list_bool_and([
                 regexp_full_match(n, '|NaN|-?\d+(\.\d+)?') FOR n IN [f[2], f[3], f[4], f[5], f[6], f[8], f[9]]
             ]) THEN 'bad_number'
             ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN [nullif(field, '') FOR field IN f] END AS v
    FROM {_split_lines("report_lines", "|")}
    WHERE line <> '' AND NOT starts_with(line, 'time|')
)
SELECT line_id, file_name, status, v[10] AS vessel_id, v[1]::TIMESTAMP AS report_time,
    nullif(v[2], 'NaN')::DOUBLE AS cog, nullif(v[3], 'NaN')::DOUBLE AS sog, nullif(v[4], 'NaN')::DOUBLE AS rot,
    nullif(v[5], 'NaN')::DOUBLE AS heading, nullif(v[6], 'NaN')::DOUBLE AS navstat, v[7] AS eta_raw,
    nullif(v[8], 'NaN')::DOUBLE AS latitude, nullif(v[9], 'NaN')::DOUBLE AS longitude, v[11] AS port_id
FROM judged
"""

VALIDATED_REQUEST_LINES = rf"""
WITH checked AS (
    SELECT *,
        CASE WHEN len(f) <> 4 THEN 'field_count'
             WHEN NOT regexp_full_match(f[1], '\d{{1,18}}') THEN 'bad_id'
             WHEN f[2] = '' THEN 'no_vessel'
             WHEN NOT {_is_valid_timestamp("f[3]")} THEN 'bad_time'
             WHEN NOT regexp_full_match(f[4], '\d+(\.\d+)?') THEN 'bad_factor' END AS fault
    FROM {_split_lines("request_lines", ",")}
    WHERE line <> '' AND NOT starts_with(line, 'ID,')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fault, try_cast(f[1] AS BIGINT) ORDER BY line_id) AS arrival FROM checked
), judged AS (
    SELECT line_id, file_name, coalesce(fault, if(arrival = 1, 'ok', 'repeated_id')) AS status,
        CASE WHEN status = 'ok' THEN f END AS v
    FROM ranked
)
SELECT line_id, file_name, status, v[1]::BIGINT AS request_id, v[2] AS vessel_id,
    v[3]::TIMESTAMP AS request_time, v[4]::DOUBLE AS scaling_factor
FROM judged
"""

_INCOMING_REPORTS = nulled(f"({VALIDATED_REPORT_LINES})", REPORT_NUMERIC_COLUMNS)

MERGED_REPORTS = f"""
WITH held AS (
    SELECT vessel_id, report_time, arg_max(struct_pack({_VALUE_COLUMNS}), report_id) AS stored_values
    FROM {REPORTS} GROUP BY ALL
), delivered AS (
    SELECT vessel_id, report_time, arg_max(struct_pack({_VALUE_COLUMNS}), line_id) AS new_values, max(line_id) AS line_id
    FROM {_INCOMING_REPORTS} WHERE status = 'ok' GROUP BY vessel_id, report_time
)
SELECT vessel_id, report_time, unnest(coalesce(new_values, stored_values)), line_id,
    CASE WHEN stored_values IS NULL THEN 'inserted'
         WHEN new_values IS NULL THEN 'kept'
         WHEN stored_values IS NOT DISTINCT FROM new_values THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM held FULL JOIN delivered USING (vessel_id, report_time)
"""

SUBMISSION_FILE_VALIDATION = rf"""
WITH filled AS (
    SELECT *, first(f) OVER file AS header, row_number() OVER file > 1 AS is_data
    FROM {_split_lines("submission_lines", ",")}
    WHERE line <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
), findings AS (
    SELECT file_name, any_value(header) AS header,
        count(*) FILTER (is_data) AS data_count,
        count(*) FILTER (len(f) <> len(header)) AS ragged_count,
        min(list_position([regexp_full_match(n, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR n IN f], false))
            FILTER (is_data AND len(f) = len(header)) AS text_position
    FROM filled GROUP BY file_name
), files AS (
    SELECT file_name, coalesce(data_count, 0) AS data_rows, coalesce(ragged_count, 0) AS ragged_rows,
        [c FOR c IN ['ID', 'longitude_predicted', 'latitude_predicted']
            IF header IS NULL OR NOT list_contains(header, c)][1] AS missing_column,
        header[text_position] AS text_column
    FROM (SELECT DISTINCT file_name FROM submission_lines) LEFT JOIN findings USING (file_name)
)
SELECT file_name,
    CASE WHEN ragged_rows > 0 THEN 'ragged'
         WHEN text_column IS NOT NULL THEN 'not_numeric'
         WHEN missing_column IS NOT NULL THEN 'missing_column'
         WHEN data_rows = 0 THEN 'empty'
         ELSE 'ok' END AS verdict,
    data_rows, ragged_rows, missing_column, text_column
FROM files
"""
