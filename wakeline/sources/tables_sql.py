"""DuckDB SQL input tables for the jobs' reference queries, with non-finite values replaced by null."""


def nulled(table: str, numeric_cols: str) -> str:
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in numeric_cols.split()
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


REPORT_NUMERIC_COLUMNS = "cog sog rot heading navstat latitude longitude"
REPORTS = nulled("ais_train", REPORT_NUMERIC_COLUMNS)
VALID_POSITION_REPORTS = (
    f"(SELECT * FROM {REPORTS} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"
)
OBSERVED_POSITIONS = nulled("observed_positions", "latitude longitude scaling_factor")
SUBMISSIONS = nulled("submissions", "longitude_predicted latitude_predicted")
VESSELS = nulled(
    "(SELECT DISTINCT ON (vessel_id) * FROM vessels)", "ceu dwt gt nt breadth"
)
PORTS = nulled("ports", "platitude plongitude")

TRACK_WINDOW = "PARTITION BY vessel_id ORDER BY report_time, report_id"
LATEST_FIRST_WINDOW = "PARTITION BY vessel_id ORDER BY report_time DESC, report_id DESC"
