"""Feature tables for the tree models, which predict a position directly from the last known state.

Each feature set derives its training rows and its request features from the same reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from wakeline.arguments import require_positive_int
from wakeline.functions.ais import MAX_REPORT_GAP_SECONDS
from wakeline.functions.geo import COORDINATES, is_valid_position
from wakeline.functions.numeric import all_of
from wakeline.functions.temporal import days_interval, whole_seconds_between
from wakeline.operators.cleaning import VALID_RANGES, drop_moored, null_outside_ranges
from wakeline.operators.encoding import build_dictionary, encode, label_counts
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.operators.tracks import (
    PREVIOUS_STATE,
    TRACK_ORDER,
    VESSEL_KEY,
    last_known_states,
    tracks,
    with_previous_position,
    with_previous_state,
    with_trailing_mean,
)
from wakeline.session import materialize

REGISTER_MEASURES = ("ceu", "dwt", "gt", "nt", "breadth")
BASIC_FEATURES = (
    "cog",
    "sog",
    "previous_lat",
    "previous_lon",
    "port_code",
    "heading",
    "vessel_code",
)
ENRICHED_FEATURES = (
    *BASIC_FEATURES,
    "line_code",
    *REGISTER_MEASURES,
    "home_port_code",
    "platitude",
    "plongitude",
)
FOREST_FEATURES = (*PREVIOUS_STATE, "time_diff_seconds", "avg_speed_3d")
SPEED_SPAN_DAYS = 3


def deduplicate_register(vessels: DataFrame) -> DataFrame:
    """Keep one row per vessel. Duplicates in the register are identical, so any of them can be kept."""
    return vessels.dropDuplicates(list(VESSEL_KEY))


def enrich(reports: DataFrame, vessels: DataFrame, ports: DataFrame) -> DataFrame:
    """Left join vessel and port attributes to the reports and add the match flags `vessel_known` and `port_known`."""
    with_ports = lookup_join(
        reports,
        SizedTable.stored(ports.withColumn("port_known", lit(True))),
        ["port_id"],
    )
    enriched = lookup_join(
        with_ports,
        deduplicate_register(vessels).withColumn("vessel_known", lit(True)),
        VESSEL_KEY,
    )
    return enriched.fillna({"vessel_known": False, "port_known": False})


def build_basic_features(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build `BASIC_FEATURES` for all reports and for each vessel's last known state."""
    code_cols = {"port_id": "port_code", "vessel_id": "vessel_code"}
    state_cols = ("cog", "sog", "heading", "previous_lat", "previous_lon", "port_id")
    lagged = materialize(
        with_previous_position(reports).select(
            *VESSEL_KEY, *TRACK_ORDER, *state_cols, *COORDINATES
        )
    )
    dictionary = SizedTable.of(build_dictionary(label_counts(reports, code_cols)))
    return encode(lagged, dictionary, code_cols), encode(
        last_known_states(lagged, state_cols), dictionary, code_cols
    )


def build_enriched_features(
    reports: DataFrame, vessels: DataFrame, ports: DataFrame
) -> DataFrame:
    """Build `ENRICHED_FEATURES` for non-moored reports.

    Register attributes are looked up and encoded once per vessel, then joined within the reports' single shuffle.
    """
    moving_reports = drop_moored(reports)
    vessel_code_cols = {
        "vessel_id": "vessel_code",
        "shipping_line_id": "line_code",
        "home_port": "home_port_code",
    }
    vessel_dim = materialize(
        moving_reports.select(*VESSEL_KEY)
        .distinct()
        .join(deduplicate_register(vessels), list(VESSEL_KEY), "left")
    )
    labels = label_counts(vessel_dim, vessel_code_cols).unionByName(
        label_counts(moving_reports, ["port_id"])
    )
    dictionary = SizedTable.of(build_dictionary(labels))
    lagged = tracks(moving_reports).lag(
        previous_lat="latitude", previous_lon="longitude"
    )
    enriched = lagged.attach(encode(vessel_dim, dictionary, vessel_code_cols)).rows
    port_positions = SizedTable.stored(ports.drop("port_name"))
    enriched = lookup_join(
        encode(enriched, dictionary, {"port_id": "port_code"}),
        port_positions,
        ["port_id"],
    )
    return enriched.select(*VESSEL_KEY, *TRACK_ORDER, *ENRICHED_FEATURES, *COORDINATES)


def build_forest_features(reports: DataFrame, shift: int = 1) -> DataFrame:
    """Build `FOREST_FEATURES` for non-moored reports, dropping rows with outliers, nulls or long time gaps.

    The previous state is lagged by `shift` rows within each vessel's non-moored reports.
    """
    require_positive_int("shift", shift)
    lagged = with_previous_state(drop_moored(reports), shift).select(
        "report_id",
        "vessel_id",
        "report_time",
        *PREVIOUS_STATE,
        "time_diff_seconds",
        *COORDINATES
    )
    features_df = with_trailing_mean(
        lagged, "prev_speed", SPEED_SPAN_DAYS, mean="avg_speed_3d", count="speeds"
    )
    in_range = all_of(
        VALID_RANGES[source].contains(name) for name, source in PREVIOUS_STATE.items()
    )
    valid_df = features_df.where(
        in_range
        & is_valid_position()
        & (col("time_diff_seconds") <= MAX_REPORT_GAP_SECONDS)
    )
    return valid_df.select(
        "report_id", "vessel_id", "report_time", *FOREST_FEATURES, *COORDINATES
    )


def build_forest_request_features(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Build `FOREST_FEATURES` for requests whose vessel has at least one non-moored report.

    A feature is null if the vessel never reported a valid value for it.
    """
    moving_reports = drop_moored(reports)
    cleaned = null_outside_ranges(moving_reports).withColumnsRenamed(
        {source: name for name, source in PREVIOUS_STATE.items()}
    )
    last_states = last_known_states(cleaned, PREVIOUS_STATE)
    last_states = materialize(
        last_states.join(
            requests.select(*VESSEL_KEY).distinct(), list(VESSEL_KEY), "left_semi"
        )
    )
    with_last_time = lookup_join(
        moving_reports.select(*VESSEL_KEY, *TRACK_ORDER, "sog"),
        last_states.select(*VESSEL_KEY, "last_time"),
        VESSEL_KEY,
        "inner",
    )
    recent_reports = with_last_time.where(
        col("report_time") > col("last_time") - days_interval(SPEED_SPAN_DAYS)
    )
    avg_speeds = recent_reports.groupBy(*VESSEL_KEY).agg(
        avg("sog").alias("avg_speed_3d")
    )
    matched_requests = lookup_join(
        requests, last_states.join(avg_speeds, list(VESSEL_KEY)), VESSEL_KEY, "inner"
    )
    elapsed_seconds = whole_seconds_between("last_time", "request_time")
    return matched_requests.withColumn("time_diff_seconds", elapsed_seconds).select(
        "request_id", *FOREST_FEATURES
    )
