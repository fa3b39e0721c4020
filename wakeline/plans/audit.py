"""Data quality checks and profiling of the report history before training."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    struct,
    substring_index,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from wakeline.functions import ais
from wakeline.functions.geo import (
    COORDINATES,
    KM_PER_NAUTICAL_MILE,
    great_circle_km,
    is_valid_position,
)
from wakeline.functions.temporal import (
    calendar_date,
    days_interval,
    hours_between,
    whole_seconds_between,
)
from wakeline.operators import statistics
from wakeline.operators.cleaning import VALID_RANGES
from wakeline.operators.ordered import WindowFrame, latest, least, total
from wakeline.operators.skew import lookup_join
from wakeline.operators.tracks import VESSEL_KEY, fill_gaps, tracks
from wakeline.registry import job
from wakeline.sources.tables import PORTS, REPORTS, REQUESTS, VESSELS

PROFILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)
# Tolerance for position noise when checking whether a movement is physically possible.
POSITION_TOLERANCE_KM = 1.0


def _is_within_max_gap(previous_time_col: str) -> Column:
    """Check that the gap since the previous report is within the maximum. Null for the first report."""
    return col("report_time") - col(previous_time_col) <= days_interval(
        ais.MAX_REPORT_GAP_DAYS
    )


def _with_port_name(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_join(
        df, PORTS.read(spark, data_dir).select("port_id", "port_name"), ["port_id"]
    )


@job
def request_coverage(
    spark: SparkSession, data_dir: str, *, length: int = 32
) -> DataFrame:
    """Report whether each vessel is requested, is registered, and has at least `length` reports of history.

    `coverage` is `not_requested`, `no_history`, `short_history` or `ready`.
    """
    reports = REPORTS.read(spark, data_dir).select(*VESSEL_KEY, "report_time")
    requests = REQUESTS.read(spark, data_dir).select(*VESSEL_KEY, "request_time")
    vessel_stats = (
        reports.unionByName(requests, allowMissingColumns=True)
        .groupBy(*VESSEL_KEY)
        .agg(
            count("report_time").alias("reports"),
            count("request_time").alias("requests"),
            F.max("report_time").alias("last_report_time"),
            F.min("request_time").alias("first_request_time"),
        )
    )
    registered_vessels = (
        VESSELS.read(spark, data_dir)
        .select(*VESSEL_KEY, lit(True).alias("listed"))
        .distinct()
    )
    coverage = (
        when(col("requests") == 0, "not_requested")
        .when(col("reports") == 0, "no_history")
        .when(col("reports") < length, "short_history")
        .otherwise("ready")
    )
    return vessel_stats.join(registered_vessels, list(VESSEL_KEY), "left").select(
        "vessel_id",
        "reports",
        "requests",
        isnotnull("listed").alias("registered"),
        "last_report_time",
        "first_request_time",
        whole_seconds_between("last_report_time", "first_request_time").alias(
            "silence_seconds"
        ),
        coverage.alias("coverage"),
    )


@job
def vessel_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vessel's duplicate timestamps and late, incomplete and moored reports, and measure reporting gaps.

    A report is late if one with a later timestamp arrived before it. Gaps are in whole seconds, and count as
    long if they exceed 20 days.
    """
    reports = tracks(REPORTS.read(spark, data_dir)).running(
        previous_time=latest("report_time", own_row=False),
        first_id_ahead=least("report_id", WindowFrame.AFTER),
    )
    gap_seconds = whole_seconds_between("previous_time", "report_time")
    return reports.rows.groupBy(*VESSEL_KEY).agg(
        count("*").alias("reports"),
        count_if(col("report_time") == col("previous_time")).alias("repeated_times"),
        count_if(col("first_id_ahead") < col("report_id")).alias("late_reports"),
        (count("*") - count_if(is_valid_position())).alias("bad_positions"),
        count_if(ais.nullify_unknown_speed().isNull()).alias("unknown_speeds"),
        count_if(ais.nullify_unknown_heading().isNull()).alias("unknown_headings"),
        count_if(ais.is_moored()).alias("moored_reports"),
        count_if(gap_seconds > ais.MAX_REPORT_GAP_SECONDS).alias("long_gaps"),
        F.max(gap_seconds).alias("max_gap"),
        # `median` keeps one counter per distinct gap. Gaps sum to the track's duration, so a year of
        # data has fewer than 8,000 distinct whole-second gaps, regardless of the number of reports.
        median(gap_seconds).alias("median_gap"),
    )


@job
def vessel_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's daily and cumulative distance travelled.

    A leg connects two consecutive positions at most 20 days apart, and is attributed to the later one's date.
    """
    reports = tracks(REPORTS.read(spark, data_dir, is_valid_position()))
    legs = reports.lag(
        previous_time="report_time", previous_lat="latitude", previous_lon="longitude"
    ).rows
    is_leg = _is_within_max_gap("previous_time")
    leg_km = when(
        is_leg, great_circle_km("previous_lat", "previous_lon", *COORDINATES)
    ).otherwise(0.0)
    daily = legs.groupBy(
        *VESSEL_KEY, calendar_date("report_time").alias("report_date")
    ).agg(
        count("*").alias("reports"),
        count_if(is_leg).alias("legs"),
        F.sum(leg_km).alias("distance_km"),
    )
    # With one row per date, each vessel's partition is small enough for a regular window function.
    return daily.withColumn(
        "total_km",
        F.sum("distance_km").over(
            Window.partitionBy(*VESSEL_KEY).orderBy("report_date")
        ),
    )


@job
def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier positions that are unreachable from both adjacent positions at the maximum reportable speed.

    Positions are deduplicated by vessel and timestamp, keeping the first to arrive.
    """
    position = struct("report_time", *COORDINATES)

    def get_adjacent_positions(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "before": lag(position).over(window_spec),
            "after": lead(position).over(window_spec),
        }

    def distance_to(neighbour: str) -> Column:
        return great_circle_km(
            f"{neighbour}.latitude", f"{neighbour}.longitude", *COORDINATES
        )

    def is_unreachable(neighbour: str) -> Column:
        hours = F.abs(hours_between(f"{neighbour}.report_time", "report_time"))
        return (
            distance_to(neighbour)
            > POSITION_TOLERANCE_KM + ais.TOP_SPEED_KNOTS * KM_PER_NAUTICAL_MILE * hours
        )

    reports = tracks(REPORTS.read(spark, data_dir, is_valid_position())).lag(
        previous_time="report_time"
    )
    deduplicated = reports.where(~col("report_time").eqNullSafe(col("previous_time")))
    positions = deduplicated.neighbours(get_adjacent_positions, before=1, after=1).rows
    return positions.where(is_unreachable("before") & is_unreachable("after")).select(
        "report_id",
        "vessel_id",
        "report_time",
        *COORDINATES,
        distance_to("before").alias("km_before"),
        distance_to("after").alias("km_after"),
    )


@job
def moored_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive moored reports at the same port into stays, with the port name and duration.

    Missing status and port values are filled along the track first. A reporting gap of over 20 days ends a stay.
    """
    reports = tracks(REPORTS.read(spark, data_dir)).running(
        previous_time=latest("report_time", own_row=False)
    )
    # The previous row's filled value is the last non-null value before this row, falling back to the track's first.
    was_moored = ais.is_moored(coalesce("navstat_earlier", "navstat_first"))
    is_same_port = coalesce("port_id_earlier", "port_id_first").eqNullSafe(
        col("port_id_filled")
    )
    new_stay_flag = when(
        _is_within_max_gap("previous_time") & was_moored & is_same_port, 0
    ).otherwise(1)
    moored = fill_gaps(reports, ["navstat", "port_id"]).where(
        ais.is_moored("navstat_filled")
    )
    numbered = moored.running(stay_no=total(new_stay_flag)).rows
    stays = numbered.groupBy(
        *VESSEL_KEY, "stay_no", col("port_id_filled").alias("port_id")
    ).agg(
        F.min("report_time").alias("first_time"),
        F.max("report_time").alias("last_time"),
        count("*").alias("reports"),
    )
    duration = whole_seconds_between("first_time", "last_time").alias("stay_seconds")
    return _with_port_name(stays, spark, data_dir).select(
        "vessel_id",
        "stay_no",
        "port_id",
        "port_name",
        "first_time",
        "last_time",
        duration,
        "reports",
    )


@job
def approx_signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measurement in one pass, with approximate quantiles for choosing outlier thresholds."""
    return statistics.profile(
        REPORTS.read(spark, data_dir), list(VALID_RANGES), PROFILE_PROBABILITIES
    )


@job
def approx_port_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vessels reporting each port, per month (`YYYY-MM`) and over `all` months."""
    reports = REPORTS.read(spark, data_dir).dropna(subset=["port_id"])
    month = trunc(calendar_date("report_time"), "month").alias("month")
    monthly = reports.groupBy("port_id", month).agg(
        count("*").alias("reports"),
        statistics.distinct_sketch(col("vessel_id")).alias("sketch"),
    )
    period = explode(
        array(substring_index(col("month").cast("string"), "-", 2), lit("all"))
    )
    traffic = (
        monthly.withColumn("period", period)
        .groupBy("port_id", "period")
        .agg(
            F.sum("reports").alias("reports"),
            theta_sketch_estimate(
                theta_union_agg("sketch", statistics.SKETCH_BITS)
            ).alias("vessel_count"),
        )
    )
    return _with_port_name(traffic, spark, data_dir).select(
        "port_id", "period", "port_name", "reports", "vessel_count"
    )
