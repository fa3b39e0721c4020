"""Jobs that prepare vessel tracks for map visualization."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct, when, zeroifnull

from wakeline.functions.geo import COORDINATES, is_valid_position
from wakeline.operators import trajectories
from wakeline.operators.interpolation import interpolate_gaps
from wakeline.operators.ordered import earliest, total
from wakeline.operators.splits import with_row_number
from wakeline.operators.tracks import TRACK_ORDER, track_lengths, tracks
from wakeline.registry import job
from wakeline.session import materialize, resolve_output_dir
from wakeline.sources.tables import REPORTS


def _export_json(df: DataFrame, output: str | None, prefix: str) -> DataFrame:
    path = f"{resolve_output_dir(df.sparkSession, output)}/{prefix}-{uuid.uuid4()}"
    df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    return df


@job
def export_trajectory_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    piece_points: int = 1000,
    output: str | None = None,
) -> DataFrame:
    """Export each vessel's colour-coded, time-ordered polyline as JSON, in chunks of `piece_points` points."""
    lines = trajectories.trajectory_lines(REPORTS.read(spark, data_dir), piece_points)
    return _export_json(materialize(lines), output, "lines")


@job
def export_trajectory_points(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each reported position to JSON as a colour-coded marker with hover text."""
    return _export_json(
        trajectories.trajectory_points(REPORTS.read(spark, data_dir)), output, "points"
    )


@job
def simplified_trajectories(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Simplify each vessel's daily polyline so that every dropped point is within `tolerance` degrees of it."""
    simplified = trajectories.simplify(
        REPORTS.read(spark, data_dir, is_valid_position()), tolerance
    )
    return simplified.select("report_id", "vessel_id", "report_time", *COORDINATES)


@job
def busiest_vessel_track(
    spark: SparkSession, data_dir: str, *, vessel_id: str | None = None
) -> DataFrame:
    """Return one vessel's reports numbered in time order, defaulting to the vessel with the most reports."""
    reports = REPORTS.read(spark, data_dir)
    if vessel_id is None:
        busiest_vessel = min_by("vessel_id", struct(-col("reports"), "vessel_id"))
        vessel_id = track_lengths(reports, "reports").agg(busiest_vessel).first()[0]
    track = with_row_number(
        reports.where(col("vessel_id") == vessel_id), TRACK_ORDER, "seq_no"
    )
    return track.select(
        "seq_no", "report_id", "vessel_id", "report_time", *COORDINATES, "sog", "cog"
    )


@job
def rebuild_tracks_from_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild tracks from cumulative position deltas, unwrapping longitude across the antimeridian.

    `crossings` is the running count of a vessel's eastward minus westward crossings.
    """
    vessel_tracks = tracks(REPORTS.read(spark, data_dir, is_valid_position()))
    lon_delta = zeroifnull(col("longitude") - col("previous_lon"))
    crossing = when(lon_delta < -180, 1).when(lon_delta > 180, -1).otherwise(0)
    deltas = vessel_tracks.lag(
        previous_lat="latitude", previous_lon="longitude"
    ).with_columns(
        lat_move=zeroifnull(col("latitude") - col("previous_lat")),
        long_move=lon_delta + 360 * crossing,
    )
    cumulative = deltas.running(
        crossings=total(crossing),
        north=total("lat_move"),
        east=total("long_move"),
        first_lat=earliest("latitude"),
        first_lon=earliest("longitude"),
    )
    return cumulative.rows.select(
        "report_id",
        "vessel_id",
        "lat_move",
        "long_move",
        "crossings",
        (col("first_lat") + col("north")).alias("lat_rebuilt"),
        (col("first_lon") + col("east")).alias("long_rebuilt"),
    )


@job
def fill_track_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    step_hours: float = 1,
    longest_gap_hours: float = 480,
) -> DataFrame:
    """Interpolate positions at a fixed interval across the gaps in each track, and flag the new rows as `added`."""
    step = timedelta(hours=step_hours)
    max_gap = timedelta(hours=longest_gap_hours)
    return interpolate_gaps(
        REPORTS.read(spark, data_dir, is_valid_position()), step, max_gap
    )
