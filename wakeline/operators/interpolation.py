"""Fill gaps in vessel tracks by linear interpolation between consecutive reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence, when

from wakeline.functions.geo import COORDINATES, is_valid_position, wrap_longitude
from wakeline.functions.temporal import microseconds_between
from wakeline.operators.tracks import TRACK_ORDER, VESSEL_KEY, tracks

# Gaps are first split into chunks of this many steps, to bound the array size when the step is very small.
STEPS_PER_CHUNK = 4096


def interpolate_gaps(
    reports: DataFrame,
    step: timedelta = timedelta(hours=1),
    max_gap: timedelta = timedelta(days=20),
) -> DataFrame:
    """Return gap-filled tracks with `vessel_id`, `point_time`, `source_id`, `added`, `latitude` and `longitude`.

    Reports with valid positions are deduplicated by vessel and timestamp, keeping the last to arrive. Gaps of up to
    `max_gap` get a point every `step`, flagged as `added` and with the preceding report as its source. Coordinates
    are interpolated linearly, taking the shorter arc in longitude. The operation is idempotent.
    """
    if step <= timedelta(0):
        raise ValueError(f"The step must be positive, not {step}")
    step_us, max_gap_us = (
        duration // timedelta.resolution for duration in (step, max_gap)
    )
    segments = (
        tracks(
            reports.where(is_valid_position()).select(
                *VESSEL_KEY, *TRACK_ORDER, *COORDINATES
            )
        )
        .lead(next_time="report_time")
        .where(~col("next_time").eqNullSafe(col("report_time")))
        .lead(next_lat="latitude", next_lon="longitude")
        .rows.withColumn("gap", microseconds_between("report_time", "next_time"))
    )
    segments = segments.withColumn(
        "last",
        when(col("gap") <= max_gap_us, expr(f"(gap - 1) div {step_us}")).otherwise(0),
    )
    chunks = segments.withColumn(
        "first", explode(sequence(lit(0), "last", lit(STEPS_PER_CHUNK)))
    )
    step_indices = sequence(
        "first", least("last", col("first") + (STEPS_PER_CHUNK - 1))
    )

    is_interpolated = col("number") > 0
    fraction = col("number") * step_us / col("gap")
    latitude, longitude = map(col, COORDINATES)
    delta_lat = col("next_lat") - latitude
    delta_lon = wrap_longitude(col("next_lon") - longitude)
    return chunks.withColumn("number", explode(step_indices)).select(
        *VESSEL_KEY,
        (
            col("report_time")
            + col("number") * expr(f"INTERVAL {step_us} MICROSECONDS")
        ).alias("point_time"),
        col("report_id").alias("source_id"),
        is_interpolated.alias("added"),
        when(is_interpolated, latitude + fraction * delta_lat)
        .otherwise(latitude)
        .alias("latitude"),
        when(is_interpolated, wrap_longitude(longitude + fraction * delta_lon))
        .otherwise(longitude)
        .alias("longitude"),
    )
