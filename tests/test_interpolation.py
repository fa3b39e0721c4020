from datetime import datetime, timedelta

import pytest

from tests.support import build_arrow_table
from wakeline.operators.interpolation import STEPS_PER_CHUNK, interpolate_gaps
from wakeline.plans.maps import fill_track_gaps
from wakeline.sources.tables import REPORTS

# Daylight saving time starts on this night in the test time zone, skipping an hour.
START = datetime(2024, 3, 10, 0, 30, 0, 7)
HOUR = timedelta(hours=1)


def collect_interpolated_points(spark, positions: list[tuple], *args) -> list[tuple]:
    rows = [
        {
            "report_id": report_id,
            "vessel_id": "v",
            "report_time": START + offset,
            "latitude": lat,
            "longitude": lon,
        }
        for report_id, (offset, lat, lon) in enumerate(positions)
    ]
    points_df = interpolate_gaps(
        spark.createDataFrame(build_arrow_table(REPORTS, rows), REPORTS.schema), *args
    )
    return sorted(
        (point.point_time - START, *point[2:]) for point in points_df.collect()
    )


def test_interpolates_across_antimeridian_using_last_report_per_timestamp(spark):
    positions = [
        (0 * HOUR, 9.0, 9.0),
        (0 * HOUR, 0.0, 178.0),
        (2 * HOUR, 91.0, 0.0),
        (4 * HOUR, 5.0, 5.0),
    ]
    assert collect_interpolated_points(
        spark, [*positions, (4 * HOUR, 8.0, -178.0)]
    ) == [
        (0 * HOUR, 1, False, 0, 178),
        (1 * HOUR, 1, True, 2, 179),
        (2 * HOUR, 1, True, 4, -180),
        (3 * HOUR, 1, True, 6, -179),
        (4 * HOUR, 4, False, 8, -178),
    ]


def test_gap_thresholds_have_microsecond_precision(spark):
    offsets = [
        0 * HOUR,
        2 * HOUR,
        4 * HOUR + timedelta.resolution,
        5 * HOUR + 2 * timedelta.resolution,
    ]
    points = collect_interpolated_points(
        spark, [(offset, 0.0, 180.0) for offset in offsets], HOUR, 2 * HOUR
    )
    assert [offset for offset, _, is_interpolated, *_ in points if is_interpolated] == [
        HOUR,
        offsets[2] + HOUR,
    ]


def test_small_step_fills_gap_spanning_multiple_chunks(spark):
    second = timedelta(seconds=1)
    num_steps = 2 * STEPS_PER_CHUNK + 1
    points = collect_interpolated_points(
        spark, [(0 * second, 0.0, 0.0), (num_steps * second, 1.0, 1.0)], second
    )
    assert [offset for offset, *_ in points] == [
        i * second for i in range(num_steps + 1)
    ]


def test_interpolation_is_idempotent_and_requires_positive_step(spark, odd_dir):
    df = fill_track_gaps(spark, odd_dir).withColumnsRenamed(
        {"point_time": "report_time", "source_id": "report_id"}
    )
    assert interpolate_gaps(df).groupBy("added").count().collect() == [
        (False, df.count())
    ]
    with pytest.raises(ValueError, match="positive"):
        interpolate_gaps(df, timedelta(0))
