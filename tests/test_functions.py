import numpy as np
import pyarrow as pa
import pytest

from wakeline.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    wrap_latitude,
    wrap_longitude,
)
from wakeline.functions.numeric import three_decimals

HALF_MERIDIAN_M = 20_003_931.4586


def evaluate(spark, func, *columns) -> list:
    names = [f"c{i}" for i in range(len(columns))]
    table = pa.table([pa.array(column, pa.float64()) for column in columns], names)
    return spark.createDataFrame(table).select(func(*names)).toArrow()[0].to_pylist()


def test_three_decimals_rounds_exact_binary_value(spark):
    ties = (np.arange(-3000, 3000) + 0.5) / 1000
    values = [
        *ties,
        *np.nextafter(ties, 9),
        *np.nextafter(ties, -9),
        -1e-9,
        1234567.0625,
    ]
    assert evaluate(spark, three_decimals, values) == [
        f"{value:.3f}" for value in values
    ]


def test_wrapping_is_half_open_and_preserves_in_range_values(spark):
    assert evaluate(spark, wrap_longitude, [180, -180, 541, -181, 0.1, None]) == [
        -180,
        -180,
        -179,
        179,
        0.1,
        None,
    ]
    assert evaluate(spark, wrap_latitude, [90, -95, -1e-300]) == [-90, 85, -1e-300]


def test_great_circle_is_accurate_for_nearby_and_antipodal_points(spark):
    eps = 1e-7
    distances = evaluate(
        spark,
        great_circle_km,
        [10, 10, 10],
        [20, 20, 20],
        [10, 10 + eps, eps - 10],
        [20, 20, -160],
    )
    assert distances == pytest.approx(
        EARTH_RADIUS_KM * np.radians([0, eps, 180 - eps]), abs=1e-9, rel=0
    )
