"""Test that approximate jobs match exact computations within their documented error bounds."""

import itertools
import math
from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    read_rows,
    collect_rows,
    session_settings,
    query_duckdb,
    write_table,
)
from wakeline.operators.skew import SMALL_GROUP_ROWS_SETTING
from wakeline.plans import audit, evaluation, evaluation_sql, maps
from wakeline.sources.tables import REPORTS
from wakeline.sources.tables_sql import VALID_POSITION_REPORTS


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_signal_profile(spark, data_dir):
    reports = read_rows(data_dir, REPORTS)
    profiles = audit.approx_signal_profile(spark, data_dir).collect()
    assert len(profiles) == 7
    for row in profiles:
        values = np.array(
            [
                report[row.column_name]
                for report in reports
                if report[row.column_name] is not None
            ]
        )
        assert (row.value_count, row.missing) == (
            len(values),
            len(reports) - len(values),
        )
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert row.mean_value == pytest.approx(values.mean())
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.05)
        for probability, estimate in zip(
            audit.PROFILE_PROBABILITIES, row.quantiles, strict=True
        ):
            assert np.sum(values < estimate) <= (probability + 0.001) * len(values) + 1
            assert np.sum(values <= estimate) >= (probability - 0.001) * len(values) - 1


def test_port_traffic(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT port_id, period, port_name, count(*) AS reports, count(DISTINCT vessel_id) AS vessel_count
        FROM (SELECT *, unnest([strftime(report_time, '%Y-%m'), 'all']) AS period FROM ais_train)
        LEFT JOIN ports USING (port_id) WHERE port_id IS NOT NULL GROUP BY ALL ORDER BY port_id, period
        """,
    )
    estimated = collect_rows(
        audit.approx_port_traffic(spark, data_dir).orderBy("port_id", "period")
    )
    assert estimated == [
        row | {"vessel_count": pytest.approx(row["vessel_count"], rel=0.05)}
        for row in exact
    ]


def test_error_quantiles(spark, data_dir):
    sql = f"SELECT submission_name, list(km ORDER BY km) AS errors FROM {evaluation_sql.SPHERE_ERRORS} GROUP BY ALL"
    exact = {
        row["submission_name"]: row["errors"] for row in query_duckdb(data_dir, sql)
    }
    estimated = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        errors = exact[row.submission_name]
        assert (row.pairs, row.max_km) == pytest.approx(
            (len(errors), errors[-1]), abs=1e-8
        )
        for name, p in evaluation.ERROR_QUANTILES.items():
            min_rank = max(1, math.floor((p - 0.001) * row.pairs))
            max_rank = min(row.pairs, math.ceil((p + 0.001) * row.pairs) + 1)
            assert (
                errors[min_rank - 1] - 1e-8 <= row[name] <= errors[max_rank - 1] + 1e-8
            )


def douglas_peucker(line: list[dict], tolerance: float) -> set[int]:
    (x1, y1), (x2, y2) = (
        (row["longitude"], row["latitude"]) for row in (line[0], line[-1])
    )
    dx, dy = x2 - x1, y2 - y1

    def distance_to_segment(row: dict) -> float:
        x, y = row["longitude"] - x1, row["latitude"] - y1
        projection = (
            min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        )
        return math.hypot(x - projection * dx, y - projection * dy)

    farthest_index = max(range(len(line)), key=lambda i: distance_to_segment(line[i]))
    if distance_to_segment(line[farthest_index]) <= tolerance:
        return {line[0]["report_id"], line[-1]["report_id"]}
    return douglas_peucker(line[: farthest_index + 1], tolerance) | douglas_peucker(
        line[farthest_index:], tolerance
    )


def read_daily_tracks(data_dir: str) -> list[list[dict]]:
    rows = query_duckdb(
        data_dir,
        f"SELECT * FROM {VALID_POSITION_REPORTS} ORDER BY vessel_id, report_time, report_id",
    )
    tracks = [[rows[0]]]
    for prev, row in itertools.pairwise(rows):
        same_day = (prev["vessel_id"], prev["report_time"].date()) == (
            row["vessel_id"],
            row["report_time"].date(),
        )
        if not same_day or abs(row["longitude"] - prev["longitude"]) > 180:
            tracks.append([])
        tracks[-1].append(row)
    return tracks


def test_simplified_trajectories_match_recursive_douglas_peucker(spark, data_dir):
    expected = set().union(
        *[douglas_peucker(line, 0.01) for line in read_daily_tracks(data_dir)]
    )
    assert sorted(
        row.report_id for row in maps.simplified_trajectories(spark, data_dir).collect()
    ) == sorted(expected)


def test_oversized_trajectories_match_recursive_douglas_peucker(spark, tmp_path):
    def make_report(
        report_id: int, vessel_id: str, latitude: float, longitude: float
    ) -> dict:
        position = {"latitude": latitude, "longitude": (longitude + 180) % 360 - 180}
        return {
            "report_id": report_id,
            "vessel_id": vessel_id,
            "report_time": datetime(2024, 1, 1),
        } | position

    rows = [make_report(i, "straight", i / 1e4, i / 1e3) for i in range(50_000)]
    rows += [
        make_report(-i, "winding", math.sin(i / 900) + i**2 / 1e7, 178 + i / 1e3)
        for i in range(1, 5000)
    ]
    input_dir = write_table(tmp_path, REPORTS, rows)
    with session_settings(spark, {SMALL_GROUP_ROWS_SETTING: "1000"}):
        retained_ids = sorted(
            row.report_id
            for row in maps.simplified_trajectories(spark, input_dir).collect()
        )
    assert retained_ids == sorted(
        set().union(
            *[douglas_peucker(line, 0.01) for line in read_daily_tracks(input_dir)]
        )
    )
    assert [report_id for report_id in retained_ids if report_id >= 0] == [0, 49_999]
