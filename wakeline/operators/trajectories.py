"""Polylines and markers for a map of vessel movements."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    hypot,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.arrow import list_lengths
from wakeline.functions.geo import COORDINATES, is_valid_position
from wakeline.functions.numeric import clamp, three_decimals
from wakeline.functions.temporal import calendar_date, format_timestamp
from wakeline.operators.ordered import OrderedGroups, latest
from wakeline.operators.skew import SizedTable, lookup_join, small_group_rows
from wakeline.operators.splits import with_row_number
from wakeline.operators.tracks import TRACK_ORDER, VESSEL_KEY, tracks
from wakeline.session import materialize

PALETTE_SIZE = 10
POINT_COLUMNS = (*VESSEL_KEY, *TRACK_ORDER, *COORDINATES)
DAY_KEY = (*VESSEL_KEY, "report_date")
# A segment is the part of a daily path between two retained points, identified by its first `point_no`.
SEGMENT_KEY = (*DAY_KEY, "stretch")


def vessel_colors(reports: DataFrame) -> DataFrame:
    """Assign each vessel a `color_index`: its index among the sorted vessel ids, modulo the palette size."""
    numbered = with_row_number(
        materialize(reports.select(*VESSEL_KEY).distinct()), VESSEL_KEY
    )
    return numbered.select(
        *VESSEL_KEY, (col("row_no") % PALETTE_SIZE).cast("int").alias("color_index")
    )


def _path() -> Column:
    """Return an aggregate expression that collects the group's points in track order."""
    return sort_array(collect_list(struct(*TRACK_ORDER, *COORDINATES))).alias("path")


def trajectory_lines(reports: DataFrame, chunk_size: int) -> DataFrame:
    """Build each vessel's coloured polyline, split into consecutive chunks of `chunk_size` points."""
    colored = (
        tracks(reports.dropna(subset=COORDINATES))
        .numbered("point_no")
        .attach(vessel_colors(reports))
    )
    chunks = colored.rows.groupBy(
        *VESSEL_KEY,
        "color_index",
        floor(col("point_no") / chunk_size).alias("piece_no"),
    )
    return chunks.agg(_path()).select(
        "vessel_id",
        "piece_no",
        "color_index",
        size("path").alias("points"),
        array_min("path.report_time").alias("first_time"),
        array_max("path.report_time").alias("last_time"),
        col("path.latitude").alias("latitudes"),
        col("path.longitude").alias("longitudes"),
    )


def hover_text() -> Column:
    fields = {
        "ID": col("vessel_id"),
        "Time": format_timestamp("report_time"),
        "Lat": three_decimals("latitude"),
        "Lon": three_decimals("longitude"),
    }
    return concat_ws(
        "<br>", *[concat(lit(f"{label}: "), value) for label, value in fields.items()]
    )


def trajectory_points(reports: DataFrame) -> DataFrame:
    """Build one coloured, labelled marker for each report that has a position."""
    points = reports.select(*VESSEL_KEY, *TRACK_ORDER, *COORDINATES).dropna()
    return lookup_join(points, vessel_colors(reports), VESSEL_KEY).select(
        "report_id",
        "vessel_id",
        *COORDINATES,
        "color_index",
        hover_text().alias("hover_text"),
    )


def simplify(reports: DataFrame, tolerance: float) -> DataFrame:
    """Simplify polylines with Douglas-Peucker, so every dropped point is within `tolerance` degrees of the result.

    A polyline is one vessel's path on one calendar date, split where it crosses the antimeridian.
    """
    points = reports.where(is_valid_position()).select(
        *POINT_COLUMNS, calendar_date("report_time").alias("report_date")
    )
    max_points = small_group_rows(reports.sparkSession)
    oversized_days = SizedTable.of(
        points.groupBy(*DAY_KEY).count().where(col("count") > max_points)
    )
    if oversized_days.rows.isEmpty():
        return _simplify_groups(points, DAY_KEY, tolerance)
    segments = _split_long_lines(
        lookup_join(points, oversized_days, DAY_KEY, "left_semi"), tolerance, max_points
    )
    short_lines = _simplify_groups(
        lookup_join(points, oversized_days, DAY_KEY, "left_anti"), DAY_KEY, tolerance
    )
    return short_lines.union(
        _simplify_groups(segments, SEGMENT_KEY, tolerance).distinct()
    )


def _split_long_lines(
    points: DataFrame, tolerance: float, max_points: int
) -> DataFrame:
    """Run the first Douglas-Peucker iterations as aggregations, until every `SEGMENT_KEY` group fits in one task.

    The split point of a segment is included in both halves.
    """
    daily_tracks = (
        OrderedGroups.of(points, DAY_KEY, TRACK_ORDER)
        .lag(previous_lon="longitude")
        .numbered("point_no")
    )
    is_line_start = isnull("previous_lon") | (
        F.abs(col("longitude") - col("previous_lon")) > 180
    )
    rows = materialize(
        daily_tracks.running(
            stretch=latest(when(is_line_start, col("point_no")))
        ).rows.drop("previous_lon")
    )
    columns = rows.columns
    point = struct("point_no", *COORDINATES)
    short_segments = []
    while True:
        endpoints = (
            F.min(point).alias("first"),
            F.max(point).alias("last"),
            count("*").alias("n"),
        )
        endpoints = rows.groupBy(*SEGMENT_KEY).agg(*endpoints)
        endpoints = SizedTable.of(endpoints.where(col("n") > max(max_points, 2)))
        short_segments.append(lookup_join(rows, endpoints, SEGMENT_KEY, "left_anti"))
        if endpoints.rows.isEmpty():
            return reduce(DataFrame.unionByName, short_segments)
        deviations = lookup_join(rows, endpoints, SEGMENT_KEY, "inner").withColumn(
            "deviation", _distance_to_segment()
        )
        farthest = F.max(struct("deviation", (-col("point_no")).alias("earliness")))
        exceeds_tolerance = farthest.deviation > tolerance
        split_points = deviations.groupBy(*SEGMENT_KEY).agg(
            when(exceeds_tolerance, -farthest.earliness).alias("peak")
        )
        point_no = col("point_no")
        split_no = col("peak")
        is_in_first_half = coalesce(
            point_no <= split_no,
            point_no.isin(col("first.point_no"), col("last.point_no")),
        )
        segment_ids = array_compact(
            array(
                when(is_in_first_half, col("stretch")),
                when(point_no >= split_no, split_no),
            )
        )
        rows = materialize(
            lookup_join(deviations, split_points, SEGMENT_KEY)
            .withColumn("stretch", explode(segment_ids))
            .select(columns)
        )


def _distance_to_segment() -> Column:
    """Return a point's distance to the line segment between the points `first` and `last`."""
    chord = [col(f"last.{name}") - col(f"first.{name}") for name in COORDINATES]
    offset = [col(name) - col(f"first.{name}") for name in COORDINATES]
    projection = try_divide(
        offset[0] * chord[0] + offset[1] * chord[1],
        chord[0] * chord[0] + chord[1] * chord[1],
    )
    return hypot(
        *(
            offset_i - clamp(zeroifnull(projection), 0, 1) * chord_i
            for offset_i, chord_i in zip(offset, chord)
        )
    )


def _simplify_groups(
    points: DataFrame, keys: tuple[str, ...], tolerance: float
) -> DataFrame:
    """Simplify the path of each group. Each group must fit in a single task."""

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["path"]))
            rows = pa.RecordBatch.from_struct_array(batch["path"].flatten())
            complex_points = (
                rows["longitude"].to_numpy() + 1j * rows["latitude"].to_numpy()
            )
            is_boundary = (np.diff(path_idx) != 0) | (
                np.abs(np.diff(complex_points.real)) > 180
            )
            keep_mask = _douglas_peucker(
                complex_points,
                np.r_[True, is_boundary] | np.r_[is_boundary, True],
                tolerance,
            )
            yield rows.filter(keep_mask).add_column(
                0, "vessel_id", batch["vessel_id"].take(path_idx[keep_mask])
            )

    schema = points.select(*POINT_COLUMNS).schema.toNullable()
    return (
        points.groupBy(*keys)
        .agg(_path())
        .select(*VESSEL_KEY, "path")
        .mapInArrow(simplify_batches, schema)
    )


def _douglas_peucker(
    points: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Mark the points to retain in `keep_mask`, which initially marks the endpoints of all polylines.

    Each pass splits all unfinished segments at once.
    """
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        segment_idx = np.searchsorted(anchors, pending)
        start = points[anchors[segment_idx - 1]]
        chord = points[anchors[segment_idx]] - start
        offset = points[pending] - start
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real
        deviation = np.abs(offset - np.clip(projection, 0, 1) * chord)
        max_deviation = np.zeros(len(anchors))
        np.maximum.at(max_deviation, segment_idx, deviation)
        exceeds_tolerance = max_deviation[segment_idx] > tolerance
        split_candidates = np.flatnonzero(
            exceeds_tolerance & (deviation == max_deviation[segment_idx])
        )
        keep_mask[
            pending[
                split_candidates[
                    np.diff(segment_idx[split_candidates], prepend=-1) != 0
                ]
            ]
        ] = True
        pending = pending[exceeds_tolerance & ~keep_mask[pending]]
    return keep_mask
