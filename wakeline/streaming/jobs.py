"""Structured Streaming jobs. Each processes input files incrementally and returns its output table.

`output` stores the result and the checkpoint, so a rerun with the same directory reads only new files.
`files_per_batch` limits the micro-batch size. `interval` sets a processing-time trigger, which keeps
the job polling for new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, window

from wakeline.functions import ais
from wakeline.operators.cleaning import drop_moored
from wakeline.operators.scaling import column_statistics
from wakeline.operators.skew import SizedTable
from wakeline.operators.tracks import (
    STATE_COLUMNS,
    VESSEL_KEY,
    last_good_positions,
    last_known_values,
)
from wakeline.registry import job
from wakeline.sources.tables import (
    OBSERVED_POSITIONS,
    REPORT_LINES,
    REPORTS,
    REQUESTS,
    SUBMISSIONS,
)
from wakeline.sources.text_files import stream_text_lines
from wakeline.streaming import steps
from wakeline.streaming.runner import StreamRun


@job
def stream_ingest_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: str | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated valid reports to the `reports` table and invalid lines to `quarantine`.

    Streams text files from the `deliveries` directory if given, otherwise the raw report lines table.
    """
    run = StreamRun(spark, data_dir, output, files_per_batch, interval)
    lines = (
        stream_text_lines(spark, deliveries, run.files_per_batch)
        if deliveries
        else run.read(REPORT_LINES)
    )
    return (
        run.commit_batches(lines, steps.store_new_reports)
        .read("reports")
        .drop("report_date")
    )


@job
def stream_last_known_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each vessel's last known values. Late reports only fill values missing from newer ones."""
    run = StreamRun(spark, data_dir, output, files_per_batch, interval)
    return run.upsert_groups(
        last_known_values(run.read(REPORTS), STATE_COLUMNS), "states", VESSEL_KEY
    )


@job
def stream_previous_position(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute each report's previous position and elapsed seconds, updating them when late reports arrive."""
    run = StreamRun(spark, data_dir, output, files_per_batch, interval)
    features = run.commit_batches(run.read(REPORTS), steps.link_positions).read(
        "features"
    )
    return features.select(
        "report_id",
        "vessel_id",
        "previous_id",
        "previous_lat",
        "previous_lon",
        "elapsed_seconds",
    )


@job
def stream_rolling_speed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each moving vessel's mean speed in knots over 72-hour sliding windows starting every midnight."""
    run = StreamRun(spark, data_dir, output, files_per_batch, interval)
    window_stats = (
        drop_moored(run.read(REPORTS))
        .groupBy(*VESSEL_KEY, window("report_time", "3 days", "1 day"))
        .agg(
            count("*").alias("reports"),
            count(ais.sog_to_knots()).alias("speeds"),
            avg(ais.sog_to_knots()).alias("avg_knots"),
        )
    )
    speeds = window_stats.select(
        *VESSEL_KEY,
        col("window.start").alias("span_start"),
        "reports",
        "speeds",
        "avg_knots",
    )
    return run.upsert_groups(speeds, "speeds", [*VESSEL_KEY, "span_start"])


@job
def stream_track_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Split each track into segments at gaps of over 20 days. A late report may extend a segment or merge two."""
    run = StreamRun(spark, data_dir, output, files_per_batch, interval)
    return run.commit_batches(run.read(REPORTS), steps.merge_segments).read("segments")


@job
def stream_scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the scaler parameters for the raw measurements without rereading historical data."""
    run = StreamRun(spark, data_dir, output, files_per_batch, interval)
    statistics = column_statistics(run.read(REPORTS), ais.MEASUREMENTS)
    store = run.commit_batches(
        statistics, lambda batch, _: {"scaler": batch}, "complete"
    )
    return store.read("scaler").drop("minmax_scale")


@job
def stream_submission_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running submission scores as forecasts and observed positions arrive in any order."""
    run = StreamRun(spark, data_dir, output, files_per_batch, interval)
    pairs = steps.join_forecast_and_observation_streams(
        run.read(SUBMISSIONS), run.read(OBSERVED_POSITIONS)
    )
    return run.commit_batches(pairs, steps.add_scores).read("scores").drop("cost_km")


@job
def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Answer each request from its vessel's last valid position, with status `ok`, `stale` or `unknown`."""
    run = StreamRun(spark, data_dir, output, files_per_batch, interval)
    positions = SizedTable.of(last_good_positions(REPORTS.read(spark, data_dir)))
    return run.commit_batches(
        run.read(REQUESTS), lambda batch, _: steps.answer(batch, positions)
    ).read("answers")
