"""Sliding-window datasets, window staging, and train/validation splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
)

from wakeline.functions.ais import MEASUREMENTS
from wakeline.functions.geo import COORDINATES
from wakeline.functions.numeric import to_double_array
from wakeline.functions.temporal import calendar_date
from wakeline.operators import features, splits
from wakeline.operators.ordered import OrderedGroups, top_n_per_group
from wakeline.operators.scoring import DAY_WEIGHTS, day_weight
from wakeline.operators.skew import lookup_join
from wakeline.operators.staging import (
    WindowSet,
    WindowSpec,
    build_windows,
    ensure_stage,
    window_lengths,
    write_stage,
)
from wakeline.operators.tracks import (
    TRACK_ORDER,
    VESSEL_KEY,
    last_rows,
    track_lengths,
    tracks,
)
from wakeline.operators.windows import sliding_windows, window_counts, with_id_ranges
from wakeline.plans.features import read_reports_and_requests
from wakeline.registry import job
from wakeline.session import materialize
from wakeline.sources.store import Store
from wakeline.sources.tables import REPORTS, REQUESTS


def load_windows(spark: SparkSession, data_dir: str, spec: WindowSpec) -> WindowSet:
    return build_windows(
        REPORTS.read(spark, data_dir), REQUESTS.read(spark, data_dir), spec
    )


@job
def prepare_training_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    kind: str = "n_in_1_out",
    length: int = 8,
    target_length: int = 1,
    scaler: str = "standard",
    stage: str | None = None,
) -> DataFrame:
    """Stage scaled windows of the cleaned features, with the next signals and deltas as targets.

    `kind` is `basic`, `n_in_1_out` or `n_in_m_out`; `scaler` is `standard`, `minmax` or `none`. The stage
    also stores the scaler, the forecast seed rows, and the unscaled positions. This job always
    rebuilds the stage; the training and forecasting jobs then reuse it.
    """
    spec = WindowSpec("moves", *window_lengths(kind, length, target_length), scaler)
    return write_stage(
        Store.at(spark, stage), load_windows(spark, data_dir, spec)
    ).windows


@job
def prepare_absolute_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    kind: str = "n_in_1_out",
    length: int = 32,
    target_length: int = 1,
    scaler: str = "minmax",
    stage: str | None = None,
) -> DataFrame:
    """Stage scaled windows of raw measurements and positions, including nulls, with the next state as the target."""
    spec = WindowSpec("absolute", *window_lengths(kind, length, target_length), scaler)
    return write_stage(
        Store.at(spark, stage), load_windows(spark, data_dir, spec)
    ).windows


@job
def resume_staged_windows(
    spark: SparkSession, data_dir: str, *, stage: str | None = None
) -> DataFrame:
    """Simulate restarts on an empty staging directory, and return the outcome and row counts of five runs.

    The stage is built, reused, rebuilt for a different window length, rebuilt after an interrupted rebuild
    that never wrote its scaler, and reused.
    """
    store, run_results = Store.at(spark, stage), []
    reports = REPORTS.read(spark, data_dir)
    requests = REQUESTS.read(spark, data_dir)

    def run_staging(length: int) -> WindowSet:
        staged, outcome = ensure_stage(
            store, reports, requests, WindowSpec(length=length)
        )
        counts = staged.windows.agg(
            *[
                count_if(splits.in_subset(name))
                for name in (splits.TRAIN, splits.VALIDATION)
            ]
        )
        run_results.append(
            (
                len(run_results) + 1,
                length,
                outcome,
                *counts.first(),
                staged.forecast_rows.count(),
            )
        )
        return staged

    run_staging(8)
    run_staging(8)
    short_windows = run_staging(3)
    store.begin().write({"windows": short_windows.runs})
    run_staging(3)
    run_staging(3)
    counts_schema = (
        "train_windows bigint, validation_windows bigint, forecast_rows bigint"
    )
    return spark.createDataFrame(
        run_results, f"run_no int, window_length int, outcome string, {counts_schema}"
    )


@job
def multi_step_windows(
    spark: SparkSession, data_dir: str, *, length: int = 8, target_length: int = 3
) -> DataFrame:
    """Build sliding windows of `length` input rows and `target_length` target rows from the raw tracks.

    Missing values are kept as null elements. The window that ends on a track's last report is excluded.
    """
    windows = sliding_windows(
        tracks(REPORTS.read(spark, data_dir)),
        MEASUREMENTS,
        MEASUREMENTS,
        length,
        target_length,
    )
    return windows.rows.select(
        "vessel_id",
        "start_no",
        "first_id",
        col("report_id").alias("target_id"),
        "x",
        "y",
    )


def load_complete_tracks(spark: SparkSession, data_dir: str) -> OrderedGroups:
    return features.move_features(read_reports_and_requests(spark, data_dir)).where(
        col("complete")
    )


@job
def next_step_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each complete row's unscaled inputs with the next complete row's signals and deltas."""
    return sliding_windows(
        load_complete_tracks(spark, data_dir), features.INPUTS, features.OUTPUTS, 1
    ).rows.select(
        col("first_id").alias("row_id"),
        "vessel_id",
        col("row_id").alias("target_id"),
        flatten("x").alias("x"),
        flatten("y").alias("y"),
    )


@job
def window_index(
    spark: SparkSession, data_dir: str, *, length: int = 32, target_length: int = 1
) -> DataFrame:
    """Return each vessel's window ID range, flagging vessels whose tracks are too short for a window."""
    return with_id_ranges(
        window_counts(REPORTS.read(spark, data_dir), length, target_length)
    )


@job
def drop_short_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 32,
    target_length: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Return the reports of vessels with at least one window, and write the other vessels to `dropped_vessels`."""
    reports = REPORTS.read(spark, data_dir)
    counts = materialize(
        window_counts(reports, length, target_length).withColumnRenamed(
            "reports", "track_length"
        )
    )
    Store.at(spark, output).commit(
        {"dropped_vessels": counts.where("dropped").select(*VESSEL_KEY, "track_length")}
    )
    eligible_vessels = counts.where(~col("dropped")).select(*VESSEL_KEY, "track_length")
    positions = reports.select("report_id", "vessel_id", "report_time", *COORDINATES)
    return lookup_join(positions, eligible_vessels, VESSEL_KEY, "inner").select(
        *positions.columns, "track_length"
    )


@job
def forecast_seed_windows(
    spark: SparkSession, data_dir: str, *, length: int = 16
) -> DataFrame:
    """Return each requested vessel's last `length` reports, last position and request count."""
    report_struct = struct(
        *TRACK_ORDER, *COORDINATES, to_double_array(MEASUREMENTS).alias("state")
    )
    seeds = last_rows(REPORTS.read(spark, data_dir), length).groupBy(*VESSEL_KEY)
    seeds = seeds.agg(sort_array(collect_list(report_struct)).alias("rows"))
    vessels = track_lengths(REQUESTS.read(spark, data_dir), "forecast_steps").join(
        seeds, list(VESSEL_KEY), "left"
    )
    last_report = try_element_at("rows", lit(-1))
    return vessels.withColumn("rows", coalesce("rows", array())).select(
        "vessel_id",
        "forecast_steps",
        (size("rows") == length).alias("seed_complete"),
        col("rows.report_id").alias("seed_ids"),
        flatten("rows.state").alias("seed"),
        last_report["latitude"].alias("last_latitude"),
        last_report["longitude"].alias("last_longitude"),
    )


@job
def ordered_split_and_folds(
    spark: SparkSession, data_dir: str, *, folds: int = splits.DEFAULT_FOLDS
) -> DataFrame:
    """Number reports by vessel and time, flag the last 20%, 10% and 5% as holdouts, and assign contiguous folds."""
    reports = REPORTS.read(spark, data_dir)
    row_count = reports.count()
    holdouts = [
        splits.in_holdout("row_no", row_count, percent).alias(f"holdout_{percent}")
        for percent in (20, 10, 5)
    ]
    fold = splits.contiguous_fold("row_no", row_count, folds).alias("fold")
    return splits.with_row_number(reports).select(
        "report_id", "row_no", *holdouts, fold
    )


@job
def random_holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = splits.RANDOM_HOLDOUT_FRACTION,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Hold out a reproducible random fraction of the reports for validation."""
    reports = REPORTS.read(spark, data_dir).select("report_id", "vessel_id")
    return splits.with_random_subset(reports, share=share, seed=seed)


@job
def recency_weighted_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the reports from each vessel's five latest report dates, giving more recent dates higher weights."""
    report_date = calendar_date("report_time").alias("report_date")
    reports = REPORTS.read(spark, data_dir).select(
        "report_id", *VESSEL_KEY, report_date
    )
    latest_dates = top_n_per_group(
        reports.drop("report_id").distinct(),
        VESSEL_KEY,
        [desc("report_date")],
        len(DAY_WEIGHTS),
        "place",
    )
    recency = col("place") - 1
    return lookup_join(
        reports, latest_dates, [*VESSEL_KEY, "report_date"], "inner"
    ).select(
        *reports.columns,
        recency.alias("recency"),
        day_weight(recency).alias("coefficient"),
    )
