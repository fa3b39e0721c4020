"""Batch inference jobs that use the pretrained models in the `model_weights` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, flatten, xxhash64, zeroifnull

from wakeline.functions.ais import MEASUREMENTS
from wakeline.functions.arrow import map_matrix
from wakeline.functions.geo import COORDINATES
from wakeline.models.weight_tables import TableModel, load_table_model
from wakeline.operators import features, loading
from wakeline.operators.deliveries import REPORT_KEY
from wakeline.operators.features import ABSOLUTE_INPUTS, INPUTS, SIGNALS
from wakeline.operators.publishing import publish, with_fallbacks, wrap_coordinates
from wakeline.operators.recursions import AffineRecursion, Recursion
from wakeline.operators.rollout import AnyRecursion, follow_moves, roll_forward
from wakeline.operators.scoring import PREDICTED
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.operators.tracks import VESSEL_KEY, last_positions
from wakeline.operators.windows import sliding_windows
from wakeline.plans.windows import load_complete_tracks
from wakeline.registry import job
from wakeline.session import (
    materialize,
    materialize_table,
    resolve_output_dir,
    run_concurrently,
)
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    MODEL_WEIGHTS,
    REPORT_LINES,
    REPORTS,
    REQUEST_LINES,
    REQUESTS,
)

DELTA_COLUMNS = ("long_move", "lat_move")
STEP_KEY = ("request_id", "vessel_id", "step_no")


def _unpack_outputs(names: tuple[str, ...]) -> dict[str, Column]:
    return {name: col("outputs")[index] for index, name in enumerate(names)}


def _build_recursion(
    inputs: tuple[str, ...],
    length: int,
    feedback_columns: tuple[str, ...],
    *models: TableModel,
) -> AnyRecursion:
    recursion = Recursion(inputs, length, feedback_columns, *models)
    return (
        AffineRecursion.of(recursion)
        if all(model.is_affine for model in models)
        else recursion
    )


@job
def replay_absolute_model(
    spark: SparkSession, data_dir: str, *, model: str = "absolute", length: int = 8
) -> DataFrame:
    """Autoregressively forecast each request's raw state from its vessel's latest reports with no null measurements."""
    predict = load_table_model(
        MODEL_WEIGHTS.read(spark, data_dir),
        model,
        ABSOLUTE_INPUTS,
        length,
        MEASUREMENTS,
    )
    combined = features.union_reports_and_requests(
        REPORTS.read(spark, data_dir).dropna(subset=MEASUREMENTS),
        REQUESTS.read(spark, data_dir),
    )
    seeds_and_requests = materialize(features.forecast_rows(combined, length))
    features_df = features.absolute_features(
        seeds_and_requests, order=("origin", *features.ROW_ORDER)
    ).rows
    recursion = _build_recursion(ABSOLUTE_INPUTS, length, MEASUREMENTS, predict)
    steps = (
        roll_forward(features_df, recursion)
        .withColumns(_unpack_outputs(MEASUREMENTS))
        .drop("outputs")
    )
    return steps.withColumnsRenamed({name: f"{name}_predicted" for name in COORDINATES})


def _read_reports_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return REPORTS.read(spark, data_dir), REQUESTS.read(spark, data_dir)


def _build_delta_recursion(weights: DataFrame, model: str, length: int) -> AnyRecursion:
    predict = load_table_model(
        weights, model, INPUTS, length, (*SIGNALS, *DELTA_COLUMNS)
    )
    return _build_recursion(INPUTS, length, SIGNALS, predict)


def _replay_position_deltas(
    reports: DataFrame, requests: DataFrame, recursion: AnyRecursion
) -> DataFrame:
    """Autoregressively forecast signals and position deltas, and accumulate deltas from each vessel's last position."""
    combined = features.union_reports_and_requests(reports, requests)
    requested_vessels = SizedTable.of(features.requested_vessels(requests))
    # Filtering to the requested vessels early is only worthwhile if it needs no extra shuffle.
    df = (
        lookup_join(combined, requested_vessels, VESSEL_KEY, "left_semi")
        if requested_vessels.is_small
        else combined
    )
    features_df = features.move_features(df, combined).rows.select(
        *features.ROW_KEY, *INPUTS
    )
    steps = roll_forward(
        features.forecast_rows(materialize(features_df), recursion.length), recursion
    )
    outputs = _unpack_outputs((*SIGNALS, *DELTA_COLUMNS))
    return follow_moves(
        steps.withColumns(outputs).drop("outputs"), last_positions(reports)
    )


@job
def replay_delta_model(
    spark: SparkSession, data_dir: str, *, model: str = "delta", length: int = 8
) -> DataFrame:
    """Forecast each request's signals and position delta with one model, feeding back signals and summing deltas."""
    recursion = _build_delta_recursion(
        MODEL_WEIGHTS.read(spark, data_dir), model, length
    )
    return _replay_position_deltas(
        *_read_reports_and_requests(spark, data_dir), recursion
    ).select(*STEP_KEY, *DELTA_COLUMNS, *PREDICTED)


@job
def forecast_delivered_round(
    spark: SparkSession,
    data_dir: str,
    *,
    report_files: str | None = None,
    request_files: str | None = None,
    model: str = "delta",
    length: int = 8,
    output: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Upsert incoming reports into the history, load incoming requests, and forecast them with a saved model.

    Reads the `report_files` and `request_files` directories, defaulting to the raw line tables. `output` holds the
    `reports` and `requests` stores, each with its quarantine, and the submission under `name` or a generated name.
    `basis` is `model`, `last_position` for a vessel with too few reports, or `none` if its last report has no position.
    """
    return forecast_deliveries(
        REPORTS.read(spark, data_dir),
        report_files or REPORT_LINES.read(spark, data_dir),
        request_files or REQUEST_LINES.read(spark, data_dir),
        MODEL_WEIGHTS.read(spark, data_dir),
        resolve_output_dir(spark, output),
        model=model,
        length=length,
        name=name,
    )


def forecast_deliveries(
    stored_reports: DataFrame,
    report_files: str | DataFrame,
    request_files: str | DataFrame,
    weights: DataFrame,
    output_dir: str,
    *,
    model: str = "delta",
    length: int = 8,
    name: str | None = None,
) -> DataFrame:
    """Run `forecast_delivered_round` on explicit inputs. File arguments take a directory or a DataFrame of lines."""
    spark = weights.sparkSession
    recursion = _build_delta_recursion(weights, model, length)
    report_store = Store(spark, f"{output_dir}/reports")
    request_store = Store(spark, f"{output_dir}/requests")

    def upsert_reports() -> DataFrame:
        loading.start_report_table(report_store, stored_reports)
        loading.merge_reports(
            report_store, loading.delivery_from(report_store, report_files)
        )
        measurements = report_store.read("reports").select(
            *REPORT_KEY, "navstat", *MEASUREMENTS
        )
        # (vessel, time) is unique after the merge, so ids never act as a sort tiebreaker.
        # Add them after materializing because they would not compress.
        return materialize_table(measurements, compression="zstd").withColumn(
            "report_id", xxhash64(*REPORT_KEY)
        )

    def ingest_requests() -> DataFrame:
        loading.load_requests(
            request_store, loading.delivery_from(request_store, request_files)
        )
        return request_store.read("requests")

    reports, requests = run_concurrently(spark, upsert_reports, ingest_requests)
    latest_positions = SizedTable.of(last_positions(reports))
    predictions = _replay_position_deltas(reports, requests, recursion).select(
        "request_id", *PREDICTED
    )
    forecast = publish(
        wrap_coordinates(
            with_fallbacks(requests, latest_positions, predictions, length)
        ),
        output_dir,
        name,
    ).rows
    return (
        lookup_join(requests, latest_positions, VESSEL_KEY)
        .join(forecast, "request_id")
        .withColumns(
            {"reports": zeroifnull("reports"), "last_report_time": col("report_time")}
        )
        .select(
            "request_id",
            "vessel_id",
            "reports",
            "last_report_time",
            "basis",
            *PREDICTED,
        )
    )


@job
def replay_imputer_model(
    spark: SparkSession,
    data_dir: str,
    *,
    imputer: str = "imputer",
    mover: str = "mover",
    length: int = 8,
) -> DataFrame:
    """Impute each request's signals with one model, predict its position delta with another, and sum the deltas."""
    weights = MODEL_WEIGHTS.read(spark, data_dir)
    imputer_model = load_table_model(weights, imputer, INPUTS, length, SIGNALS)
    delta_model = load_table_model(weights, mover, INPUTS, length, DELTA_COLUMNS)
    recursion = _build_recursion(INPUTS, length, SIGNALS, imputer_model, delta_model)
    return _replay_position_deltas(
        *_read_reports_and_requests(spark, data_dir), recursion
    ).select(*STEP_KEY, "sog", *DELTA_COLUMNS, *PREDICTED)


@job
def predict_windows_saved_network(
    spark: SparkSession, data_dir: str, *, model: str = "network", length: int = 3
) -> DataFrame:
    """Predict the signals and position delta for every complete row preceded by `length` complete rows."""
    outputs = (*SIGNALS, *DELTA_COLUMNS)
    predict = load_table_model(
        MODEL_WEIGHTS.read(spark, data_dir), model, INPUTS, length, outputs
    )
    windows = sliding_windows(
        load_complete_tracks(spark, data_dir), INPUTS, INPUTS, length, include_last=True
    ).rows
    predictions = windows.withColumn(
        "outputs", map_matrix(predict, flatten(concat("x", "y")))
    )
    return predictions.withColumns(_unpack_outputs(outputs)).select(
        "row_id", "vessel_id", *outputs
    )
