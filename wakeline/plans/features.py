"""Jobs for report cleaning and row-level feature engineering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    hour,
    inline,
    isnotnull,
    lit,
    struct,
    weekday,
    when,
)

from wakeline.functions import ais
from wakeline.functions.geo import COORDINATES
from wakeline.functions.numeric import all_not_null, one_hot
from wakeline.functions.temporal import calendar_date
from wakeline.operators import cleaning, features
from wakeline.operators.scaling import Scaler, column_statistics
from wakeline.operators.statistics import pairwise_correlations
from wakeline.operators.tabular import SPEED_SPAN_DAYS
from wakeline.operators.tracks import (
    PREVIOUS_STATE,
    fill_gaps,
    tracks,
    with_previous_state,
    with_trailing_mean,
)
from wakeline.registry import job
from wakeline.session import materialize
from wakeline.sources.store import Store
from wakeline.sources.tables import REPORTS, REQUESTS


def read_reports_and_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.union_reports_and_requests(
        REPORTS.read(spark, data_dir), REQUESTS.read(spark, data_dir)
    )


@job
def track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the window models' cleaned inputs and position differences for every report and request.

    Only `complete` rows are used for training; see `features.move_features` for the cleaning rules.
    """
    return features.move_features(read_reports_and_requests(spark, data_dir)).rows


@job
def label_seed_rows(
    spark: SparkSession, data_dir: str, *, length: int = 8
) -> DataFrame:
    """Union reports and requests, and label each row with its train/test split.

    The last `length` reports of each requested vessel also seed its forecast, so their `split_label` is `both`.
    """
    label = col("split_label")
    return features.with_split_label(
        read_reports_and_requests(spark, data_dir), length
    ).select(
        *features.ROW_KEY,
        *COORDINATES,
        label,
        (label != "test").alias("in_train"),
        (label != "train").alias("in_test"),
    )


@job
def fill_and_encode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, status and port per vessel, and one-hot encode the status."""
    filled = fill_gaps(
        tracks(REPORTS.read(spark, data_dir)), ["navstat", "port_id"]
    ).rows
    fill_source = (
        when(isnotnull("navstat"), "own")
        .when(isnotnull("navstat_earlier"), "earlier")
        .when(isnotnull("navstat_first"), "later")
        .otherwise("none")
    )
    return filled.select(
        "report_id",
        "vessel_id",
        "navstat_filled",
        fill_source.alias("filled_from"),
        col("port_id_filled").alias("port_filled"),
        one_hot("navstat_filled", ais.NAVIGATION_STATUSES).alias("indicators"),
    )


@job
def turn_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each report's rate-of-turn code into a rate and a category, and one-hot encode the category."""
    decoded = REPORTS.read(spark, data_dir).select(
        "report_id",
        ais.turn_rate().alias("rot_calculated"),
        ais.turn_category().alias("rot_category"),
    )
    return decoded.withColumn(
        "indicators", one_hot("rot_category", ais.TURN_CATEGORIES)
    )


@job
def lagged_state(spark: SparkSession, data_dir: str, *, shift: int = 5) -> DataFrame:
    """Return the vessel state lagged by `shift` reports, the elapsed seconds, and each report's hour and weekday."""
    return with_previous_state(REPORTS.read(spark, data_dir), shift).select(
        "report_id",
        "vessel_id",
        *PREVIOUS_STATE,
        "time_diff_seconds",
        hour("report_time").alias("hour_of_day"),
        weekday(calendar_date("report_time")).alias("day_of_week"),
    )


@job
def rolling_speed_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 72-hour rolling mean of the vessel's lagged speed, in knots, for each report."""
    lagged = (
        tracks(REPORTS.read(spark, data_dir)).lag(prev_knots=ais.sog_to_knots()).rows
    )
    speeds = lagged.select("report_id", "vessel_id", "report_time", "prev_knots")
    averaged = with_trailing_mean(
        speeds, "prev_knots", SPEED_SPAN_DAYS, mean="avg_knots_3d", count="speeds"
    )
    return averaged.drop("report_time")


@job
def null_out_of_range(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Mapping[str, Sequence] = cleaning.VALID_RANGES
) -> DataFrame:
    """Set out-of-range measurements to null, count them per report, and flag the reports that remain complete."""
    cleaned = cleaning.null_outside_ranges(REPORTS.read(spark, data_dir), ranges)
    return cleaned.select(
        "report_id", *ranges, "outliers", all_not_null(ranges).alias("complete")
    )


@job
def null_zscore_outliers(
    spark: SparkSession, data_dir: str, *, limit: float = 3.0
) -> DataFrame:
    """Replace sentinel values, and measurements whose absolute z-score exceeds `limit`, with null."""
    reports = cleaning.null_unknown_codes(REPORTS.read(spark, data_dir))
    cleaned = cleaning.null_beyond_deviations(reports, ais.MEASUREMENTS, limit)
    return cleaned.select("report_id", *ais.MEASUREMENTS, "outliers")


def _save_statistics(df: DataFrame, output: str | None) -> DataFrame:
    statistics = column_statistics(df.where("complete"), features.SCALED)
    return (
        Store.at(df.sparkSession, output).commit({"scaler": statistics}).read("scaler")
    )


@job
def fit_feature_scalers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit standard and min-max scalers on the complete rows, save their statistics, and read them back."""
    statistics = _save_statistics(track_features(spark, data_dir), output)
    return statistics.withColumnRenamed("value_count", "fitted_rows").drop("missing")


@job
def scale_forecast_rows(
    spark: SparkSession, data_dir: str, *, length: int = 8, output: str | None = None
) -> DataFrame:
    """Apply both saved scalers to requests and seed reports, and invert the standard scaling (one row per value)."""
    features_df = materialize(
        track_features(spark, data_dir).select(
            *features.ROW_KEY, *features.SCALED, "complete"
        )
    )
    statistics = _save_statistics(features_df, output)
    standard = Scaler.from_statistics(statistics, "standard")
    minmax = Scaler.from_statistics(statistics, "minmax")
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            standard.apply(name).alias("standard_value"),
            minmax.apply(name).alias("minmax_value"),
            standard.restore(name, standard.apply(name)).alias("restored_value"),
        )
        for name in features.SCALED
    ]
    return features.forecast_rows(features_df, length).select(
        "origin", "row_id", inline(array(*feature_structs))
    )


@job
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of model inputs and position differences, over rows where both are non-null."""
    return pairwise_correlations(
        track_features(spark, data_dir), (*features.INPUTS, *features.DIFFERENCES)
    )
