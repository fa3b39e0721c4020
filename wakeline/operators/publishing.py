"""Align a forecast with the required request IDs, validate it, and write it as a submission."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from wakeline.functions.geo import COORDINATES, wrap_latitude, wrap_longitude
from wakeline.functions.numeric import all_of, all_not_null, nullify_non_finite
from wakeline.operators.scoring import PREDICTED, SubmissionError
from wakeline.operators.skew import SizedTable, lookup_join, skew_join
from wakeline.operators.statistics import QUARTILES, profile
from wakeline.operators.tracks import VESSEL_KEY
from wakeline.session import materialize
from wakeline.sources.submissions import write_submission

log = logging.getLogger(__name__)

# Values of the `basis` column, which records the source of each prediction.
MODEL = "model"
LAST_POSITION = "last_position"
NOTHING = "none"


def wrap_coordinates(forecast: DataFrame) -> DataFrame:
    """Wrap predicted longitudes into [-180, 180) and latitudes into [-90, 90)."""
    longitude, latitude = PREDICTED
    return forecast.withColumns(
        {longitude: wrap_longitude(longitude), latitude: wrap_latitude(latitude)}
    )


def align(required_ids: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return one row per required `request_id`, with nulls where the forecast has no match."""
    return required_ids.select("request_id").join(forecast, "request_id", "left")


def align_each(required_ids: DataFrame, submissions: DataFrame) -> DataFrame:
    """Align each `submission_name` with the required IDs, flagging the rows it supplied as `answered`.

    This needs a cross join of names and IDs. Hashing IDs into buckets and replicating the names to each
    bucket distributes the result evenly and puts no limit on the size of either side.
    """
    num_buckets = 8 * required_ids.sparkSession.sparkContext.defaultParallelism
    names = submissions.select("submission_name").distinct()
    names = names.withColumn("_bucket", explode(sequence(lit(0), lit(num_buckets - 1))))
    ids = required_ids.select(
        "request_id", pmod(F.hash("request_id"), lit(num_buckets)).alias("_bucket")
    )
    expected_df = ids.join(names, "_bucket").select("submission_name", "request_id")
    missing_df = expected_df.join(
        submissions.select(expected_df.columns).distinct(),
        expected_df.columns,
        "left_anti",
    )
    matched_df = skew_join(
        submissions, required_ids, ["request_id"], "left_semi"
    ).withColumn("answered", lit(True))
    return missing_df.withColumn("answered", lit(False)).unionByName(
        matched_df, allowMissingColumns=True
    )


def align_with_basis(required_ids: DataFrame, forecast: DataFrame) -> DataFrame:
    """Apply `align` and set `basis` to `none` for missing IDs. A forecast without that column defaults to `model`."""
    if "basis" not in forecast.columns:
        forecast = forecast.withColumn("basis", lit(MODEL))
    return (
        align(required_ids, forecast)
        .fillna({"basis": NOTHING})
        .select("request_id", "basis", *PREDICTED)
    )


def with_fallbacks(
    requests: DataFrame,
    last_positions: DataFrame | SizedTable,
    forecast: DataFrame,
    min_reports: int,
) -> DataFrame:
    """Return one row per request, falling back to the last position for tracks shorter than `min_reports`.

    `basis` is `none` if the last position is missing, `last_position` for short tracks, and `model` otherwise.
    """
    joined_df = lookup_join(
        requests.select("request_id", *VESSEL_KEY), last_positions, VESSEL_KEY
    ).join(forecast, "request_id", "left")
    basis = (
        when(~all_not_null(COORDINATES), NOTHING)
        .when(col("reports") < min_reports, LAST_POSITION)
        .otherwise(MODEL)
    )
    coordinates = [
        when(basis == MODEL, col(predicted))
        .when(basis == LAST_POSITION, col(fallback))
        .alias(predicted)
        for predicted, fallback in zip(PREDICTED, ("longitude", "latitude"))
    ]
    return joined_df.select("request_id", basis.alias("basis"), *coordinates)


class PublishResult(NamedTuple):
    rows: DataFrame
    path: str


def publish(
    forecast: DataFrame, output_dir: str, name: str | None = None
) -> PublishResult:
    """Log the forecast's null counts and statistics, then write it as a submission alongside that summary.

    See `write_submission` for naming. Fails before writing if a row with `basis` `model` lacks finite coordinates.
    """
    forecast = materialize(forecast)
    summary = json.dumps(
        [
            row.asDict()
            for row in profile(forecast, PREDICTED, list(QUARTILES.values())).collect()
        ]
    )
    log.info("Forecast summary: %s", summary)
    if "basis" in forecast.columns:
        has_position = all_of(
            nullify_non_finite(column).isNotNull() for column in PREDICTED
        )
        if invalid_count := forecast.where(
            (col("basis") == MODEL) & ~has_position
        ).count():
            raise SubmissionError(
                f"The model gave no position for {invalid_count} requests"
            )
    return PublishResult(
        forecast, write_submission(forecast, output_dir, name, summary)
    )


def publish_as(
    forecast: DataFrame,
    required_ids: DataFrame,
    output_dir: str,
    name: str | None = None,
) -> str:
    """Write the forecast rows for the required IDs, with null coordinates for any missing ID.

    Returns the name of the submission within `output_dir`; see `write_submission`.
    """
    predictions = forecast.select(
        "request_id", *(nullify_non_finite(c).alias(c) for c in PREDICTED)
    )
    join_keys = ["request_id"]
    missing_df = required_ids.select(join_keys).join(
        predictions.select(join_keys).distinct(), join_keys, "left_anti"
    )
    aligned_df = skew_join(
        predictions, required_ids, join_keys, "left_semi"
    ).unionByName(missing_df, allowMissingColumns=True)
    return write_submission(materialize(aligned_df), output_dir, name).rpartition("/")[
        2
    ]


def null_counts(submissions: DataFrame) -> DataFrame:
    """Count rows and per-column nulls for each `submission_name`. `passed` is true if there are no nulls."""
    columns_by_metric = dict(
        zip(
            ("null_ids", "null_longitudes", "null_latitudes"),
            ("request_id", *PREDICTED),
        )
    )
    return submissions.groupBy("submission_name").agg(
        count("*").alias("total_rows"),
        *[
            count_if(isnull(column)).alias(metric)
            for metric, column in columns_by_metric.items()
        ],
        bool_and(all_not_null(columns_by_metric.values())).alias("passed"),
    )
