"""Score submissions against the observed positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from wakeline.functions.geo import great_circle_km
from wakeline.functions.geodesic import geodesic_metres
from wakeline.functions.temporal import calendar_date
from wakeline.operators import scoring, statistics
from wakeline.operators.deliveries import sound_forecasts
from wakeline.operators.loading import uploaded_lines
from wakeline.operators.ordered import top_n_per_group
from wakeline.operators.scoring import PAIR_COORDINATES
from wakeline.operators.tracks import VESSEL_KEY
from wakeline.registry import job
from wakeline.session import materialize
from wakeline.sources.tables import (
    OBSERVED_POSITIONS,
    SUBMISSION_LINES,
    SUBMISSIONS,
    VESSELS,
)

NAME = "submission_name"
ERROR_QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}


def _read_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.join_observations(
        SUBMISSIONS.read(spark, data_dir), OBSERVED_POSITIONS.read(spark, data_dir)
    )


@job
def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the submissions by mean weighted distance, in km on the WGS-84 ellipsoid.

    A submission with nonzero `bad_pairs` has no score. `unanswered` counts the observed ids missing from a submission.
    """
    return scoring.build_leaderboard(
        SUBMISSIONS.read(spark, data_dir), OBSERVED_POSITIONS.read(spark, data_dir)
    )


@job
def score_uploaded_files(
    spark: SparkSession, data_dir: str, *, deliveries: str | None = None
) -> DataFrame:
    """Validate uploaded forecast files, then score and rank the valid ones as in `score_submissions`.

    Reads the CSV files in the `deliveries` directory if given, otherwise the `SUBMISSION_LINES` table.
    """
    lines = (
        uploaded_lines(spark, deliveries)
        if deliveries
        else SUBMISSION_LINES.read(spark, data_dir)
    )
    return scoring.build_leaderboard(
        materialize(sound_forecasts(lines)), OBSERVED_POSITIONS.read(spark, data_dir)
    )


@job
def geodesic_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's distance from the observed position in metres, on the ellipsoid and the sphere."""
    pairs = _read_forecast_pairs(spark, data_dir).withColumn(
        "geodesic_m", geodesic_metres(*PAIR_COORDINATES)
    )
    return pairs.select(
        NAME,
        "request_id",
        "geodesic_m",
        when(isnotnull("geodesic_m"), 1000 * great_circle_km(*PAIR_COORDINATES)).alias(
            "sphere_m"
        ),
        (col("geodesic_m") * col("scaling_factor")).alias("weighted_m"),
    )


@job
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's MAE, MSE, RMSE and R squared, in degrees, per coordinate and for `both`.

    For `both`, the errors of the two coordinates are summed and their R squared is averaged.
    """
    coordinate_metrics = statistics.regression_errors(
        scoring.unpivot_coordinates(_read_forecast_pairs(spark, data_dir), [NAME]),
        [NAME, "target"],
    )
    exploded_metrics = coordinate_metrics.withColumn(
        "target", explode(array("target", lit("both")))
    )
    return exploded_metrics.groupBy(NAME, "target").agg(
        F.max("pairs").alias("pairs"),
        F.sum("mae").alias("mae"),
        F.sum("mse").alias("mse"),
        sqrt(F.sum("mse")).alias("rmse"),
        when(count("r2") == count("*"), avg("r2")).alias("r2"),
    )


@job
def error_histogram(spark: SparkSession, data_dir: str, *, bins: int = 50) -> DataFrame:
    """Build equal-width histograms of each submission's signed latitude and longitude errors."""
    errors = materialize(
        scoring.unpivot_coordinates(
            _read_forecast_pairs(spark, data_dir), [NAME]
        ).select(NAME, "target", "error")
    )
    return statistics.histogram(
        errors, [NAME, "target"], "error", bins
    ).withColumnRenamed("count", "pairs")


@job
def score_by_horizon_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's mean, median and weighted error, and its rank, for each day of the forecast horizon."""
    request_date = calendar_date("request_time")
    group_keys = [NAME, "horizon_day"]
    first_date = (
        OBSERVED_POSITIONS.read(spark, data_dir).agg(F.min(request_date)).scalar()
    )
    horizon_day = (datediff(request_date, first_date) + 1).alias("horizon_day")
    errors = materialize(
        scoring.with_sphere_error(_read_forecast_pairs(spark, data_dir)).select(
            NAME, horizon_day, "error_km", "cost_km"
        )
    )
    means = errors.groupBy(*group_keys).agg(
        count("*").alias("pairs"),
        avg("error_km").alias("mean_km"),
        avg("cost_km").alias("score_km"),
    )
    daily_metrics = means.join(
        statistics.exact_quantiles(errors, group_keys, "error_km", {"median_km": 0.5}),
        group_keys,
    )
    return scoring.with_rank(
        daily_metrics.select(*group_keys, "pairs", "mean_km", "median_km", "score_km"),
        ["horizon_day"],
    )


@job
def worst_forecast_vessels(
    spark: SparkSession, data_dir: str, *, vessels: int = 10
) -> DataFrame:
    """Find the vessels that contribute most to each submission's weighted error, with their shipping lines."""
    errors = scoring.with_sphere_error(_read_forecast_pairs(spark, data_dir))
    costs = errors.groupBy(NAME, *VESSEL_KEY).agg(
        count("*").alias("pairs"), F.sum("cost_km").alias("cost_km")
    )
    costs = materialize(costs)
    order = [F.round("cost_km", scoring.RANKED_DECIMALS).desc(), asc("vessel_id")]
    totals = costs.groupBy(NAME).agg(F.sum("cost_km").alias("total_km"))
    shipping_lines = (
        VESSELS.read(spark, data_dir).select(*VESSEL_KEY, "shipping_line_id").distinct()
    )
    worst_vessels = (
        top_n_per_group(costs, [NAME], order, vessels, "place")
        .join(totals, NAME)
        .join(shipping_lines, list(VESSEL_KEY), "left")
    )
    cost_share = try_divide("cost_km", "total_km").alias("cost_share")
    return worst_vessels.select(
        NAME, "place", "vessel_id", "shipping_line_id", "pairs", "cost_km", cost_share
    )


@job
def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each submission's unweighted errors in one pass."""
    quantiles = statistics.approximate_quantiles(
        "error_km", list(ERROR_QUANTILES.values())
    )
    return (
        scoring.with_sphere_error(_read_forecast_pairs(spark, data_dir))
        .groupBy(NAME)
        .agg(
            count("*").alias("pairs"),
            *[quantiles[i].alias(name) for i, name in enumerate(ERROR_QUANTILES)],
            F.max("error_km").alias("max_km"),
        )
    )
