"""Join forecasts to observed positions and score them by weighted distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    get,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from wakeline.functions.geo import COORDINATES, great_circle_km, is_valid_position
from wakeline.functions.geodesic import geodesic_metres
from wakeline.functions.numeric import all_not_null, nullify_non_finite
from wakeline.functions.temporal import calendar_date
from wakeline.operators.ordered import OrderedGroups, WindowFrame, total
from wakeline.operators.skew import skew_join
from wakeline.session import materialize

PREDICTED = ("longitude_predicted", "latitude_predicted")
PAIR_COORDINATES = (
    "latitude",
    "longitude",
    "latitude_predicted",
    "longitude_predicted",
)
# Weights for forecast days 1 through 5.
DAY_WEIGHTS = (0.3, 0.25, 0.2, 0.15, 0.1)
# Floating-point sums depend on summation order, so scores are rounded to this many decimals before ranking.
RANKED_DECIMALS = 9


class SubmissionError(ValueError):
    """A validation error that is safe to show to the submitter; it never reveals an observed position."""


def day_weight(day_index: Column) -> Column:
    """Return the weight for a zero-based day index, or null after the fifth day."""
    return get(lit(list(DAY_WEIGHTS)), day_index)


def split_last_days(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reports before the last five calendar days, and those days' valid positions as labeled requests."""
    report_date = calendar_date("report_time")
    last_date = reports.agg(F.max(report_date)).first()[0]
    cutoff = date_sub(lit(last_date), len(DAY_WEIGHTS) - 1)
    is_history = col("report_time") < cutoff.cast("timestamp_ntz")
    observations = reports.where(~is_history & is_valid_position()).select(
        col("report_id").alias("request_id"),
        "vessel_id",
        col("report_time").alias("request_time"),
        *COORDINATES,
        day_weight(datediff(report_date, cutoff)).alias("scaling_factor"),
    )
    return reports.where(is_history), observations


def join_observations(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Inner join forecasts to observations on `request_id`, keeping duplicates and dropping unmatched IDs."""
    return skew_join(forecasts, observations, ["request_id"], "inner")


def is_scorable() -> Column:
    """Check that a pair's weight and coordinates are non-null and both latitudes are within [-90, 90]."""
    has_valid_latitudes = (F.abs("latitude") <= 90) & (
        F.abs("latitude_predicted") <= 90
    )
    return all_not_null([*PAIR_COORDINATES, "scaling_factor"]) & has_valid_latitudes


def with_sphere_error(pairs: DataFrame) -> DataFrame:
    """Filter to scorable pairs and add the great-circle error `error_km` and the weighted error `cost_km`."""
    errors = pairs.where(is_scorable()).withColumn(
        "error_km", great_circle_km(*PAIR_COORDINATES)
    )
    return errors.withColumn("cost_km", col("error_km") * col("scaling_factor"))


def unpivot_coordinates(pairs: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each complete pair into one row per `target` coordinate, with `actual`, `predicted` and `error`."""
    coordinate_structs = [
        struct(
            lit(name).alias("target"),
            col(name).alias("actual"),
            col(f"{name}_predicted").alias("predicted"),
        )
        for name in COORDINATES
    ]
    unpivoted = pairs.where(all_not_null(PAIR_COORDINATES)).select(
        *id_cols, inline(array(*coordinate_structs))
    )
    return unpivoted.withColumn("error", col("predicted") - col("actual"))


def geodesic_scores(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `scored_pairs`, `bad_pairs` and `score_km` (mean weighted ellipsoidal distance) per group.

    Pairs with a null latitude or weight are skipped. Any other unscorable pair counts as bad and makes the score null.
    """
    bad_count = count_if(
        all_not_null(["latitude", "latitude_predicted", "scaling_factor"])
        & ~is_scorable()
    )
    weighted = pairs.withColumn(
        "weighted_m", geodesic_metres(*PAIR_COORDINATES) * col("scaling_factor")
    )
    return weighted.groupBy(*keys).agg(
        count("weighted_m").alias("scored_pairs"),
        bad_count.alias("bad_pairs"),
        when(bad_count == 0, avg("weighted_m") / 1000).alias("score_km"),
    )


def build_leaderboard(submissions: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute `geodesic_scores`, the `unanswered` request count and the rank (`place`) per `submission_name`."""
    name_col = "submission_name"
    # The left join keeps a submission on the leaderboard even if none of its IDs match.
    scores = geodesic_scores(
        skew_join(submissions, observations, ["request_id"]), [name_col]
    )
    answered_ids = (
        submissions.select(name_col, "request_id")
        .distinct()
        .join(observations, "request_id", "left_semi")
    )
    answer_counts = answered_ids.groupBy(name_col).agg(count("*").alias("answered"))
    unanswered = (observations.agg(count("*")).scalar() - zeroifnull("answered")).alias(
        "unanswered"
    )
    leaderboard = scores.join(answer_counts, name_col, "left").select(
        name_col, "scored_pairs", "bad_pairs", unanswered, "score_km"
    )
    return with_rank(leaderboard)


def score(
    solution: DataFrame, submission: DataFrame, row_id_column_name: str
) -> float | None:
    """Return a submission's mean weighted geodesic error in km, or None if it matches no observations.

    `solution` must contain the ID column, `latitude`, `longitude` and `scaling_factor`. Raises `SubmissionError`
    if a submission column is missing or non-numeric, or if a position cannot be scored.
    """
    for field in submission.schema:
        if not isinstance(field.dataType, NumericType):
            raise SubmissionError(
                f"Column {field.name} of the submission is not numeric"
            )
    for name in (row_id_column_name, *PREDICTED):
        if name not in submission.columns:
            raise SubmissionError(f"The submission has no column {name}")

    def normalize(df: DataFrame, *numeric_cols: str) -> DataFrame:
        return df.select(
            col(row_id_column_name).alias("request_id"),
            *[nullify_non_finite(c).alias(c) for c in numeric_cols],
        )

    pairs = join_observations(
        normalize(submission, *PREDICTED),
        normalize(solution, *COORDINATES, "scaling_factor"),
    )
    result = geodesic_scores(pairs, []).first()
    if result.bad_pairs:
        raise SubmissionError(
            f"{result.bad_pairs} rows lack a longitude or have a latitude beyond a pole"
        )
    return result.score_km


def with_rank(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `place`, the SQL-style rank by ascending `score_km` within each group. Null scores get a null rank."""
    scores = materialize(
        scores.withColumn("_score", F.round("score_km", RANKED_DECIMALS))
    )
    score_counts = scores.dropna(subset=["_score"]).groupBy(*keys, "_score").count()
    cumulative = (
        OrderedGroups.of(score_counts, keys, ["_score"])
        .running(_ahead=total("count", WindowFrame.BEFORE))
        .rows
    )
    ranks = cumulative.select(
        *keys, "_score", (zeroifnull("_ahead") + 1).cast("int").alias("place")
    )
    return scores.join(ranks, [*keys, "_score"], "left").select(
        *scores.drop("_score").columns, "place"
    )
