"""Row-level features for the window models, computed over the union of reports and requests.

A request is a future row in a vessel's track with unknown measurements. The union lets us compute the time
from the last report to the first request, and forward-fill the vessel's last status into its requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from wakeline.functions import ais
from wakeline.functions.numeric import all_not_null, indicator
from wakeline.functions.temporal import whole_seconds_between
from wakeline.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    earliest,
    latest,
    total,
)
from wakeline.operators.skew import lookup_join
from wakeline.operators.tracks import VESSEL_KEY, last_rows

REPORT, REQUEST = "report", "request"
ROW_KEY = ("origin", "row_id", "vessel_id", "row_time")
ROW_ORDER = ("row_time", "row_id")
STACK_ORDER = ("row_time", "origin", "row_id")

# Model inputs and outputs. Their order defines the column layout of every window.
MODELLED_STATUSES = (1, 2, 5, 6, 8, 15)
STATUS_INDICATORS = tuple(f"navstat_{status}" for status in MODELLED_STATUSES)
SIGNALS = ("cog", "sog", "rot_calculated", "heading_cos", "heading_sin")
DIFFERENCES = ("long_diff", "lat_diff")
INPUTS = ("time_diff", *STATUS_INDICATORS, *SIGNALS)
OUTPUTS = (*SIGNALS, *DIFFERENCES)
SCALED = ("time_diff", *OUTPUTS)
ABSOLUTE_INPUTS = ("time_diff", *ais.MEASUREMENTS)


def is_request() -> Column:
    return col("origin") == REQUEST


def union_reports_and_requests(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Union reports and requests into one DataFrame keyed by `ROW_KEY`. Requests have null measurements."""

    def select_with_row_key(
        df: DataFrame, origin: str, *extra_columns: str
    ) -> DataFrame:
        key_columns = (
            col(f"{origin}_id").alias("row_id"),
            "vessel_id",
            col(f"{origin}_time").alias("row_time"),
        )
        return df.select(lit(origin).alias("origin"), *key_columns, *extra_columns)

    keyed_reports = select_with_row_key(reports, REPORT, "navstat", *ais.MEASUREMENTS)
    return keyed_reports.unionByName(
        select_with_row_key(requests, REQUEST), allowMissingColumns=True
    )


def absolute_features(
    stacked: DataFrame, order: tuple[str, ...] = STACK_ORDER
) -> OrderedGroups:
    """Select the raw measurements and add `time_diff`, the whole seconds between each row and the next."""
    with_next_time = OrderedGroups.of(stacked, VESSEL_KEY, order).lead(
        next_time="row_time"
    )
    return with_next_time.select(
        *ROW_KEY,
        F.abs(whole_seconds_between("row_time", "next_time")).alias("time_diff"),
        *ais.MEASUREMENTS,
    )


def move_features(stacked: DataFrame, fleet: DataFrame | None = None) -> OrderedGroups:
    """Compute the cleaned `INPUTS` and `DIFFERENCES` for each row, plus a `complete` flag.

    Status is forward-filled, then backfilled, within each track. Speed is in knots, imputed with the vessel
    mean and falling back to the fleet mean. Differences are the current coordinate minus the next row's.
    If `stacked` holds a subset of the vessels, pass the full dataset as `fleet`.
    """
    fleet_speed = _fleet_mean_speed(stacked if fleet is None else fleet)
    vessel_tracks = (
        OrderedGroups.of(stacked, VESSEL_KEY, STACK_ORDER)
        .with_columns(
            speed=ais.nullify_unknown_speed(),
            has_speed=ais.nullify_unknown_speed().isNotNull().cast("int"),
        )
        .lead(next_time="row_time", next_lat="latitude", next_lon="longitude")
        .running(
            last_status=latest("navstat"),
            first_status=earliest("navstat"),
            speed_sum=total("speed", WindowFrame.WHOLE),
            speeds=total("has_speed", WindowFrame.WHOLE),
        )
        .with_columns(navstat=coalesce("last_status", "first_status"))
    )
    features = vessel_tracks.select(
        *ROW_KEY,
        whole_seconds_between("row_time", "next_time").alias("time_diff"),
        "navstat",
        *[
            indicator("navstat", status).alias(name)
            for status, name in zip(MODELLED_STATUSES, STATUS_INDICATORS)
        ],
        "cog",
        (coalesce("speed", try_divide("speed_sum", "speeds"), fleet_speed) / 10).alias(
            "sog"
        ),
        ais.turn_rate().alias("rot_calculated"),
        *[
            component.alias(name)
            for name, component in ais.heading_components().items()
        ],
        (col("longitude") - col("next_lon")).alias("long_diff"),
        (col("latitude") - col("next_lat")).alias("lat_diff"),
    )
    return features.with_columns(complete=all_not_null(["navstat", *SCALED]))


def _fleet_mean_speed(stacked: DataFrame) -> Column:
    """Compute the fleet mean speed after per-vessel mean imputation, by weighting vessel means by row count."""
    vessel_stats = stacked.groupBy(*VESSEL_KEY).agg(
        avg(ais.nullify_unknown_speed()).alias("mean"), count("*").alias("size")
    )
    weighted_mean = F.sum(col("mean") * col("size")) / F.sum("size")
    return vessel_stats.where(col("mean").isNotNull()).agg(weighted_mean).scalar()


def requested_vessels(requests: DataFrame) -> DataFrame:
    return requests.select(*VESSEL_KEY).distinct()


def seed_rows(df: DataFrame, length: int) -> DataFrame:
    """Return the last `length` reports of each vessel with a request, used to seed its forecast."""
    # A literal origin lets the optimizer prune this branch when a downstream filter selects only requests.
    seeds = last_rows(df.where(~is_request()), length, ROW_ORDER).withColumn(
        "origin", lit(REPORT)
    )
    return seeds.join(
        requested_vessels(df.where(is_request())), list(VESSEL_KEY), "left_semi"
    )


def forecast_rows(df: DataFrame, length: int) -> DataFrame:
    """Return the forecast input: the requests and their vessels' `seed_rows`."""
    return df.where(is_request()).unionByName(seed_rows(df, length))


def with_split_label(stacked: DataFrame, length: int) -> DataFrame:
    """Add `split_label`: `test` for requests, `both` for seed rows, and `train` for other reports."""
    sort_key = struct(*ROW_ORDER)
    first_seeds = (
        seed_rows(stacked, length)
        .groupBy(*VESSEL_KEY)
        .agg(F.min(sort_key).alias("_first_seed"))
    )
    label = (
        when(is_request(), "test")
        .when(sort_key >= col("_first_seed"), "both")
        .otherwise("train")
    )
    return (
        lookup_join(stacked, first_seeds, VESSEL_KEY)
        .withColumn("split_label", label)
        .drop("_first_seed")
    )
