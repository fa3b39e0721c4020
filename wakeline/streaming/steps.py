"""Micro-batch steps for late-data updates that Spark's stateful operators cannot express.

Each step shuffles only the stored rows that its batch can affect, and writes only the changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from wakeline.functions import ais
from wakeline.functions.geo import COORDINATES
from wakeline.functions.temporal import (
    calendar_date,
    days_interval,
    period_number,
    whole_seconds_between,
)
from wakeline.operators import scoring
from wakeline.operators.deliveries import (
    OK,
    REPORT_KEY,
    REPORT_VALUES,
    judge_report_lines,
)
from wakeline.operators.loading import QUARANTINE, parsed_once, rejected_lines
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.operators.tracks import TRACK_ORDER, VESSEL_KEY, tracks
from wakeline.session import materialize
from wakeline.sources.store import Store, Tables, append, upsert

POSITION_COLUMNS = (*VESSEL_KEY, *TRACK_ORDER, *COORDINATES)
VESSEL_DAY_KEY = (*VESSEL_KEY, "report_date")
# Number of salt buckets. The salt is part of the state key, so this must not change for an existing checkpoint.
SHARES_PER_REQUEST = 8
REQUEST_KEY = ("request_id",)
MAX_PUSHDOWN_DATES = 1000


def _filter_by_vessel_days(stored: DataFrame, vessel_days: DataFrame) -> DataFrame:
    """Return the stored rows whose `VESSEL_DAY_KEY` appears in `vessel_days`.

    Stored files are sorted by date, so pushing down a date predicate lets the scan skip other dates.
    """
    vessel_days = SizedTable.of(vessel_days.select(*VESSEL_DAY_KEY).distinct())
    dates = [
        date
        for (date,) in vessel_days.rows.select("report_date")
        .distinct()
        .take(MAX_PUSHDOWN_DATES + 1)
    ]
    if len(dates) <= MAX_PUSHDOWN_DATES:
        stored = stored.where(col("report_date").isin(dates))
    return lookup_join(stored, vessel_days, VESSEL_DAY_KEY, "left_semi").select(
        stored.columns
    )


def store_new_reports(lines: DataFrame, store: Store) -> Tables:
    """Return appends for the batch's new, deduplicated reports and its rejected lines.

    Deduplicating against the stored table catches duplicates however late they arrive. `dropDuplicates` would
    keep a second copy of the table in the state store, and would shuffle all copies of a line to the same task.
    """
    validated_lines = parsed_once(judge_report_lines(lines))
    reports = (
        validated_lines.where(col("status") == OK)
        .select(*REPORT_KEY, *REPORT_VALUES)
        .distinct()
    )
    reports = reports.withColumn("report_date", calendar_date("report_time"))
    if store.has("reports"):
        reports = reports.subtract(
            _filter_by_vessel_days(store.read("reports"), reports)
        )
    return {
        "reports": append(reports, ["report_date"]),
        QUARANTINE: append(rejected_lines(validated_lines)),
    }


def link_positions(batch: DataFrame, store: Store) -> Tables:
    """Compute previous-position features for each new report and any stored report that directly follows it.

    Adjacent reports fall on the same date or on the vessel's previous or next reporting date. The small
    `reporting_days` table indexes these dates, so only their reports need to be read.
    """
    new_reports = batch.select(
        *POSITION_COLUMNS, calendar_date("report_time").alias("report_date")
    )
    reports = new_reports.withColumn("is_new", lit(True))
    new_days = new_reports.select(*VESSEL_DAY_KEY).distinct()
    if store.has("features"):
        days_to_read = _expand_to_adjacent_days(new_days, store.read("reporting_days"))
        stored = _filter_by_vessel_days(
            store.read_unmerged("features").select(new_reports.columns), days_to_read
        ).distinct()
        reports = reports.unionByName(
            materialize(stored).withColumn("is_new", lit(False))
        )
        new_days = days_to_read.where(~col("known")).select(*VESSEL_DAY_KEY)
    with_previous = (
        tracks(reports).lag(previous=struct(*TRACK_ORDER, *COORDINATES, "is_new")).rows
    )
    updates = with_previous.where(col("is_new") | col("previous.is_new")).select(
        *new_reports.columns,
        col("previous.report_id").alias("previous_id"),
        col("previous.latitude").alias("previous_lat"),
        col("previous.longitude").alias("previous_lon"),
        whole_seconds_between("previous.report_time", "report_time").alias(
            "elapsed_seconds"
        ),
    )
    features = upsert(updates, ["report_id"], ["report_date"])
    return {"features": features, "reporting_days": append(new_days)}


def _expand_to_adjacent_days(
    batch_days: DataFrame, stored_days: DataFrame
) -> DataFrame:
    """Return `batch_days` plus each vessel's adjacent reporting days, flagging stored days as `known`."""
    stored_days = lookup_join(
        stored_days, batch_days.select(*VESSEL_KEY).distinct(), VESSEL_KEY, "left_semi"
    ).withColumn("known", lit(True))
    all_days = stored_days.join(
        batch_days.withColumn("touched", lit(True)), list(VESSEL_DAY_KEY), "full"
    ).fillna(False)
    # With one row per date, each vessel's partition is small enough for a plain window.
    adjacent_window = (
        Window.partitionBy(*VESSEL_KEY).orderBy("report_date").rowsBetween(-1, 1)
    )
    return materialize(
        all_days.withColumn("near", bool_or("touched").over(adjacent_window)).where(
            "near"
        )
    )


def merge_segments(batch: DataFrame, store: Store) -> Tables:
    """Merge the batch with its vessels' stored segments and return an upsert of all their segments.

    Reports are pre-aggregated into periods as long as the maximum gap, since no segment boundary can fall between
    reports in one period. This leaves at most a few rows per vessel and period, regardless of report volume.
    """
    period = period_number("report_time", ais.MAX_REPORT_GAP_DAYS).alias("period")
    period_stats = batch.groupBy(*VESSEL_KEY, period).agg(
        F.min("report_time").alias("first_time"),
        F.max("report_time").alias("last_time"),
        count("*").alias("reports"),
        count_if(ais.is_moored()).alias("moored_reports"),
    )
    intervals = period_stats.drop("period")
    if store.has("segments"):
        intervals = intervals.unionByName(
            store.read("segments").join(intervals, list(VESSEL_KEY), "left_semi")
        )
    vessel_window = Window.partitionBy(*VESSEL_KEY).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = intervals.withColumn(
        "after_silence",
        col("first_time") - max_previous_end > days_interval(ais.MAX_REPORT_GAP_DAYS),
    )
    with_segment_id = with_gap_flag.withColumn(
        "segment", count_if("after_silence").over(vessel_window)
    )
    segments = with_segment_id.groupBy(*VESSEL_KEY, "segment").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("reports").alias("reports"),
        F.sum("moored_reports").alias("moored_reports"),
    )
    return {"segments": upsert(segments.drop("segment"), VESSEL_KEY)}


def join_forecast_and_observation_streams(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Join a Parquet file stream of forecasts to their observations, regardless of arrival order.

    Both sides are buffered in the state store, where each batch accesses only its own keys. With no watermark, state
    is never evicted. Forecasts are salted to spread each request across tasks, and observations are replicated per salt.
    """
    salted_forecasts = forecasts.withColumn(
        "_share", col("_metadata.row_index") % SHARES_PER_REQUEST
    ).dropna()
    replicated_observations = observations.select(
        *REQUEST_KEY, *COORDINATES, "scaling_factor"
    ).dropna()
    replicated_observations = replicated_observations.withColumn(
        "_share", explode(sequence(lit(0).cast("bigint"), lit(SHARES_PER_REQUEST - 1)))
    )
    return salted_forecasts.join(replicated_observations, [*REQUEST_KEY, "_share"])


def add_scores(pairs: DataFrame, store: Store) -> Tables:
    """Update the running `scores` with a batch of new forecast-observation pairs."""
    partial_scores = scoring.with_sphere_error(pairs).select(
        "submission_name",
        lit(1).alias("pairs"),
        col("error_km").alias("max_km"),
        "cost_km",
    )
    if store.has("scores"):
        partial_scores = partial_scores.unionByName(
            store.read("scores").drop("score_km")
        )
    scores = partial_scores.groupBy("submission_name").agg(
        F.sum("pairs").alias("pairs"),
        F.max("max_km").alias("max_km"),
        F.sum("cost_km").alias("cost_km"),
    )
    return {"scores": scores.withColumn("score_km", col("cost_km") / col("pairs"))}


def answer(requests: DataFrame, positions: SizedTable) -> Tables:
    """Join each request to its vessel's row in `positions`, returning null coordinates if it is stale or missing."""
    elapsed_seconds = whole_seconds_between("report_time", "request_time")
    is_fresh = elapsed_seconds <= ais.MAX_REPORT_GAP_SECONDS
    answers = lookup_join(requests, positions, VESSEL_KEY).select(
        "request_id",
        when(is_fresh, "ok")
        .when(~is_fresh, "stale")
        .otherwise("unknown")
        .alias("status"),
        col("report_id").alias("source_id"),
        elapsed_seconds.alias("elapsed_seconds"),
        when(is_fresh, col("longitude")).alias("longitude_predicted"),
        when(is_fresh, col("latitude")).alias("latitude_predicted"),
    )
    return {"answers": append(answers)}
