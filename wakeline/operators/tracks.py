"""Operators on tracks. A track is one vessel's reports, ordered by time and then by report id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.geo import is_valid_position
from wakeline.functions.temporal import (
    days_interval,
    period_number,
    whole_seconds_between,
)
from wakeline.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    earliest,
    latest,
    top_n_per_group,
    total,
)
from wakeline.operators.skew import split_by_join_keys

VESSEL_KEY = ("vessel_id",)
TRACK_ORDER = ("report_time", "report_id")

STATE_COLUMNS = (
    "cog",
    "sog",
    "rot",
    "heading",
    "navstat",
    "latitude",
    "longitude",
    "port_id",
)
PREVIOUS_STATE = {
    "prev_lat": "latitude",
    "prev_lon": "longitude",
    "prev_speed": "sog",
    "prev_course": "cog",
    "prev_rotation": "rot",
    "prev_heading": "heading",
}


def tracks(reports: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(reports, VESSEL_KEY, TRACK_ORDER)


def with_previous_position(reports: DataFrame) -> DataFrame:
    """Add `previous_lat` and `previous_lon`, the coordinates of the previous report."""
    return tracks(reports).lag(previous_lat="latitude", previous_lon="longitude").rows


def with_previous_state(reports: DataFrame, shift: int = 1) -> DataFrame:
    """Add the `PREVIOUS_STATE` columns, lagged by `shift` rows, and `time_diff_seconds` since that report."""
    lagged = tracks(reports).lag(shift, _then="report_time", **PREVIOUS_STATE).rows
    return lagged.withColumn(
        "time_diff_seconds", whole_seconds_between("_then", "report_time")
    ).drop("_then")


def fill_gaps(rows: OrderedGroups, columns: Sequence[str]) -> OrderedGroups:
    """Forward-fill and then backfill each column within its group, adding the result as `NAME_filled`.

    Also adds `NAME_earlier`, the last non-null value before the row, and `NAME_first`, the first in the group.
    """
    aggregates = {f"{name}_earlier": latest(name, own_row=False) for name in columns}
    aggregates |= {f"{name}_first": earliest(name) for name in columns}
    filled = {
        f"{name}_filled": coalesce(name, f"{name}_earlier", f"{name}_first")
        for name in columns
    }
    return rows.running(**aggregates).with_columns(**filled)


def with_trailing_mean(
    reports: DataFrame, value: str, span_days: int, mean: str, count: str
) -> DataFrame:
    """Add the rolling mean and count of `value` over each report and those less than `span_days` before it.

    A sliding range frame would recompute the whole window for every row. Instead, time is bucketed into
    periods of `span_days`, and each value also emits an expiry event in the next period. A report's window
    is then the values added so far in its period plus those yet to expire in that period. This takes two
    running sums and no subtraction, which avoids catastrophic cancellation.
    """
    is_expiry = col("_kind") == 0
    events = reports.withColumn("_kind", explode(lit([0, 1]))).select(
        "vessel_id",
        "_kind",
        "report_id",
        when(is_expiry, col("report_time") + days_interval(span_days))
        .otherwise(col("report_time"))
        .alias("_at"),
        col(value).alias("_value"),
        when(~is_expiry, struct(*reports.columns)).alias("_report"),
    )
    periods = OrderedGroups.of(
        events.withColumn("_period", period_number("_at", span_days)),
        ["vessel_id", "_period"],
        ["_at", "_kind", "report_id"],
    )
    has_value = col("_value").isNotNull()
    partial_sums = periods.running(
        _entered_sum=total(when(has_value & ~is_expiry, col("_value")).otherwise(0.0)),
        _entered=total((has_value & ~is_expiry).cast("int")),
        _alive_sum=total(when(is_expiry, col("_value")), WindowFrame.AFTER),
        _alive=total((has_value & is_expiry).cast("int"), WindowFrame.AFTER),
    ).rows.where(~is_expiry)
    value_count = col("_entered") + zeroifnull("_alive")
    value_sum = col("_entered_sum") + zeroifnull("_alive_sum")
    return partial_sums.select(
        "_report.*",
        value_count.alias(count),
        try_divide(value_sum, value_count).alias(mean),
    )


def last_known(column: str) -> Column:
    """Return an aggregate expression for the column's last non-null value in track order."""
    return max_by(column, when(col(column).isNotNull(), struct(*TRACK_ORDER))).alias(
        column
    )


def last_known_values(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each vessel's `reports` count, `last_time` and last non-null value per column. Supports streaming."""
    return reports.groupBy(*VESSEL_KEY).agg(
        F.count("*").alias("reports"),
        F.max("report_time").alias("last_time"),
        *map(last_known, columns),
    )


def last_known_states(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `last_known_values` without the `reports` count. The input should be cheap to scan twice.

    Comparing rows in track order needs a sort aggregate, whereas the maximum timestamp uses a hash aggregate.
    The input is therefore first filtered to the reports at each column's latest non-null timestamp.
    """
    max_time_exprs = (
        F.max(when(col(name).isNotNull(), col("report_time")))
        for name in ("report_time", *columns)
    )
    latest_times = reports.groupBy(*VESSEL_KEY).agg(
        array_distinct(array(*max_time_exprs)).alias("times")
    )
    candidates, _ = split_by_join_keys(
        reports,
        latest_times.withColumn("report_time", explode("times")),
        (*VESSEL_KEY, "report_time"),
    )
    return last_known_values(candidates, columns).drop("reports")


def last_positions(reports: DataFrame) -> DataFrame:
    """Return each vessel's `reports` count and the time, id and coordinates (even if null) of its latest report."""
    last_report = F.max(struct(*TRACK_ORDER, "latitude", "longitude")).alias("last")
    return (
        reports.groupBy(*VESSEL_KEY)
        .agg(F.count("*").alias("reports"), last_report)
        .select(*VESSEL_KEY, "reports", "last.*")
    )


def last_good_positions(reports: DataFrame) -> DataFrame:
    """Return `last_positions` over only the reports with valid coordinates."""
    return last_positions(reports.where(is_valid_position()))


def last_rows(
    rows: DataFrame, count: int, order: Sequence[str] = TRACK_ORDER
) -> DataFrame:
    """Return the last `count` rows of each vessel, or all of its rows if it has fewer."""
    return top_n_per_group(
        rows, VESSEL_KEY, [desc(name) for name in order], count, "_age"
    ).drop("_age")


def track_lengths(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*VESSEL_KEY).agg(F.count("*").alias(name))


def as_of_join(
    probes: DataFrame, reports: DataFrame, time_col: str, probe_id_col: str
) -> DataFrame:
    """Add a `source` struct to each probe row with its vessel's latest report at or before `time_col`, if any.

    The inputs are unioned and sorted, so each is shuffled once and no candidate pairs are generated.
    """
    sources = reports.select(
        *VESSEL_KEY,
        col("report_time").alias(time_col),
        lit(False).alias("_is_probe"),
        col("report_id").alias(probe_id_col),
        struct(*reports.drop(*VESSEL_KEY).columns).alias("_report"),
    )
    combined = sources.unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    filled = OrderedGroups.of(
        combined, VESSEL_KEY, [time_col, "_is_probe", probe_id_col]
    ).running(source=latest("_report"))
    return filled.rows.where("_is_probe").select(*probes.columns, "source")
