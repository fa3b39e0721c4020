"""Split tracks into sliding windows for sequence models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wakeline.arguments import require_positive_int
from wakeline.functions.numeric import to_double_array
from wakeline.operators.ordered import SLICE, OrderedGroups, total
from wakeline.operators.splits import subset_label
from wakeline.operators.tracks import VESSEL_KEY
from wakeline.session import materialize

# Readers load thousands of runs per batch, so the memory cost of longer runs would outweigh the compute saved.
WINDOWS_PER_RUN = 64


def sliding_windows(
    groups: OrderedGroups,
    input_cols: Sequence[str],
    target_cols: Sequence[str],
    length: int,
    target_length: int = 1,
    include_last: bool = False,
) -> OrderedGroups:
    """Return one row per sliding window.

    Each row has the key and order columns of the window's first target row, plus `start_no`, `first_id`, `x` and `y`.
    `x` holds the `input_cols` of the preceding `length` rows, and `y` the `target_cols` of the current and following
    rows, both as arrays of rows, oldest first. `start_no` is the index of the oldest row in its track
    and `first_id` is its id (the last order column). The window that ends on a track's last row is excluded
    unless `include_last` is set.
    """
    require_positive_int("length", length)
    require_positive_int("target_length", target_length)
    id_col = groups.cuts.order[-1]
    lookahead = target_length - 1 if include_last else target_length

    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "x": array(
                *[
                    lag("_input", offset).over(window_spec)
                    for offset in range(length, 0, -1)
                ]
            ),
            "y": array(
                "_target",
                *[
                    lead("_target", offset).over(window_spec)
                    for offset in range(1, target_length)
                ],
            ),
            "first_id": lag(id_col, length).over(window_spec),
            "end_id": lead(id_col, lookahead).over(window_spec),
        }

    return (
        groups.with_columns(
            _input=to_double_array(input_cols), _target=to_double_array(target_cols)
        )
        .neighbours(build_window_columns, before=length, after=lookahead)
        .numbered("row_no")
        .where(isnotnull("first_id") & isnotnull("end_id"))
        .select(
            *groups.keys,
            *groups.cuts.order,
            (col("row_no") - length).alias("start_no"),
            "first_id",
            "x",
            "y",
        )
    )


def window_runs(
    groups: OrderedGroups,
    input_cols: Sequence[str],
    target_cols: Sequence[str],
    length: int,
    target_length: int,
    train_windows: int,
) -> DataFrame:
    """Pack consecutive sliding windows into runs that store overlapping rows only once.

    Input rows must have `row_no`, their index in the track, and the track's window id range `min_id` and `max_id`.
    Each run has its first `window_id`, the keys, `target_ids` (one per window), a `subset`, and the flattened input
    and target arrays `x` and `y`. Ids below `train_windows` form the training set, and no run crosses that boundary.
    """
    id_col = groups.cuts.order[-1]
    window_id = col("min_id") + col("row_no")
    first_window = greatest(window_id - (length + target_length - 1), "min_id")
    last_window = least(window_id, "max_id")
    run_ids = sequence(
        *(
            floor((window - train_windows) / WINDOWS_PER_RUN)
            for window in (first_window, last_window)
        )
    )
    row_struct = struct(
        window_id.alias("window_id"),
        id_col,
        to_double_array(input_cols).alias("x"),
        to_double_array(target_cols).alias("y"),
    )
    run_rows = groups.where(first_window <= last_window).select(
        *groups.keys, explode(run_ids).alias("_run"), row_struct.alias("_row")
    )
    window_count = size("_rows") - (length + target_length - 1)

    def slice_field(name: str, start: int, rows_per_window: int) -> Column:
        return F.slice(
            col("_rows")[name], start + 1, window_count + (rows_per_window - 1)
        )

    def aggregate_runs(df: DataFrame, *partition_cols: str) -> DataFrame:
        # A window function would copy the whole run into each of its rows.
        runs = df.groupBy(*partition_cols, "_run").agg(
            sort_array(collect_list("_row")).alias("_rows")
        )
        return runs.select(
            col("_rows")[0]["window_id"].alias("window_id"),
            *groups.keys,
            slice_field(id_col, length, 1).alias("target_ids"),
            subset_label(col("_run") >= 0).alias("subset"),
            flatten(slice_field("x", 0, length)).alias("x"),
            flatten(slice_field("y", length, target_length)).alias("y"),
        )

    if not groups.cuts.count:
        return aggregate_runs(run_rows.frame, *groups.keys)
    # Runs can cross the slice boundaries of an oversized track, so only those tracks are reshuffled.
    is_hot_key = groups.cuts.hot.contains_row
    unsliced_runs = aggregate_runs(
        run_rows.frame.where(~is_hot_key), *groups.keys, SLICE
    )
    return unsliced_runs.unionByName(
        aggregate_runs(run_rows.frame.where(is_hot_key), *groups.keys)
    )


def explode_window_runs(
    runs: DataFrame,
    window_count: Column,
    input_width: int,
    target_width: int,
    length: int,
    target_length: int = 1,
) -> DataFrame:
    """Explode each run into `window_count` rows, each with its `offset` in the run, `window_id`, `x` and `y`."""
    offset = col("offset")
    return runs.withColumn(
        "offset", explode(sequence(lit(0), window_count.cast("int") - 1))
    ).withColumns(
        {
            "window_id": col("window_id") + offset,
            "x": F.slice("x", offset * input_width + 1, length * input_width),
            "y": F.slice("y", offset * target_width + 1, target_length * target_width),
        }
    )


def window_counts(
    df: DataFrame, length: int, target_length: int = 1, predicate: str = "true"
) -> DataFrame:
    """Count each vessel's `reports` matching `predicate` and the resulting `windows`; set `dropped` if it has no windows."""
    counts = df.groupBy(*VESSEL_KEY).agg(count_if(expr(predicate)).alias("reports"))
    window_count = greatest(col("reports") - (length + target_length), lit(0))
    return counts.withColumns({"windows": window_count, "dropped": window_count == 0})


def with_id_ranges(counts: DataFrame) -> DataFrame:
    """Assign consecutive window ids from 0 in vessel order, and add each vessel's `min_id` and `max_id`."""
    cumulative_counts = (
        OrderedGroups.of(materialize(counts), [], VESSEL_KEY)
        .running(_end=total("windows"))
        .rows
    )
    end = when(~col("dropped"), col("_end"))
    return cumulative_counts.withColumns(
        {"min_id": end - col("windows"), "max_id": end - 1}
    ).drop("_end")
