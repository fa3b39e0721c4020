"""Skew-tolerant window functions over ordered groups.

`Window.partitionBy(vessel)` sends a whole track to one task, so a single hot key can create a straggler
that delays the entire job. `OrderedGroups` splits hot groups into contiguous slices and partitions by
group and slice instead. Results stay exact across slice boundaries:

* `neighbours` replicates each slice's boundary rows into the slices whose windows need them;
* `running` computes partial aggregates per slice and merges them across slices.

Both extra passes read only the hot groups. Without hot groups, each method is a single ordinary window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    first,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from wakeline.functions.numeric import ColumnOrName, as_column
from wakeline.operators.skew import (
    SAMPLE_SEED,
    HotGroups,
    find_hot_groups,
    sample_stride,
)
from wakeline.session import materialize_bucketed

SLICE = "_slice"
ROWS_PER_BUCKET = 500_000
_IS_OVERLAP = "_borrowed"
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class WindowFrame(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that ignores nulls and can be merged from partial results.

    `over_window` aggregates sorted values, `over_slice` aggregates unsorted values given their sort keys, and
    `merge` combines the partial result from other slices with the result within the current slice.
    """

    value: Column
    span: WindowFrame
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def total(
    value: ColumnOrName, window_frame: WindowFrame = WindowFrame.SO_FAR
) -> MergeableAggregate:
    """Build an aggregate for the sum over the window frame."""
    return MergeableAggregate(
        as_column(value),
        window_frame,
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: coalesce(a + b, a, b),
    )


def least(
    value: ColumnOrName, window_frame: WindowFrame = WindowFrame.SO_FAR
) -> MergeableAggregate:
    """Build an aggregate for the minimum over the window frame."""
    return MergeableAggregate(
        as_column(value), window_frame, F.min, lambda v, _: F.min(v), F.least
    )


def latest(value: ColumnOrName, *, own_row: bool = True) -> MergeableAggregate:
    """Build an aggregate for the last non-null value so far, including the current row if `own_row` is true."""
    return MergeableAggregate(
        as_column(value),
        WindowFrame.SO_FAR if own_row else WindowFrame.BEFORE,
        lambda v: last(v, ignorenulls=True),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda cross_slice, local: coalesce(local, cross_slice),
    )


def earliest(value: ColumnOrName) -> MergeableAggregate:
    """Build an aggregate for the first non-null value in the whole group."""
    return MergeableAggregate(
        as_column(value),
        WindowFrame.WHOLE,
        lambda v: first(v, ignorenulls=True),
        lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for slicing hot groups: sorted (group, sort key) points, stored as binary search tree levels."""

    hot: HotGroups
    order: tuple[str, ...]
    levels: tuple[Column, ...]
    count: int

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Pick boundaries at evenly spaced ranks in a sample, so bursts and runs of equal timestamps are split too."""
        hot_groups = find_hot_groups(df, keys)
        if not hot_groups:
            return cls(hot_groups, tuple(order), (), 0)
        points = df.where(hot_groups.contains_row).select(
            _point(hot_groups, order).alias("point")
        )
        stride = sample_stride(hot_groups.rows_per_slice)
        rank = F.row_number().over(Window.partitionBy("point.group").orderBy("point"))
        sample = points.sample(
            stride / hot_groups.rows_per_slice, SAMPLE_SEED
        ).withColumn("rank", rank)
        # Safe to collect: about one row per slice, bounded by MAX_SLICES.
        boundaries = sample.where(col("rank") % stride == 0).withColumn(
            "text", to_json("point", _TIMESTAMP_FORMAT_OPTIONS)
        )
        json_points = [
            row.text
            for row in sorted(
                boundaries.select("point.group", "rank", "text").collect()
            )
        ]
        levels = []
        for height in reversed(range(len(json_points).bit_length())):
            level = ",".join(json_points[2**height - 1 :: 2 ** (height + 1)])
            levels.append(
                from_json(
                    lit(f"[{level}]"),
                    ArrayType(points.schema[0].dataType),
                    _TIMESTAMP_FORMAT_OPTIONS,
                )
            )
        return cls(hot_groups, tuple(order), tuple(levels), len(json_points))

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries before it, or 0 if its group is not sliced."""
        with_point = df.withColumn("_point", _point(self.hot, self.order))
        return self._count_cuts(
            with_point, SLICE, lambda boundary: boundary < col("_point")
        ).drop("_point")

    def with_every_slice(self, group_df: DataFrame) -> DataFrame:
        """Replicate each group's row to all of its slices."""
        group = self.hot.group_of_row
        df = self._count_cuts(
            group_df, "_first", lambda boundary: boundary["group"] < group
        )
        df = self._count_cuts(df, "_last", lambda boundary: boundary["group"] <= group)
        return df.withColumn(SLICE, explode(sequence("_first", "_last"))).drop(
            "_first", "_last"
        )

    def _count_cuts(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Count matching boundaries by binary search, unrolled into one projection per level to stay in codegen."""
        count = lit(0)
        for level in self.levels:
            df = df.withColumn(
                output_col,
                2 * count + when(predicate(get(level, count)), 1).otherwise(0),
            )
            count = col(output_col)
        return df


def _point(hot_groups: HotGroups, order: Sequence[str]) -> Column:
    return struct(hot_groups.group_of_row.alias("group"), *order)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group.

    Chained operations share one shuffle. If groups are sliced, calling `neighbours` after another operation adds one.
    Without keys, the table is a single group. Data already bucketed by `stored` needs no shuffle.
    """

    frame: DataFrame
    cuts: SliceBoundaries
    buckets: int | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        return cls.along(df, SliceBoundaries.plan(df, keys, order))

    @classmethod
    def along(cls, df: DataFrame, boundaries: SliceBoundaries) -> Self:
        """Reuse slice boundaries computed from another DataFrame with the same key and order columns."""
        return cls(boundaries.with_slice(df) if boundaries.count else df, boundaries)

    @property
    def keys(self) -> list[str]:
        return list(self.cuts.hot.keys)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE)

    def stored(self, row_count: int) -> Self:
        """Materialize the rows as sorted files bucketed by group and slice. `row_count` may be an estimate.

        The bucket count divides the shuffle partition count, so each partition writes a single file.
        """
        spark = self.frame.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_buckets = min(
            max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_BUCKET),
            num_partitions,
        )
        num_buckets = next(
            count
            for count in range(min_buckets, num_partitions + 1)
            if num_partitions % count == 0
        )
        return OrderedGroups(
            materialize_bucketed(
                self.frame, num_buckets, self._partition, self.cuts.order
            ),
            self.cuts,
            num_buckets,
        )

    def where(self, condition: Column) -> Self:
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        return replace(self, frame=self.frame.withColumns(columns))

    def select(self, *columns: ColumnOrName) -> Self:
        """Select `columns`, which must include the key and order columns."""
        return replace(
            self, frame=self.frame.select(*columns, *self._partition[len(self.keys) :])
        )

    def attach(self, group_df: DataFrame) -> Self:
        """Left-join a DataFrame with one row per group, reusing the shuffle required by the windows."""
        if self.cuts.count:
            group_df = self.cuts.with_every_slice(group_df)
        return replace(self, frame=self.frame.join(group_df, self._partition, "left"))

    def neighbours(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> Self:
        """Add window columns that read at most `before` preceding and `after` following rows."""
        window_columns = build_columns(
            Window.partitionBy(*self._partition).orderBy(*self.cuts.order)
        )
        if not self.cuts.count:
            return self.with_columns(**window_columns)
        padded = self.frame.withColumn(_IS_OVERLAP, lit(False))
        for overlap_size, direction in ((before, desc), (after, asc)):
            if overlap_size:
                overlap = self._lent_rows(overlap_size, direction).withColumn(
                    _IS_OVERLAP, lit(True)
                )
                # Match the bucket partitioning so that only the overlap rows are shuffled.
                padded = padded.unionByName(
                    overlap.repartition(self.buckets, *self._partition)
                    if self.buckets
                    else overlap
                )
        return replace(
            self,
            frame=padded.withColumns(window_columns)
            .where(~col(_IS_OVERLAP))
            .drop(_IS_OVERLAP),
        )

    def lag(self, offset: int = 1, /, **columns: ColumnOrName) -> Self:
        """Add columns with the values from `offset` rows before the current row."""
        return self.neighbours(
            lambda w: {name: F.lag(c, offset).over(w) for name, c in columns.items()},
            before=offset,
        )

    def lead(self, offset: int = 1, /, **columns: ColumnOrName) -> Self:
        """Add columns with the values from `offset` rows after the current row."""
        return self.neighbours(
            lambda w: {name: F.lead(c, offset).over(w) for name, c in columns.items()},
            after=offset,
        )

    def running(self, **aggregates: MergeableAggregate) -> Self:
        """Add aggregates over unbounded window frames."""
        local_columns = {
            name: agg.over_window(agg.value).over(
                _window(self._partition, self.cuts.order, agg.span)
            )
            for name, agg in aggregates.items()
        }
        if not self.cuts.count:
            return self.with_columns(**local_columns)
        merged_columns = {}
        for name, agg in aggregates.items():
            # For whole-group frames, the cross-slice aggregate already includes the current slice.
            merge = coalesce if agg.span is WindowFrame.WHOLE else agg.merge
            merged_columns[name] = merge(col(f"_carried.{name}"), col(name))
        # Safe to broadcast: one row per slice, bounded by MAX_SLICES.
        cross_slice_df = broadcast(self._carried(aggregates))
        joined_df = self.frame.withColumns(local_columns).join(
            cross_slice_df, self._partition, "left"
        )
        return replace(
            self, frame=joined_df.withColumns(merged_columns).drop("_carried")
        )

    def numbered(self, output_col: str) -> Self:
        """Add a zero-based row number within each group."""
        return self.running(**{output_col: total(lit(1))}).with_columns(
            **{output_col: col(output_col) - 1}
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, SLICE] if self.cuts.count else self.keys

    def _lent_rows(
        self, overlap_size: int, direction: Callable[[str], Column]
    ) -> DataFrame:
        """Replicate the rows at one end of each slice to all other slices within `overlap_size` rows.

        Slices shorter than `overlap_size` are replicated in full, so a row can be copied to several slices.
        """
        order = [direction(name) for name in self.cuts.order]
        rank = F.row_number().over(Window.partitionBy(*self._partition).orderBy(*order))
        boundary_rows = (
            self.frame.where(self.cuts.hot.contains_row)
            .withColumn("_depth", rank)
            .where(col("_depth") <= overlap_size)
        )
        overlap_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(-overlap_size, -1)
        )
        with_targets = boundary_rows.withColumn(
            "_reached", collect_set(SLICE).over(overlap_window)
        )
        target_slice = explode(array_except("_reached", array(SLICE)))
        return with_targets.withColumn(SLICE, target_slice).drop("_depth", "_reached")

    def _carried(self, aggregates: dict[str, MergeableAggregate]) -> DataFrame:
        """For each slice of a hot group, combine the partial aggregates of the slices its window frame fully covers.

        The window is partitioned by group alone, but processes only one row per slice.
        """
        sort_key = struct(*self.cuts.order)
        partials_df = (
            self.frame.where(self.cuts.hot.contains_row)
            .groupBy(*self._partition)
            .agg(
                *[
                    agg.over_slice(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        cross_slice = []
        for name, agg in aggregates.items():
            window_frame = (
                WindowFrame.BEFORE if agg.span is WindowFrame.SO_FAR else agg.span
            )
            cross_slice.append(
                agg.over_window(col(name))
                .over(_window(self.keys, [SLICE], window_frame))
                .alias(name)
            )
        return partials_df.select(
            *self._partition, struct(*cross_slice).alias("_carried")
        )


def _window(
    partition_keys: Sequence[str], order: Sequence[str], window_frame: WindowFrame
) -> WindowSpec:
    """Build the window spec. AFTER sorts descending to avoid the quadratic cost of an unbounded-following frame."""
    direction = desc if window_frame is WindowFrame.AFTER else asc
    end = {
        WindowFrame.SO_FAR: Window.currentRow,
        WindowFrame.WHOLE: Window.unboundedFollowing,
    }.get(window_frame, -1)
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, end)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark pushes the limit down to each map task, so large groups are reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
