"""Distributed summary statistics that never collect all of a group's values in a single task."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.operators.ordered import (
    SliceBoundaries,
    OrderedGroups,
    WindowFrame,
    total,
)
from wakeline.operators.skew import lookup_join
from wakeline.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% above that.
SKETCH_BITS = 14


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group with linear interpolation, omitting all-null groups.

    Spark's `percentile` builds a map of all of a group's values in one task. This instead counts each
    distinct value, then uses a cumulative sum of the counts in value order to locate the target ranks.
    """
    values = rows.select(*keys, value_col).dropna(subset=[value_col])
    counts = OrderedGroups.along(
        values.groupBy(*keys, value_col).count(),
        SliceBoundaries.plan(values, keys, [value_col]),
    )
    counts = counts.running(
        _through=total("count"), _size=total("count", WindowFrame.WHOLE)
    ).rows

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        fractional_rank = (col("_size") - 1) * probability
        lower = value_at_rank(floor(fractional_rank))
        upper = value_at_rank(ceil(fractional_rank))
        return lower + (upper - lower) * F.max(fractional_rank % 1)

    return counts.groupBy(*keys).agg(
        *[interpolate_quantile(p).alias(name) for name, p in quantiles.items()]
    )


def describe(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group and `column_name`."""
    unpivoted = rows.unpivot(list(keys), list(columns), "column_name", "value")
    group_cols = [*keys, "column_name"]
    stats = unpivoted.groupBy(*group_cols).agg(
        count("value").alias("value_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    summary = stats.join(
        exact_quantiles(unpivoted, group_cols, "value", QUARTILES), group_cols, "left"
    )
    return summary.select(
        *group_cols,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approximate_quantiles(value_col: str, probabilities: Sequence[float]) -> Column:
    """Aggregate a column into an array of approximate quantiles using a mergeable, bounded-size sketch."""
    return percentile_approx(value_col, list(probabilities), QUANTILE_ACCURACY)


def distinct_sketch(column: Column) -> Column:
    """Aggregate a column into a mergeable Theta sketch that depends only on its distinct values."""
    return theta_sketch_agg(column, SKETCH_BITS)


def profile(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Profile columns in one pass: exact counts, min, max and mean, plus approximate quantiles and distinct counts."""

    def summarize(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            (count("*") - count(name)).alias("missing"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            avg(name).alias("mean_value"),
            approximate_quantiles(name, probabilities).alias("quantiles"),
            theta_sketch_estimate(distinct_sketch(col(name))).alias("distinct_values"),
        )

    return rows.agg(array(*map(summarize, columns)).alias("columns")).select(
        inline("columns")
    )


def content_digest(rows: DataFrame) -> dict:
    """Return the schema, row count and two checksums (sums of 64-bit row hashes) from a single scan.

    The digest ignores row and column order, but is sensitive to duplicate rows and to which columns are null.
    """
    columns = sorted(rows.columns)
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(38, 0)")).cast("string")
        for seed in (1, 2)
    )
    row_count, *checksums = rows.agg(count("*"), *hash_sums).first()
    return {"schema": dict(rows.dtypes), "rows": row_count, "hashes": checksums}


def histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Return `bin`, `bin_start` and `count` for `num_bins` equal-width bins between each group's min and max.

    Empty bins are included. The maximum falls in the last bin, or in the first if the group is constant.
    """
    bounds = materialize(
        rows.groupBy(*keys).agg(
            F.min(value_col).alias("_low"), F.max(value_col).alias("_high")
        )
    )
    min_value = col("_low")
    value_range = col("_high") - col("_low")
    bin_index = floor(
        zeroifnull(try_divide(num_bins * (col(value_col) - min_value), value_range))
    )
    counts = (
        lookup_join(rows, bounds, keys)
        .groupBy(*keys, least(bin_index, lit(num_bins - 1)).alias("bin"))
        .count()
    )
    all_bins = bounds.withColumn("bin", explode(sequence(lit(0), lit(num_bins - 1))))
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (min_value + col("bin") * value_range / num_bins).alias("bin_start"),
        zeroifnull("count").alias("count"),
    )


def pairwise_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each ordered feature pair over its complete rows, counted in `pairs`.

    Hundreds of `corr` aggregates would be too wide for code generation, so each Arrow batch is
    reduced to its moments with matrix products, which Spark then merges.
    """
    names = np.array(features)

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            moments = {
                name: matrix.ravel() for name, matrix in _pair_moments(values).items()
            }
            feature_pairs = {
                "feature_a": np.repeat(names, len(names)),
                "feature_b": np.tile(names, len(names)),
            }
            yield pa.record_batch(feature_pairs | moments).filter(moments["n"] > 0)

    stats_schema = ", ".join(
        f"{name}_{side} double"
        for name in ("mean", "spread", "low", "high")
        for side in "ab"
    )
    moments = rows.select(*[col(name).cast("double") for name in features]).mapInArrow(
        compute_batch_moments,
        f"feature_a string, feature_b string, n double, joint double, {stats_schema}",
    )

    def merge_moments(moment_col: str, mean_a_col: str, mean_b_col: str) -> Column:
        n = col("n")
        a = col(mean_a_col)
        b = col(mean_b_col)
        return F.sum(moment_col) + (
            F.sum(n * a * b) - F.sum(n * a) * F.sum(n * b) / F.sum(n)
        )

    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    denominator = sqrt(
        merge_moments("spread_a", "mean_a", "mean_a")
        * merge_moments("spread_b", "mean_b", "mean_b")
    )
    coefficient = when(col("feature_a") == col("feature_b"), 1.0).otherwise(
        try_divide(merge_moments("joint", "mean_a", "mean_b"), denominator)
    )
    correlations = moments.groupBy("feature_a", "feature_b").agg(
        F.sum("n").cast("bigint").alias("pairs"),
        when(has_variance, coefficient).alias("correlation"),
    )
    all_features = explode(lit(list(features)))
    all_pairs = rows.sparkSession.range(1).select(
        all_features.alias("feature_a"), all_features.alias("feature_b")
    )
    return all_pairs.join(correlations, ["feature_a", "feature_b"], "left").fillna(
        {"pairs": 0}
    )


def _pair_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute moment matrices where entry (a, b) covers the samples in which neither feature a nor b is NaN."""
    not_nan = ~np.isnan(values)
    mask = not_nan.astype(float)
    shift = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        mask.sum(axis=1, keepdims=True), 1
    )
    centered = np.where(not_nan, values - shift, 0.0)
    n = mask @ mask.T
    offset = centered @ mask.T / np.maximum(n, 1)
    marginal_stats = {
        "mean": shift + offset,
        "spread": centered**2 @ mask.T - n * offset**2,
        "low": np.array(
            [
                np.fmin.reduce(values, axis=1, where=is_valid, initial=np.inf)
                for is_valid in not_nan
            ]
        ).T,
        "high": np.array(
            [
                np.fmax.reduce(values, axis=1, where=is_valid, initial=-np.inf)
                for is_valid in not_nan
            ]
        ).T,
    }
    moments = {"n": n, "joint": centered @ centered.T - n * offset * offset.T}
    for name, matrix in marginal_stats.items():
        moments |= {f"{name}_a": matrix, f"{name}_b": matrix.T}
    return moments


def regression_errors(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `pairs` count, `mae`, `mse`, `rmse` and `r2` per group from `actual` and `predicted`.

    `r2` is null when the actual values are constant.
    """
    error = col("predicted") - col("actual")
    mse = avg(error * error)
    return pairs.groupBy(*keys).agg(
        count("*").alias("pairs"),
        avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        when(
            F.min("actual") < F.max("actual"), 1 - try_divide(mse, var_pop("actual"))
        ).alias("r2"),
    )
