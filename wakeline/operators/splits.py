"""Deterministic train/validation splits that are independent of partitioning and storage order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from wakeline.operators.ordered import OrderedGroups
from wakeline.operators.tracks import TRACK_ORDER, VESSEL_KEY

TRAIN, VALIDATION = "train", "validation"
ORDERED_HOLDOUT_PERCENT = 20
RANDOM_HOLDOUT_FRACTION = 0.1
DEFAULT_FOLDS = 5
DEFAULT_SEED = 42


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str] = (*VESSEL_KEY, *TRACK_ORDER),
    output_col: str = "row_no",
) -> DataFrame:
    """Add a global, consecutive, zero-based row number, sorted by vessel and track order by default."""
    return OrderedGroups.of(df, [], order_by).numbered(output_col).rows


def holdout_size(row_count: int, percent: int = ORDERED_HOLDOUT_PERCENT) -> int:
    """Return the given percentage of `row_count`, rounded up."""
    return -(-row_count * percent // 100)


def in_holdout(
    row_number_col: str, row_count: int, percent: int = ORDERED_HOLDOUT_PERCENT
) -> Column:
    """Check whether a row number falls in the last `percent` of the rows."""
    return col(row_number_col) >= row_count - holdout_size(row_count, percent)


def subset_label(is_holdout: Column) -> Column:
    return when(is_holdout, VALIDATION).otherwise(TRAIN)


def in_subset(name: str) -> Column:
    return col("subset") == name


def fold_sizes(row_count: int, num_folds: int = DEFAULT_FOLDS) -> list[int]:
    """Return the sizes of contiguous folds, distributing the remainder across the first folds."""
    base_size, remainder = divmod(row_count, num_folds)
    return [base_size + (fold < remainder) for fold in range(num_folds)]


def contiguous_fold(
    row_number_col: str, row_count: int, num_folds: int = DEFAULT_FOLDS
) -> Column:
    """Return the zero-based fold index for a row number."""
    fold, start = lit(0), 0
    for size in fold_sizes(row_count, num_folds)[:-1]:
        start += size
        fold += (col(row_number_col) >= start).cast("int")
    return fold


def deterministic_uniform(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key and seed to a value in [0, 1). Unlike `rand`, it is stable across retries and repartitioning."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53


def with_random_subset(
    df: DataFrame,
    key: str = "report_id",
    share: float = RANDOM_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `subset` column that assigns each row to validation with probability `share`."""
    return df.withColumn(
        "subset", subset_label(deterministic_uniform(key, seed) < share)
    )
