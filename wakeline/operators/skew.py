"""Hot key detection and skew-aware joins.

Sampling only affects how work is distributed across tasks, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType

from wakeline.session import materialize

SMALL_GROUP_ROWS_SETTING = "spark.wakeline.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 50_000
BROADCAST_BYTES_SETTING = "spark.wakeline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Groups above this multiple of the small-group threshold are split even when parallelism is low.
MAX_WHOLE_GROUPS = 16
# Cap on the total slice count; beyond it, slices grow instead. Bounds all hot key and slice boundary tables.
MAX_SLICES = 65_536
# Slices are hash-partitioned, so each task needs several for the load to be balanced.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 7
WHOLE_TABLE = 0
# Maximum Bloom filter size in 64-bit words. Each key sets three bits in a single word.
FILTER_WORDS = 2**20


def small_group_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split."""
    return int(spark.conf.get(SMALL_GROUP_ROWS_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


def sample_stride(rows_per_slice: int) -> int:
    """Return the number of sampled rows per slice."""
    return min(SAMPLES_PER_SLICE, rows_per_slice)


def fingerprint(keys: Sequence[str]) -> Column:
    """Hash the group keys. At worst, a collision causes a small group to be treated as hot."""
    return xxhash64(*keys) if keys else lit(WHOLE_TABLE).cast("bigint")


@dataclass(frozen=True)
class HotGroups:
    """A table's hot (oversized) groups and the target slice size for splitting them."""

    keys: tuple[str, ...]
    first_key_by_fingerprint: dict[int, object]
    rows_per_slice: int

    def __bool__(self) -> bool:
        return bool(self.first_key_by_fingerprint)

    @property
    def contains_row(self) -> Column:
        """Whether a row belongs to a hot group; never null. The filter on the first key allows predicate pushdown."""
        matches_fingerprint = fingerprint(self.keys).isin(
            *self.first_key_by_fingerprint
        )
        first_key_values = set(self.first_key_by_fingerprint.values())
        if not first_key_values or None in first_key_values:
            return matches_fingerprint
        return (
            isnotnull(self.keys[0])
            & col(self.keys[0]).isin(first_key_values)
            & matches_fingerprint
        )

    @property
    def group_of_row(self) -> Column:
        """The fingerprint of the row's group if the group is hot, otherwise null."""
        return when(self.contains_row, fingerprint(self.keys))


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find groups above the small-group threshold that exceed the mean rows per task or the maximum unsplit size.

    Sizes are estimated from a small sample of the key columns. With no keys, the table is a single group that
    is always treated as hot, so that no plan moves an entire table into one partition.
    """
    spark = rows.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_tasks = min(num_tasks, MAX_SLICES // SLICES_PER_TASK)
    if not keys:
        return HotGroups(
            (), {WHOLE_TABLE: None}, 1 + rows.count() // (SLICES_PER_TASK * num_tasks)
        )

    min_rows = small_group_rows(spark)
    fraction = sample_stride(min_rows) / min_rows
    sample = (
        rows.select(*keys)
        .sample(fraction, SAMPLE_SEED)
        .withColumn("_group", fingerprint(keys))
    )
    sizes = sample.rollup("_group").agg(
        (count("*") / fraction).alias("size"), first(keys[0]).alias("first_key")
    )
    candidates = {
        row["_group"]: row
        for row in sizes.where(col("size") > min_rows)
        .sort(desc("size"))
        .take(MAX_SLICES)
    }
    # The rollup's grand total row (null group) holds the estimated row count of the table.
    total_rows = candidates.pop(None).size if candidates else 0
    threshold = max(
        min_rows,
        min(total_rows / num_tasks, MAX_WHOLE_GROUPS * min_rows),
        total_rows * SLICES_PER_TASK / MAX_SLICES,
    )
    hot_groups = {
        group: row.first_key
        for group, row in candidates.items()
        if row.size > threshold
    }
    return HotGroups(tuple(keys), hot_groups, math.ceil(threshold / SLICES_PER_TASK))


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per join key.

    Rows with hot keys use a broadcast join against the few matching lookup rows, so they are not shuffled.
    Unlike salting, this keeps even exact duplicates distributed without a random value, which could change
    on task retry. `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    hot_groups, on = find_hot_groups(rows, on), list(on)
    if not hot_groups:
        return rows.join(lookup, on, how)
    is_hot = hot_groups.contains_row
    # Align join key types, since equal values of different types (e.g. int and bigint) hash differently.
    lookup = lookup.withColumns(
        {name: col(name).try_cast(rows.schema[name].dataType) for name in on}
    )
    # Safe to broadcast: one row per hot key, bounded by MAX_SLICES.
    hot_joined = rows.where(is_hot).join(broadcast(lookup.where(is_hot)), on, how)
    return rows.where(~is_hot).join(lookup, on, how).unionByName(hot_joined)


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], fingerprints: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for `fingerprints`, without shuffling them.

    The Bloom filter is bounded in size, so a very large number of fingerprints only raises the false positive rate.
    """
    word_index = pmod(shiftright("_fingerprint", 18), FILTER_WORDS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_fingerprint, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = (
        fingerprints.toDF("_fingerprint")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    probe_df = rows.withColumn("_fingerprint", fingerprint(keys)).withColumn(
        "_word", word_index
    )
    probe_df = probe_df.join(broadcast(bloom_filter), "_word", "left")
    might_match = zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return probe_df.where(might_match).select(rows.columns), probe_df.where(
        ~might_match
    ).select(rows.columns)


def split_by_join_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply `split_by_bloom_filter` with a much smaller table's keys, so a join only shuffles possible matches."""
    join_keys = lookup.select(
        *(col(name).try_cast(rows.schema[name].dataType).alias(name) for name in on)
    )
    return split_by_bloom_filter(rows, on, join_keys.select(fingerprint(on)))


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed or file-backed table, with a flag for whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: "DataFrame | MeasuredTable") -> Self:
        return table if isinstance(table, cls) else cls.stored(materialize(table))

    @classmethod
    def stored(cls, table: DataFrame) -> Self:
        """Estimate the size of a table that is read directly from files and so needs no checkpoint."""
        spark = table.sparkSession
        row_bytes = lit(8 * (len(table.columns) + 1))
        for field in table.schema:
            if isinstance(field.dataType, StringType) or not isinstance(
                field.dataType, AtomicType
            ):
                row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
        broadcast_threshold = int(
            spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        # A wide shuffle can leave a small result in many near-empty partitions; coalesce to reduce task overhead.
        coalesced = table.coalesce(spark.sparkContext.defaultParallelism)
        is_small = (
            coalesced.agg(F.sum(row_bytes)).first()[0] or 0
        ) <= broadcast_threshold
        return cls(coalesced if is_small else table, is_small)

    def part(self, condition: Column, *columns: Column | str) -> Self:
        """Filter and project the table, re-estimating the size only if the original is too large to broadcast."""
        subset = self.rows.where(condition).select(*columns)
        return replace(self, rows=subset) if self.is_small else self.of(subset)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast join the lookup table if it is small enough, otherwise fall back to `skew_join`."""
    lookup = SizedTable.of(lookup)
    if lookup.is_small:
        return rows.join(broadcast(lookup.rows), list(on), how)
    return skew_join(rows, lookup.rows, on, how)
