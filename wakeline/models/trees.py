"""What boosted trees and random forests have in common: their training rows, binned features and split rule.

Targets are rounded to a fine grid, on which their sums are exact. Together with draws that are hashes of a row's
key, this makes a model depend on the rows and the seed alone, never on partitions, cores or retried tasks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, rint

from wakeline.functions.arrow import to_lists, to_matrix
from wakeline.functions.numeric import to_double_array
from wakeline.operators.splits import deterministic_uniform
from wakeline.session import materialize

# A value below all real ones lets a tree split the missing off.
MISSING = -1e9
# The grid divides a target's range into about 2 to the power of this many steps.
TARGET_BITS = 26
# Bin edges are placed by about this many rows. Every row is learned from.
EDGE_SAMPLE_ROWS = 50_000
EDGE_SAMPLE_SEED = 1
MAX_BINS = 2**15 - 1
# A node's number holds its path from the root, and must fit 64 bits.
MAX_DEPTH = 60


def feature_vector(
    features: Sequence[str], fills: Mapping[str, float] | None = None
) -> Column:
    """The column `x`. A null becomes its feature's value in `fills`, else `MISSING`."""
    return to_double_array(
        coalesce(name, lit((fills or {}).get(name, MISSING))) for name in features
    ).alias("x")


def split_gain(left_sum, left_weight, total_sum, total_weight):
    """By how much a split lowers the squared error; for NumPy arrays and for columns alike."""
    right_weight = total_weight - left_weight
    difference = left_sum / left_weight - (total_sum - left_sum) / right_weight
    return difference * difference * (left_weight * right_weight) / total_weight


@dataclass(frozen=True)
class Binning:
    """Per feature, the ascending `edges`. A value's bin is the number of edges below it."""

    edges: list[np.ndarray]

    def apply(self, x: np.ndarray) -> np.ndarray:
        """One row of bins per feature."""
        return np.array(
            [np.searchsorted(edges, values) for edges, values in zip(self.edges, x.T)],
            np.int16,
        )

    def bins(self, x: Column) -> Column:
        """The column `bins`, with the bin of each feature."""

        def to_bins(batch: pa.Array) -> pa.Array:
            return to_lists(
                self.apply(to_matrix(batch)).T.ravel(),
                np.full(len(batch), len(self.edges)),
            )

        return arrow_udf(to_bins, "array<smallint>")(x).alias("bins")


@dataclass(frozen=True)
class TrainingSet:
    """Rows of a unique integer `key`, features `x` and targets `y`, with their number and the targets' ranges."""

    rows: DataFrame
    count: int
    lows: list[float]
    highs: list[float]

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, x: Column, targets: Sequence[Column | str]
    ) -> Self:
        rows = materialize(
            rows.select(
                col(key).alias("key"), x.alias("x"), to_double_array(targets).alias("y")
            )
        )
        ranges = (
            array(*(extreme(col("y")[at]) for at in range(len(targets))))
            for extreme in (F.min, F.max)
        )
        count, lows, highs = rows.agg(F.count("*"), *ranges).first()
        if not count:
            raise ValueError("There are no rows to learn from")
        return cls(rows, count, lows, highs)

    @property
    def units(self) -> list[float]:
        """The step of each target's grid, a power of two."""
        return [
            2.0 ** (math.frexp(high - low)[1] - TARGET_BITS)
            for low, high in zip(self.lows, self.highs)
        ]

    @property
    def steps(self) -> Column:
        """A row's targets as whole steps above their lowest values."""
        grid = enumerate(zip(self.lows, self.units))
        return array(*(rint((col("y")[at] - low) / unit) for at, (low, unit) in grid))

    def binning(self, bins: int) -> Binning:
        """At most that many bins per feature, of about equally many rows. The lowest value has its own."""
        if not 2 <= bins <= MAX_BINS:
            raise ValueError(f"There must be from 2 to {MAX_BINS} bins, not {bins}")
        edges = []
        for values in np.sort(self._sample, axis=0).T:
            distinct = np.unique(values)
            quantiles = values[np.arange(bins - 1) * len(values) // (bins - 1)]
            tops = distinct if len(distinct) <= bins else np.unique(quantiles)
            tops = tops[tops < distinct[-1]]
            edges.append((tops + distinct[np.searchsorted(distinct, tops) + 1]) / 2)
        return Binning(edges)

    @cached_property
    def _sample(self) -> np.ndarray:
        chosen = self.rows.where(
            deterministic_uniform("key", EDGE_SAMPLE_SEED)
            < EDGE_SAMPLE_ROWS / self.count
        )
        return to_matrix(chosen.select("x").toArrow()["x"].combine_chunks())
