"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame functions.

The estimate is the mean and covariance of the fixed-size subset of a cohort's rows with the smallest covariance
determinant. It is approximated with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select
the rows closest to the current estimate and refit on them.

Each step is one aggregation. Tasks sum moments by cohort and narrow distance bin, and the closest bins are then
selected up to the support fraction. This uses every row without ever sorting or collecting a cohort's rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    struct,
)

from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.session import materialize

BANDS_PER_DOUBLING = 16
REWEIGHTING_QUANTILE = 0.975
NORMAL_IQR = 1.349


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class Shrinkage:
    """Shrinks each cohort's moments towards its `parent` over `levels` hierarchy levels. The root is its own parent.

    A cohort with `even_rows` inliers has the same weight as its parent. Above that the parent's weight decays
    cubically, because even a small contribution from a distant parent would mask the cohort's own outliers.
    """

    parent: Column
    levels: int
    even_rows: int

    def apply(self, moments: DataFrame, moment_cols: Sequence[str]) -> DataFrame:
        shrunk = original = materialize(moments)
        weight = f"(1 / (1 + pow(n / {self.even_rows}, 3)))"
        for _ in range(self.levels):
            parent_moments = shrunk.select(
                col("cohort").alias("parent"), struct(*moment_cols).alias("above")
            )
            shrunk = lookup_join(
                original.withColumn("parent", self.parent), parent_moments, ["parent"]
            )
            shrunk = shrunk.selectExpr(
                "cohort",
                *(f"{c} + {weight} * (above.{c} - {c}) AS {c}" for c in moment_cols),
            )
        return shrunk


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for a DataFrame with a `cohort` column and feature columns `x0`, `x1`, etc.

    `floors` holds each feature's minimum standard deviation. Their squares are added to the diagonal, which keeps
    the covariance invertible when most rows are identical. `share` is the support fraction: the proportion of a
    cohort assumed to be inliers. Iteration stops when no log-determinant decreases by more than `tolerance`.
    """

    floors: Sequence[float]
    share: float = 0.6
    tolerance: float = 0.01
    max_steps: int = 30

    def fit(self, df: DataFrame, shrinkage: Shrinkage | None = None) -> SizedTable:
        """Fit each `cohort`'s means and Cholesky factor. The better of two initializations is reweighted for efficiency."""
        estimates = SizedTable.of(self._starts(df))
        exploded = df.withColumn(
            "start", explode(array(lit("moments"), lit("quartiles")))
        )
        for _ in range(self.max_steps):
            estimates = SizedTable.of(
                self._concentrate(
                    lookup_join(exploded, estimates, ["cohort", "start"], "inner")
                )
            )
            if not estimates.rows.agg(
                count_if(col("before") - col("log_det") > self.tolerance)
            ).first()[0]:
                break
        best = estimates.rows.groupBy("cohort").agg(
            F.min(struct("log_det", *self._parameters)).alias("best")
        )
        scored = self.with_distance(
            lookup_join(df, best.select("cohort", "best.*"), ["cohort"], "inner")
        )
        inliers = scored.where(
            col("squared_distance")
            <= chi_squared_quantile(REWEIGHTING_QUANTILE, len(self.floors))
        )
        moments = inliers.groupBy("cohort").agg(
            count("*").alias("n"), *self._aggregates("avg")
        )
        moments = shrinkage.apply(moments, list(self._terms)) if shrinkage else moments
        return SizedTable.of(
            self._factorize(
                moments, ["cohort"], self._consistency(REWEIGHTING_QUANTILE)
            )
        )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add the Mahalanobis `squared_distance` column. `df` must already be joined with the estimates."""
        whitened = [
            f"(x{i} - mean{i}{''.join(f' - factor{i}_{j} * z{j}' for j in range(i))}) / factor{i}_{i} AS z{i}"
            for i in self._axes
        ]
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return df.selectExpr("*", *whitened).selectExpr(
            *df.columns, f"{sum_of_squares} AS squared_distance"
        )

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @cached_property
    def _cells(self) -> list[tuple[int, int]]:
        """Lower-triangular matrix indices in column-major order."""
        return [(i, j) for j in self._axes for i in self._axes[j:]]

    @cached_property
    def _terms(self) -> dict[str, str]:
        """Mapping from each first and second moment column to the SQL expression it averages."""
        return {f"mean{i}": f"x{i}" for i in self._axes} | {
            f"product{i}_{j}": f"x{i} * x{j}" for i, j in self._cells
        }

    @cached_property
    def _parameters(self) -> list[str]:
        return [f"mean{i}" for i in self._axes] + [
            f"factor{i}_{j}" for i, j in self._cells
        ]

    def _aggregates(self, agg_func: str) -> list[Column]:
        return [
            expr(f"{agg_func}({term}) AS {name}") for name, term in self._terms.items()
        ]

    def _consistency(self, fraction: float) -> float:
        """Return the consistency factor for a covariance fitted on the central `fraction` of a normal distribution."""
        dof = len(self.floors)
        return fraction / chi_squared_cdf(chi_squared_quantile(fraction, dof), dof + 2)

    def _starts(self, df: DataFrame) -> DataFrame:
        """Build two initial estimates per cohort: the sample moments, and a diagonal one from medians and IQRs."""
        quartiles = [
            f"percentile_approx(x{i}, array(0.25, 0.5, 0.75), 1000) AS q{i}"
            for i in self._axes
        ]
        summary = df.groupBy("cohort").agg(
            *self._aggregates("avg"), *map(expr, quartiles)
        )
        variances = {
            (i, i): f"pow((q{i}[2] - q{i}[0]) / {NORMAL_IQR}D, 2)" for i in self._axes
        }
        quartile_moments = [f"q{i}[1]" for i in self._axes]
        quartile_moments += [
            f"q{i}[1] * q{j}[1] + {variances.get((i, j), 0)}" for i, j in self._cells
        ]
        columns = ", ".join(self._terms)
        stack_expr = f"stack(2, 'moments', {columns}, 'quartiles', {', '.join(quartile_moments)}) AS (start, {columns})"
        return self._factorize(
            summary.selectExpr("cohort", stack_expr), ["cohort", "start"], 1.0
        )

    def _concentrate(self, df: DataFrame) -> DataFrame:
        """Run one C-step. The distance bin that crosses the support fraction gets a fractional weight."""
        keys = ["cohort", "start", "before"]
        distance_bin = floor(
            BANDS_PER_DOUBLING * log2(col("squared_distance") + 0.01)
        ).alias("band")
        bins = (
            self.with_distance(df)
            .withColumn("before", col("log_det"))
            .groupBy(*keys, distance_bin)
        )
        bins = bins.agg(count("*").alias("n"), *self._aggregates("sum"))

        support_size = f"{self.share}D * sum(n) OVER (PARTITION BY cohort, start)"
        preceding_count = "sum(n) OVER (PARTITION BY cohort, start ORDER BY band) - n"
        bins = bins.selectExpr(
            "*",
            f"greatest(0, least(1, ({support_size} - ({preceding_count})) / n)) AS taken",
        )
        means = [
            expr(f"sum(taken * {name}) / sum(taken * n) AS {name}")
            for name in self._terms
        ]
        return self._factorize(
            bins.groupBy(*keys).agg(*means), keys, self._consistency(self.share)
        )

    def _factorize(
        self, moments: DataFrame, keys: list[str], scale: float
    ) -> DataFrame:
        """Convert moments to the means and the covariance matrix's Cholesky factor and log-determinant."""

        def build_factor_expr(i: int, j: int) -> str:
            residual = f"{scale}D * (product{i}_{j} - mean{i} * mean{j})"
            residual += "".join(f" - factor{i}_{k} * factor{j}_{k}" for k in range(j))
            return (
                f"sqrt({self.floors[i] ** 2}D + {residual})"
                if i == j
                else f"({residual}) / factor{j}_{j}"
            )

        factored = moments.selectExpr(
            "*",
            *(f"{build_factor_expr(i, j)} AS factor{i}_{j}" for i, j in self._cells),
        )
        log_det = " + ".join(f"2 * ln(factor{i}_{i})" for i in self._axes)
        return factored.selectExpr(*keys, *self._parameters, f"{log_det} AS log_det")
