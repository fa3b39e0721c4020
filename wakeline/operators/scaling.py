"""Standard and min-max scaling for nullable columns.

MLlib's scalers require complete vectors and use the sample standard deviation. These scalers ignore
nulls per column and use the population standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from wakeline.arguments import require_choice

# Maps each scaler kind to its (center, scale) SQL expressions over the output of `column_statistics`.
SCALER_KINDS = {
    "standard": ("mean_value", "standard_scale"),
    "minmax": ("min_value", "minmax_scale"),
    "none": ("double(0)", "double(1)"),
}


def column_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute one row of scaler parameters per feature in a single pass. Supports streaming DataFrames.

    Both scales are 1 for a constant feature. All statistics except the counts are null for an all-null feature.
    """

    def build_stats_struct(name: str) -> Column:
        value = col(name).cast("double")
        min_value, max_value = F.min(value), F.max(value)
        return struct(
            lit(name).alias("feature"),
            count(value).alias("value_count"),
            (count("*") - count(value)).alias("missing"),
            when(min_value == max_value, min_value)
            .otherwise(avg(value))
            .alias("mean_value"),
            when(min_value == max_value, 1.0)
            .otherwise(stddev_pop(value))
            .alias("standard_scale"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            when(min_value == max_value, 1.0)
            .otherwise(max_value - min_value)
            .alias("minmax_scale"),
        )

    return df.agg(array(*map(build_stats_struct, features)).alias("features")).select(
        inline("features")
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler whose parameters are embedded in query plans as literals."""

    center: dict[str, float | None]
    scale: dict[str, float | None]

    @classmethod
    def from_statistics(cls, statistics: DataFrame, kind: str) -> Self:
        """Create a scaler from `column_statistics` output. A feature fitted on no values scales to null."""
        require_choice("scaler", kind, SCALER_KINDS)
        params = statistics.selectExpr("feature", *SCALER_KINDS[kind]).collect()
        return cls(
            {name: center for name, center, _ in params},
            {name: scale for name, _, scale in params},
        )

    def apply(self, feature: str) -> Column:
        return (col(feature) - self.center[feature]) / self.scale[feature]

    def restore(self, feature: str, scaled: Column) -> Column:
        return scaled * self.scale[feature] + self.center[feature]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({feature: self.apply(feature) for feature in self.center})
