"""Replace invalid measurements and outliers with nulls."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wakeline.functions import ais
from wakeline.functions.numeric import count_true
from wakeline.operators.scaling import Scaler, column_statistics


class ValueRange(NamedTuple):
    low: float
    high: float
    includes_high: bool = True

    def contains(self, column: str) -> Column:
        value = col(column)
        return (value >= self.low) & (
            value <= self.high if self.includes_high else value < self.high
        )


# Valid AIS transponder values, excluding the sentinel codes for "unknown".
VALID_RANGES = {
    "cog": ValueRange(0, 360, includes_high=False),
    "sog": ValueRange(0, 1022),
    "rot": ValueRange(-127, 127),
    "heading": ValueRange(0, 360, includes_high=False),
    "navstat": ValueRange(0, 15),
    "latitude": ValueRange(-90, 90),
    "longitude": ValueRange(-180, 180),
}


def drop_moored(reports: DataFrame) -> DataFrame:
    """Filter out reports from moored vessels, keeping those with an unknown status."""
    return reports.where(~ais.is_moored())


def null_unknown_codes(reports: DataFrame) -> DataFrame:
    return reports.withColumns(
        {
            "sog": ais.nullify_unknown_speed(),
            "heading": ais.nullify_unknown_heading(),
            "rot": ais.nullify_unknown_turn_rate(),
        }
    )


def null_outside_ranges(
    df: DataFrame, ranges: Mapping[str, Sequence] = VALID_RANGES
) -> DataFrame:
    """Nullify values outside their column's `ValueRange` and count them per row in `outliers`."""
    return _null_where(
        df,
        {name: ~ValueRange(*bounds).contains(name) for name, bounds in ranges.items()},
    )


def null_beyond_deviations(
    df: DataFrame, columns: Sequence[str], max_z_score: float
) -> DataFrame:
    """Nullify values whose absolute z-score exceeds `max_z_score` and count them per row in `outliers`."""
    scaler = Scaler.from_statistics(column_statistics(df, columns), "standard")
    return _null_where(
        df, {name: F.abs(scaler.apply(name)) > max_z_score for name in columns}
    )


def _null_where(df: DataFrame, is_outlier: dict[str, Column]) -> DataFrame:
    cleaned_columns = {
        name: when(condition, None).otherwise(col(name))
        for name, condition in is_outlier.items()
    }
    return df.withColumns(
        cleaned_columns | {"outliers": count_true(is_outlier.values())}
    )
