"""General-purpose numeric column expressions."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    transform,
    when,
    zip_with,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def nullify_non_finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null, since Spark treats them as ordinary numbers."""
    return when(F.abs(value) < float("inf"), as_column(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    return all_of(col(name).isNotNull() for name in names)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(add, (when(condition, 1).otherwise(0) for condition in conditions))


def indicator(value: ColumnOrName, category: float | str) -> Column:
    """Return 1.0 if the value equals the category and 0.0 otherwise, including for null."""
    return as_column(value).eqNullSafe(category).cast("double")


def one_hot(value: ColumnOrName, categories: Iterable[float | str]) -> Column:
    """One-hot encode the value as floats. Categories are explicit, so the width never depends on the data."""
    return array(*[indicator(value, category).cast("float") for category in categories])


def to_double_array(values: Iterable[ColumnOrName]) -> Column:
    """Combine the values into an array of doubles, preserving nulls in place."""
    return array(*[as_column(value).cast("double") for value in values])


def array_literal(values: list, sql_type: str) -> Column:
    """Build a single literal from a nested list. `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), sql_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it in a higher-order array function."""
    return transform(array(value), lambda x: body(x))[0]


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays, ignoring null elements."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(
        products, lit(0.0), lambda acc, product: coalesce(acc + product, acc)
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def wrap(value: ColumnOrName, limit: float) -> Column:
    """Wrap a periodic value into [-limit, limit). In-range values are preserved bit for bit."""
    period = 2 * limit
    remainder = as_column(value) % period
    return (
        when(remainder >= limit, remainder - period)
        .when(remainder < -limit, remainder + period)
        .otherwise(remainder)
    )


def three_decimals(value: ColumnOrName) -> Column:
    """Format as a string with exactly three decimal places, rounding the binary value half to even."""
    value = as_column(value)
    # The JVM rounds the double nearest to 0.0005 as a tie, although it is slightly above the midpoint.
    adjusted = when(F.abs(value) == 0.0005, value * 2).otherwise(value)
    return call_function("format_number", adjusted, lit("0.000"))
