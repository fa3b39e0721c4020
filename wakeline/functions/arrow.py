"""Vectorized conversions between Arrow list columns and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def list_values(column: pa.Array) -> np.ndarray:
    """Flatten a list column in row order. Null elements become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False)


def list_lengths(column: pa.Array) -> np.ndarray:
    return column.value_lengths().to_numpy().astype(np.int64)


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return list_values(column).reshape(len(column), -1)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to a list of doubles."""
    return to_lists(
        matrix.astype(float, copy=False).ravel(), np.full(len(matrix), matrix.shape[1])
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has at least `min_rows` rows. The last may have fewer."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def map_matrix(func: Callable[[np.ndarray], np.ndarray], arrays: Column) -> Column:
    """Apply a row-wise matrix function, such as a model's `predict`, to a column of equal-length arrays."""

    def apply(batch: pa.Array) -> pa.Array:
        return from_matrix(func(to_matrix(batch)))

    return arrow_udf(apply, "array<double>")(arrays)
