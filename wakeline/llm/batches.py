"""Utilities for processing Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from wakeline.functions.arrow import list_values, to_lists, to_matrix

# Intermediate arrays are tens of times larger than the text. At this chunk size they still fit in the CPU cache.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 256
MIN_VALUES_PER_SUM = 64


def _chunk_bounds(texts: pa.Array, scale: int) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            end_offsets,
            (end_offsets[start - 1] if start else 0) + scale * CHUNK_BYTES,
            "right",
        )
        stop = min(max(int(byte_limit_stop), start + 1), start + scale * CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], scale: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by `text` bytes and row count. An oversized text gets its own chunk, intact."""
    for batch in batches:
        for bounds in _chunk_bounds(batch["text"], scale):
            yield batch[bounds]


def chunk_by_row_count(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, texts: Column | str
) -> Column:
    """Apply a vectorized function to a text column as an Arrow UDF, in bounded-size chunks."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[bounds]) for bounds in _chunk_bounds(batch, 1)]
        )

    apply.__name__ = getattr(func, "__name__", apply.__name__)
    return arrow_udf(apply, result_type)(texts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `range(length)` for each segment length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so no group spans batches. Group sizes must be bounded."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        if len(batch):
            last_group_start = int(find_run_starts(batch[key].to_numpy())[-1])
            if last_group_start:
                yield batch[:last_group_start]
            pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Return the element-wise sum of `func(batch)` over all batches.

    Each task computes a partial sum, which is split into slices that are reduced in parallel.
    """
    size = int(np.prod(shape))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = np.arange(0, size, max(size // num_partitions, MIN_VALUES_PER_SUM))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(batch).ravel().astype(float) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch(
                {
                    "start": starts,
                    "values": to_lists(total, np.diff(starts, append=size)),
                }
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + to_matrix(batch["values"]).sum(axis=0)
            start = batch["start"][:1]
        yield pa.record_batch(
            {"start": start, "values": to_lists(total, np.array([len(total)]))}
        )

    schema = "start bigint, values array<double>"
    totals = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    if not len(totals):
        return np.zeros(shape)
    return list_values(totals.sort_by("start")["values"].combine_chunks()).reshape(
        shape
    )
