"""Windowed training examples, and distributed aggregations that collect only sums to the driver."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from wakeline.functions.arrow import list_lengths, list_values
from wakeline.models.losses import Loss
from wakeline.operators.splits import VALIDATION, in_subset
from wakeline.operators.windows import explode_window_runs
from wakeline.session import short_batches

# Tasks materialize windows in chunks of about this many values, small enough to fit in the CPU cache.
VALUES_PER_CHUNK = 2**17

# Transforms a batch of flattened inputs and targets, preserving their shapes.
View = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Chunk(NamedTuple):
    """Input and target matrices built from a batch of `rows`. `counts` holds the number of windows per row."""

    x: np.ndarray
    y: np.ndarray
    rows: pa.RecordBatch
    counts: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return a column of the source rows, repeated to give one value per window."""
        return np.repeat(self.rows[name].to_numpy(), self.counts)


@dataclass(frozen=True)
class Examples:
    """A DataFrame of `windows` where `x` holds `length` rows of `width` features and `y` holds the `targets`.

    A DataFrame row may also hold a run of consecutive windows, with one extra row in `x` and `y` per extra window.
    """

    windows: DataFrame
    length: int
    width: int
    targets: tuple[str, ...]
    view: View | None = None

    def reader(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[Chunk]]:
        """Return a function that converts Arrow batches to chunks of windows inside a Spark task."""
        view = self.view
        width = self.width
        x_size = self.length * self.width
        y_size = len(self.targets)

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
            for batch in filter(len, batches):
                window_counts = list_lengths(batch["y"]) // y_size
                step = max(VALUES_PER_CHUNK // (x_size * window_counts.max()), 1)
                for offset in range(0, len(batch), step):
                    rows = batch.slice(offset, step)
                    counts = window_counts[offset : offset + step]
                    starts = width * np.arange(counts.sum()) + (
                        x_size - width
                    ) * np.arange(len(rows)).repeat(counts)
                    values = list_values(rows["x"]).reshape(starts[-1] + x_size)
                    x = sliding_window_view(values, x_size)[starts]
                    y = list_values(rows["y"]).reshape(-1, y_size)
                    yield Chunk(*(view(x, y) if view else (x, y)), rows, counts)

        return read_chunks

    def one_by_one(self) -> Self:
        """Return the examples exploded to one row per window, each with a `window_id`."""
        shape = self.width, len(self.targets), self.length
        windows = explode_window_runs(
            self.windows, size("y") / len(self.targets), *shape
        )
        return replace(self, windows=windows.select("window_id", "subset", "x", "y"))

    def positions(self, targets: tuple[str, ...]) -> list[int]:
        return [self.targets.index(name) for name in targets]


class WindowModel(Protocol):
    """A trained model of bounded size that can run inside a Spark task."""

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return one row of predictions per flattened window."""


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its validation mean squared error per target, and additional training details."""

    model: WindowModel
    validation_mse: list[float]
    details: dict = field(default_factory=dict)


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], dict[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    """Reduce each partition to flat arrays keyed by small integers, then sum them element-wise per key.

    The sum is a Spark aggregation, so the size of the result does not grow with the task count.
    """

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, array in aggregate_partition(batches).items():
            columns = {
                "key": np.full(array.size, key),
                "cell": np.arange(array.size),
                "value": array.ravel(),
            }
            yield pa.record_batch(columns)

    partial_sums = df.mapInArrow(
        emit_partial_sums, "key bigint, cell bigint, value double"
    )
    with short_batches(df.sparkSession):
        sums = (
            partial_sums.groupBy("key", "cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
    keys = sums["key"].to_numpy()
    values = sums["value"].to_numpy()
    return {int(key): values[keys == key] for key in np.unique(keys)}


def mean_losses(
    examples: Examples,
    model: WindowModel,
    losses: Sequence[Loss],
    outputs: Sequence[int] | None = None,
) -> np.ndarray:
    """Return mean losses indexed by subset (training, then validation), loss and output. Empty subsets give NaN.

    `outputs` holds the indices of the targets that the model predicts, and defaults to all targets.
    """
    read_chunks, outputs = examples.reader(), list(
        range(len(examples.targets)) if outputs is None else outputs
    )
    width = 1 + len(losses) * len(outputs)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        totals = np.zeros((2, width))
        for chunk in read_chunks(batches):
            errors, held_out = model.predict(chunk.x) - chunk.y[
                :, outputs
            ], chunk.column("held_out")
            terms = np.column_stack(
                [np.ones(len(errors)), *(loss.value(errors) for loss in losses)]
            )
            totals += [terms[held_out == subset].sum(axis=0) for subset in range(2)]
        return {0: totals}

    df = examples.windows.select(
        in_subset(VALIDATION).cast("int").alias("held_out"), "x", "y"
    )
    counts, sums = np.split(
        sum_over_partitions(df, sum_losses)
        .get(0, np.zeros(2 * width))
        .reshape(2, width),
        [1],
        axis=1,
    )
    return (sums / np.where(counts, counts, np.nan)).reshape(2, len(losses), -1)
