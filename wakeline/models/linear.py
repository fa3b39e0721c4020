"""Linear window models, trained in a single pass over the data.

The sums of products of the window values (the Gram matrix) are sufficient statistics for squared
error. Spark computes them once per subset or fold; after that every target, penalty,
cross-validation split and gradient step is exact and needs no further pass.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from wakeline.models.examples import Examples, FitResult, sum_over_partitions
from wakeline.models.tuning import EarlyStopping, Epoch
from wakeline.operators.splits import VALIDATION, in_subset


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one column of `weights` per output: the intercept, then one coefficient per input."""

    weights: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.weights[0] + x @ self.weights[1:]


def solve_normal_equations(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations, even if singular. Inputs are rescaled first to handle very different magnitudes."""
    scales = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    return (
        np.linalg.lstsq(gram / np.outer(scales, scales), (rhs.T / scales).T)[0].T
        / scales
    ).T


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (sums of products) of (1, x, y) over a set of windows."""

    products: np.ndarray
    inputs: int

    def __add__(self, other: Self) -> Self:
        return Moments(self.products + other.products, self.inputs)

    @property
    def count(self) -> int:
        return round(self.products[0, 0])

    def of_output(self, output: int) -> Self:
        """Return the moments restricted to the inputs and the given output."""
        indices = np.r_[: self.inputs + 1, self.inputs + 1 + output]
        return Moments(self.products[np.ix_(indices, indices)], self.inputs)

    def ridge(self, penalty: float, last_inputs: int | None = None) -> LinearModel:
        """Fit ridge regression, minimizing MSE plus `penalty` times the squared coefficients (excluding the intercept).

        If `last_inputs` is set, only that many trailing inputs are used; earlier coefficients are fixed at zero.
        """
        xx, xy, _ = self._means
        active = np.r_[
            0, np.arange(1, self.inputs + 1)[-(last_inputs or self.inputs) :]
        ]
        weights = np.zeros_like(xy)
        weights[active] = solve_normal_equations(
            xx[np.ix_(active, active)] + penalty * np.diag(active > 0), xy[active]
        )
        return LinearModel(weights)

    def mse(self, model: LinearModel) -> np.ndarray:
        """Return the model's mean squared error per output, or NaN if there are no windows."""
        xx, xy, yy = self._means
        errors = yy + np.sum(model.weights * (xx @ model.weights - 2 * xy), axis=0)
        return np.maximum(errors, 0.0) if self.count else np.full_like(errors, np.nan)

    def gradient(self, model: LinearModel) -> np.ndarray:
        """Return the gradient of the summed `mse` with respect to the weights."""
        xx, xy, _ = self._means
        return 2 * (xx @ model.weights - xy)

    def zero_model(self) -> LinearModel:
        return LinearModel(np.zeros_like(self._means[1]))

    @cached_property
    def _means(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        means = self.products / max(self.count, 1)
        y_start = self.inputs + 1
        return (
            means[:y_start, :y_start],
            means[:y_start, y_start:],
            np.diag(means)[y_start:],
        )


def compute_moments(
    examples: Examples, group: Column, num_groups: int
) -> list[Moments]:
    """Compute the moments of each group. `group` is a zero-based index shared by all windows in a run."""
    x_size = examples.length * examples.width
    read_chunks = examples.reader()
    size = 1 + x_size + len(examples.targets)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums = defaultdict(float)
        for chunk in read_chunks(batches):
            values = np.hstack([np.ones((len(chunk.x), 1)), chunk.x, chunk.y])
            labels = chunk.column("group")
            for label in (unique_labels := np.unique(labels)):
                group_values = (
                    values[labels == label] if len(unique_labels) > 1 else values
                )
                sums[int(label)] += group_values.T @ group_values
        return sums

    totals = sum_over_partitions(
        examples.windows.select(group.alias("group"), "x", "y"), sum_products
    )
    return [
        Moments(totals.get(label, np.zeros(size**2)).reshape(size, size), x_size)
        for label in range(num_groups)
    ]


def subset_moments(examples: Examples) -> list[Moments]:
    """Compute the moments of the training and validation subsets, in that order."""
    return compute_moments(examples, in_subset(VALIDATION).cast("int"), 2)


def merge_moments(moments: Sequence[Moments]) -> Moments:
    return sum(moments[1:], moments[0])


def cross_validated_mse(
    folds: Sequence[Moments], penalty: float, last_inputs: int | None = None
) -> float:
    """Return the k-fold cross-validation MSE of a ridge fit, averaged over folds and outputs."""
    losses = [
        held_out.mse(
            merge_moments([fold for fold in folds if fold is not held_out]).ridge(
                penalty, last_inputs
            )
        )
        for held_out in folds
    ]
    return float(np.mean(losses))


def run_gradient_descent(
    train: Moments,
    validation: Moments,
    learning_rate: float,
    max_epochs: int,
    early_stopping: EarlyStopping,
) -> tuple[list[Epoch], LinearModel]:
    """Run full-batch gradient descent from zero weights. Return the history and the best model by validation loss."""
    history = []
    model = train.zero_model()
    best_model = train.zero_model()
    best_loss = np.inf
    while len(history) < max_epochs and not early_stopping.exhausted:
        model = LinearModel(model.weights - learning_rate * train.gradient(model))
        loss = float(validation.mse(model).sum())
        history.append(
            Epoch(
                len(history) + 1,
                float(train.mse(model).sum()),
                loss,
                early_stopping.record(loss),
            )
        )
        if loss < best_loss:
            best_model, best_loss = model, loss
    return history, best_model


@dataclass(frozen=True)
class LinearSettings:
    penalty: float = 0.1


@dataclass
class LinearLearner:
    examples: Examples
    settings: LinearSettings

    @cached_property
    def _moments(self) -> list[Moments]:
        return subset_moments(self.examples)

    def fit(self, targets: tuple[str, ...], refit: bool = False) -> FitResult:
        train, validation = self._moments
        target_indices = self.examples.positions(targets)
        model = train.ridge(self.settings.penalty)
        validation_mse = validation.mse(model)[target_indices].tolist()
        if refit:
            model = (train + validation).ridge(self.settings.penalty)
        return FitResult(LinearModel(model.weights[:, target_indices]), validation_mse)
