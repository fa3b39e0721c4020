"""Hyperparameter search and early stopping."""

import itertools
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from wakeline.arguments import require_choice
from wakeline.operators.splits import DEFAULT_SEED

SEARCH_METHODS = ("grid", "random")


def generate_candidates(
    param_grid: Mapping[str, Sequence],
    method: str = "grid",
    num_samples: int = 10,
    seed: int = DEFAULT_SEED,
) -> list[dict]:
    """Return all parameter combinations, or a seeded sample without replacement if `method` is `random`."""
    require_choice("search method", method, SEARCH_METHODS)
    combinations = [
        dict(zip(param_grid, values))
        for values in itertools.product(*param_grid.values())
    ]
    if not combinations:
        raise ValueError("Every setting of the grid needs at least one value")
    if method == "grid":
        return combinations
    return random.Random(seed).sample(combinations, min(num_samples, len(combinations)))


class Epoch(NamedTuple):
    epoch: int
    train_loss: float
    validation_loss: float
    improved: bool


@dataclass
class EarlyStopping:
    """Tracks the number of steps since the validation loss last improved by more than `min_delta`."""

    patience: int
    min_delta: float = 0.0
    last_improved_loss: float | None = None
    stalled_steps: int = 0

    def record(self, loss: float) -> bool:
        """Record a step's loss and return whether it improved. The first step always counts as an improvement."""
        improved = (
            self.last_improved_loss is None
            or loss < self.last_improved_loss - self.min_delta
        )
        if improved:
            self.last_improved_loss, self.stalled_steps = loss, 0
        else:
            self.stalled_steps += 1
        return improved

    @property
    def exhausted(self) -> bool:
        return self.stalled_steps >= self.patience


def best_loss_index(losses: Sequence[float]) -> int:
    """Return the index of the lowest loss, taking the first on ties and ranking NaN last."""
    return min(range(len(losses)), key=lambda i: (math.isnan(losses[i]), losses[i]))
