"""Models published as a table with one row per weight.

Each output is the sum of `weight` times the value of `input_name`, lagged `steps_back` rows from the
predicted row. The `bias` input is always 1, and null or missing values are treated as 0. A logistic
activation is applied between layers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from wakeline.models.linear import LinearModel

BIAS = "bias"
# Model size is capped because the model is copied to every task.
MAX_WEIGHTS = 1_000_000


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class TableModel:
    layers: tuple[LinearModel, ...]

    @property
    def is_affine(self) -> bool:
        return len(self.layers) == 1

    def __call__(self, history: np.ndarray) -> np.ndarray:
        """Run a forward pass on windows of `length + 1` rows, each ending at the predicted row."""
        x = history.reshape(len(history), -1)
        outputs = self.layers[0].predict(np.where(np.isnan(x), 0.0, x))
        for layer in self.layers[1:]:
            outputs = layer.predict(logistic(outputs))
        return outputs


def load_table_model(
    weights: DataFrame,
    model_name: str,
    features: Sequence[str],
    length: int,
    outputs: Sequence[str],
) -> TableModel:
    """Load the named model, which reads `features` at lags up to `length` and returns `outputs` in the given order."""
    rows = (
        weights.where(col("model_name") == model_name).limit(MAX_WEIGHTS + 1).collect()
    )
    if not 0 < len(rows) <= MAX_WEIGHTS:
        raise ValueError(
            f"Model {model_name!r} must have between 1 and {MAX_WEIGHTS} weights"
        )
    if not all(0 <= row.steps_back <= length for row in rows if row.input_name != BIAS):
        raise ValueError(
            f"Model {model_name!r} reads outside a window of {length} rows"
        )
    last_layer = max(row.layer_no for row in rows)
    inputs = [(feature, lag) for lag in range(length, -1, -1) for feature in features]
    layers = []
    for layer_no in range(1, last_layer + 1):
        layer_rows = [row for row in rows if row.layer_no == layer_no]
        output_names = (
            outputs
            if layer_no == last_layer
            else sorted({row.output_name for row in layer_rows})
        )
        layers.append(_build_layer(layer_rows, inputs, output_names))
        inputs = [(output, 0) for output in output_names]
    return TableModel(tuple(layers))


def _build_layer(
    rows: list[Row], inputs: list[tuple[str, int]], outputs: Sequence[str]
) -> LinearModel:
    input_indices = {key: i for i, key in enumerate(inputs, start=1)}
    output_indices = {name: i for i, name in enumerate(outputs)}
    matrix = np.zeros((1 + len(inputs), len(outputs)))
    for row in rows:
        lag = row.steps_back if row.layer_no == 1 else 0
        input_idx = (
            0 if row.input_name == BIAS else input_indices.get((row.input_name, lag))
        )
        if input_idx is not None and row.output_name in output_indices:
            matrix[input_idx, output_indices[row.output_name]] += row.weight or 0.0
    return LinearModel(matrix)
