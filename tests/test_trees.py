"""Tests that boosted trees and forests match single-machine reference implementations under any partitioning."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from wakeline.functions.arrow import from_matrix
from wakeline.models.splitting import UNDECIDED, Nodes, SplitRule
from wakeline.models.trees import TrainingSet

RANDOM = np.random.default_rng(5)
X = RANDOM.integers(0, 40, (600, 3)).astype(float)
Y = np.column_stack([np.sin(X[:, 0] / 6) * X[:, 1], X[:, 2] // 10]) + RANDOM.normal(
    size=(600, 2)
)


def build_training_set(spark, x=X, y=Y, num_partitions: int = 3) -> TrainingSet:
    table = pa.table(
        {
            "key": np.arange(len(x)),
            "x": from_matrix(np.array(x)),
            "y": from_matrix(np.array(y)),
        }
    )
    targets = [col("y")[i] for i in range(len(y[0]))]
    return TrainingSet.of(
        spark.createDataFrame(table).repartition(num_partitions),
        "key",
        col("x"),
        targets,
    )


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    return build_training_set(spark)


def reference_tree_predictions(
    x: np.ndarray, y: np.ndarray, depth: int, min_leaf_size: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its in-sample predictions."""
    splits = [values <= threshold for values in x.T for threshold in np.unique(values)]
    splits = [
        left for left in splits if min_leaf_size <= left.sum() <= len(y) - min_leaf_size
    ]
    predictions = np.full(len(y), y.mean())
    if depth and splits:
        left = min(
            splits,
            key=lambda left: y[left].var() * left.sum()
            + y[~left].var() * (~left).sum(),
        )
        for mask in (left, ~left):
            predictions[mask] = reference_tree_predictions(
                x[mask], y[mask], depth - 1, min_leaf_size
            )
    return predictions


def forest_predictions(forest) -> np.ndarray:
    output_cols = [f"y{i}" for i in range(len(forest.data.lows))]
    return np.array(
        sorted(forest.predict(forest.data.rows, "key", col("x"), output_cols).collect())
    )[:, 1:]


@pytest.mark.parametrize("residual", [-(2**31), 2**31 - 1])
def test_histograms_are_exact_for_many_extreme_residuals_in_one_bin(residual):
    rule = SplitRule(np.arange(1), 2, 1, 1, 0.0)
    num_rows = 200_000
    sums = rule.histograms(
        np.ones((1, num_rows), np.int16),
        np.full(num_rows, residual, np.int32),
        np.zeros(num_rows, int),
        1,
    )
    assert sums.ravel().tolist() == [0, num_rows * residual, 0, num_rows]


def build_packed_forest_block() -> tuple[pa.RecordBatch, Nodes, np.ndarray, np.ndarray]:
    """Build a packed block with one target and one bootstrap sample.

    Return the block, a partial tree that splits on the first feature, the targets and the bootstrap weights.
    """
    y = np.int32(np.rint(100 * Y[:, 0]))
    weights = np.int8(np.arange(len(X)) % 3)
    arrays = {"bins": X.T.astype(np.int16), "targets": y, "weights": weights}
    block = pa.record_batch(
        {"size": [len(X)]}
        | {name: [values.tobytes()] for name, values in arrays.items()}
    )
    return (
        block,
        Nodes(
            *np.array(
                [[1, 2, 3], [0, 0, 0], [9, UNDECIDED, UNDECIDED], [0] * 3, [0] * 3]
            )
        ),
        y,
        weights,
    )
