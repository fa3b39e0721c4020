"""Test that ML jobs handle missing values, duplicates and outliers, and still beat a constant baseline."""

import math

import numpy as np
import pytest

from tests.support import query_duckdb
from wakeline.plans import windows
from wakeline.plans.states_sql import FOREST_ROWS
from wakeline.plans.windows_sql import TRAINING_WINDOWS
from wakeline.sources.tables import PORTS, REPORTS, REQUESTS


@pytest.fixture(scope="module")
def error_of_the_mean(odd_dir) -> float:
    latitudes = np.array(
        [row["latitude"] for row in query_duckdb(odd_dir, FOREST_ROWS)]
    )
    return np.abs(latitudes - latitudes.mean()).mean()


def test_random_holdout(spark, odd_dir):
    subsets = [
        row.subset for row in windows.random_holdout_split(spark, odd_dir).collect()
    ]
    assert len(subsets) == REPORTS.read(spark, odd_dir).count()
    assert abs(subsets.count("validation") - len(subsets) / 10) <= 3 + 2 * math.sqrt(
        len(subsets)
    )
