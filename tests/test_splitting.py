"""Tests for the histograms used to find splits in boosted trees."""

import numpy as np
import pytest

from wakeline.models.splitting import SplitRule


@pytest.mark.parametrize("width", [2, 128, 255])
def test_root_histograms_use_one_pass_per_feature_pair(monkeypatch, width):
    rng = np.random.default_rng(width)
    num_rows = 65_500
    calls = []
    add_at = np.add.at
    bins = rng.integers(0, width, (5, num_rows), np.uint8)
    residuals = rng.integers(-(2**31), 2**31, num_rows, np.int32)

    class AddSpy:
        @staticmethod
        def at(*args):
            calls.append(add_at(*args))

    with monkeypatch.context() as patch:
        patch.setattr(np, "add", AddSpy)
        (sums,) = SplitRule(np.arange(5), width, 1, 1, 0.0).histograms(
            bins, residuals, np.zeros(num_rows, int), 1
        )
    assert np.array_equal(
        sums,
        [
            [np.bincount(values, weights, width) for values in bins]
            for weights in (residuals, None)
        ],
    )
    assert len(calls) == 3
