"""Test that batch job results exactly match their SQL specifications, where defined."""

import pytest

from tests.support import LARGE_SCALE_CONF, assert_same_rows
from wakeline.plans import (
    features,
    windows,
)

SCENARIOS = {
    "supplied": ("small_dir", {}),
    "odd": ("odd_dir", {}),
    "odd_sliced": ("odd_dir", LARGE_SCALE_CONF),
}


@pytest.mark.parametrize(
    "other", [[], [{"a": 1.001}], [{"a": None}], [{"a": 1}], [{"a": 1.0, "b": 2}]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(other, [{"a": 1.0}])
