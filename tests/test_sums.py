"""Tests that compact histogram serialization is lossless. All test data is synthetic."""

import numpy as np
import pytest
from scorewatch.operators.sums import packed, unpacked


@pytest.mark.parametrize(
    "numbers",
    [[], [0, 1, -1], [127, 128, -127, -128, -129, 256, 0.5, 1e300, np.inf, np.nan]],
)
def test_packing_round_trip_is_lossless(numbers):
    assert np.array_equal(
        unpacked(packed(np.array(numbers, float))), numbers, equal_nan=True
    )
