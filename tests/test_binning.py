"""Tests for binning, using a pure Python binary search as the reference."""

import math
from bisect import bisect_right

from bidloom.operators.binning import distinct_cuts, with_bins


def test_binning_preserves_precision_with_thousands_of_cut_points(frame):
    cuts = distinct_cuts(
        [*(step / 7 for step in range(-5000, 5000)), 5e-324, 1e22, -1.5e308]
    )
    boundaries = [*cuts[::97], 0.0, 5e-324, 1e22]
    values = [
        *boundaries,
        *(math.nextafter(cut, -math.inf) for cut in boundaries),
        -0.0,
        math.inf,
    ]
    df = frame(
        "value double", [(value,) for value in [*values, -math.inf, math.nan, None]]
    )
    binned = with_bins(
        df, {"fine": ("value", cuts), "coarse": ("value", [1])}
    ).collect()
    expected = [(bisect_right(cuts, value), int(value >= 1)) for value in values]
    assert [row[1:] for row in binned] == [
        *expected,
        (0, 0),
        (None, None),
        (None, None),
    ]
